select distinct line_id, try_cast(regexp_extract(payload, '^["\s]*([0-9]+)["\s]*$', 1) as bigint) as status_id,
    received_at as deleted_at
from feed_lines
where event_name = 'delete' and status_id is not null
