select id, delivery_id, created_at, account_id, coalesce(len(tags), 0)::int as n_tags, content,
    count(*) over (partition by id) as deliveries, min(received_at) over (partition by id) as first_received_at
from statuses
where id not in (select status_id from status_deletes)
qualify delivery_id = max(delivery_id) over (partition by id)
