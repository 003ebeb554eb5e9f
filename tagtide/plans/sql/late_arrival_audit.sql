with lags as (
    select epoch_us(max(created_at) over (order by delivery_id)) - epoch_us(created_at) as micros
    from statuses
    where created_at is not null
)
select *, late / nullif(deliveries, 0) as late_share
from (
    select wait_seconds, (select count(*) from lags) as deliveries,
        (select count(*) from lags where micros > wait_seconds * 1000000::bigint) as late
    from (values (60), (600), (3600), (21600), (86400)) waits(wait_seconds)
)
