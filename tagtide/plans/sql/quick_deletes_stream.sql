select id, account_id, received_at, min(deleted_at) as deleted_at,
    (epoch_us(min(deleted_at)) - epoch_us(received_at)) / 1e6 as seconds_alive
from first_posts join status_deletes on status_id = id
where deleted_at between received_at - interval 1 minute and received_at + interval 1 hour
group by id, account_id, received_at
