select delivery_id, account.username as "user", content, tags_csv as hashtags_csv,
    replace(strftime(created_at at time zone 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') as "timestamp"
from deliveries
where len(tags) > 0 and account is not null and created_at is not null
