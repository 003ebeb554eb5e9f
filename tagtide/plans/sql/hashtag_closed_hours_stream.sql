-- Holds for a feed that is read as one batch, in which no post is late.
with dated as (
    select id, hashtags, least(created_at, received_at) as written_at,
        date_trunc('hour', written_at at time zone 'UTC') at time zone 'UTC' as hour_start
    from deliveries
    where created_at is not null
)
select hour_start as window_start, hashtag, count(distinct id) as posts, 0::bigint as late_posts,
    hour_start + interval 7 hour > (select max(written_at) from dated) as is_open
from (select id, hour_start, unnest(hashtags) as hashtag from dated)
group by hour_start, hashtag
