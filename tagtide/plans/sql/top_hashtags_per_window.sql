select window_start, (row_number() over (partition by window_start order by count desc, hashtag))::int as rank,
    hashtag, count
from (
    select time_bucket(interval 1 hour, posted_at, 'UTC') as window_start, lower(hashtag) as hashtag, count(*) as count
    from times_of_records
    where posted_at is not null
    group by all
)
qualify rank <= 10
