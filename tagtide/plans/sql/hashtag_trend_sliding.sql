select time_bucket(interval 15 minute, posted_at, 'UTC') - to_minutes(back) as window_start,
    lower(hashtag) as hashtag, count(*) as count
from (select hashtag, posted_at, unnest([0, 15, 30, 45]) as back from times_of_records where posted_at is not null)
group by all
