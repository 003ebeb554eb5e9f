select (msg_time at time zone 'UTC')::date as day, msg_partition,
    count(*) as records, min(msg_offset) as first_offset, max(msg_offset) as last_offset,
    count(distinct hashtag) as hashtags, count(sentiment_polarity) as scored,
    sum(strlen(content))::bigint as content_bytes
from records
group by all
