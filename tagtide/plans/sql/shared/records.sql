-- The processed messages that have all four required fields.
select *, "timestamp" as time_text
from (
    select msg_partition, msg_offset, msg_time, arrival,
        body ->> 'user' as "user",
        body ->> 'content' as content,
        body ->> 'hashtag' as hashtag,
        body ->> 'timestamp' as "timestamp",
        case when json_type(body, '$.sentiment_polarity') in ('DOUBLE', 'BIGINT', 'UBIGINT')
            then (body ->> 'sentiment_polarity')::double
        end as sentiment_polarity
    from objects_of_processed_messages
)
where "user" is not null and content is not null and hashtag is not null and "timestamp" is not null
