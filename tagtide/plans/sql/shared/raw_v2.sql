select *, array_to_string([coalesce(tag, '') for tag in hashtags], ',') as hashtags_csv,
    regexp_replace(coalesce(content, ''), '<[^<]+?>', '', 'g') as text
from (
    select *,
        body ->> 'user' as "user",
        body ->> 'content' as content,
        body ->> 'timestamp' as "timestamp",
        if(json_type(body, '$.hashtags') = 'ARRAY', body ->> '$.hashtags[*]', null) as hashtags
    from objects_of_raw_messages
)
