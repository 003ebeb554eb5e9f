-- Every status with its distinct lower-cased hashtags, its UTC day and hour, and its text without tags.
select *,
    list_distinct([lower(tag.name) for tag in coalesce(tags, [])]) as hashtags,
    array_to_string([coalesce(tag.name, '') for tag in coalesce(tags, [])], ',') as tags_csv,
    (created_at at time zone 'UTC')::date as day,
    date_trunc('hour', created_at at time zone 'UTC') at time zone 'UTC' as window_start,
    regexp_replace(coalesce(content, ''), '<[^<]+?>', '', 'g') as text
from statuses
