select *,
    body ->> 'id' as id,
    body ->> 'created_at' as time_text,
    body ->> 'lang' as lang,
    body ->> 'account_acct' as account_acct,
    body ->> 'content_text' as content_text,
    coalesce(body ->> 'content_text', '') as text,
    body ->> 'hashtag_tracked' as hashtag_tracked,
    case when json_type(body, '$.tags') = 'ARRAY'
        then array_to_string([coalesce(tag, '') for tag in (body ->> '$.tags[*]')], ',')
    end as tags_csv
from objects_of_raw_messages
