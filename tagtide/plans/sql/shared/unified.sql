select msg_partition, msg_offset, v1.msg_value, v1.utf8, v1.body,
    case when v1.id is not null then 'v1'
        when coalesce(v2."user", v2.content, v2."timestamp") is not null then 'v2'
        else 'bad'
    end as payload,
    case payload when 'v1' then v1.account_acct when 'v2' then v2."user" end as "user",
    case payload when 'v1' then v1.content_text when 'v2' then v2.content end as content,
    case payload when 'v1' then v1.tags_csv when 'v2' then v2.hashtags_csv end as hashtags_csv,
    case payload when 'v1' then v1.time_text when 'v2' then v2."timestamp" end as time_text
from raw_v1 v1 join raw_v2 v2 using (msg_partition, msg_offset)
