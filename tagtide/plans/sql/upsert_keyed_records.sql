select record_key, count(*) over (partition by record_key) as versions,
    msg_time, account_acct, lang, tags_csv, content_text
from (select *, try(decode(msg_key)) as record_key from raw_v1)
where record_key is not null and id is not null
qualify row_number() over (partition by record_key order by arrival desc) = 1
