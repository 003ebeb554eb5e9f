select msg_partition, msg_offset, account_acct, left(text, 60) || '...' as preview, polarity, subjectivity, label
from raw_v1 join scores_of_raw_v1 using (text)
where content_text is not null
