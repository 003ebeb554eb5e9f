select msg_partition, msg_offset, account_acct, left(text, 60) || '...' as preview,
    compound as polarity, neutral_share as subjectivity, compound_label as label
from raw_v1 join scores_of_raw_v1 using (text)
where content_text is not null
