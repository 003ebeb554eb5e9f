select msg_partition, msg_offset, "user", content, len(hashtags)::int as n_hashtags, hashtags_csv, "timestamp"
from raw_v2
