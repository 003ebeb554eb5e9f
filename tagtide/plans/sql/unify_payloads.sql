select msg_partition, msg_offset, payload, "user", content, hashtags_csv, posted_at from times_of_unified
