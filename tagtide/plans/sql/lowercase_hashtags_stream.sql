select "user", content, hashtags_csv, "timestamp", lower(unnest(hashtags)) as hashtag from raw_v2
