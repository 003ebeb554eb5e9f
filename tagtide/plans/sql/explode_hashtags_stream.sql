select "user", content, hashtags_csv, "timestamp", unnest(hashtags) as hashtag from raw_v2
