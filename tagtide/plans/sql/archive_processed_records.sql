select msg_partition, msg_offset, msg_time, "user", content, hashtag, "timestamp", sentiment_polarity from records
