select msg_partition, msg_offset, hashtag, coalesce(sentiment_polarity, polarity) as sentiment_polarity,
    record_texts.sentiment_polarity is null as backfilled
from record_texts join scores_of_record_texts using (text)
