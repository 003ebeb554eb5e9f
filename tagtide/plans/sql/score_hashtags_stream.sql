select "user", content, "timestamp", unnest(hashtags) as hashtag, polarity as sentiment_polarity
from raw_v2 join scores_of_raw_v2 using (text)
