select lower(hashtag) as hashtag, count(*) as records, count(sentiment_polarity) as scored,
    count(*) filter (sentiment_polarity > 0.1) as positive,
    count(*) filter (sentiment_polarity < -0.1) as negative,
    round(avg(sentiment_polarity)::decimal(18, 14), 9)::double as mean_polarity,
    max(msg_time) as last_seen
from records
group by lower(hashtag)
