select (row_number() over (order by arrival))::int as place, "user", content, hashtag, "timestamp", sentiment_polarity
from (select * from records order by arrival desc limit 20)
