select distinct lower(hashtag) as hashtag from watchlist
