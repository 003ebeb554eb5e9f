select *, unnest(hashtags) as hashtag from posts
