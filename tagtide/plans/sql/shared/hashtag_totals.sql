select hashtag, count(*) as posts from post_hashtags group by hashtag
