select hashtag, day, count(*) as posts from post_hashtags where day is not null group by hashtag, day
