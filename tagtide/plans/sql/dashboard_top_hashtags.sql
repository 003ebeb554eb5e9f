select * from leading_hashtags
