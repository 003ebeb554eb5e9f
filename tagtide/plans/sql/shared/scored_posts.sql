select * from posts join scores_of_posts using (text)
