select *, unnest(hashtags) as hashtag from first_posts where created_at is not null
