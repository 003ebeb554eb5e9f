select window_start, hashtag,
    count(*) filter (received_at <= window_start + interval 2 hour) as posts,
    count(*) filter (received_at > window_start + interval 2 hour) as late_posts
from first_post_hashtags
group by all
