select hashtag, count(*) filter (not deleted) as live_posts, count(*) filter (deleted) as deleted_posts
from (select hashtag, id in (select status_id from status_deletes) as deleted from post_hashtags)
group by hashtag
