select window_start, hashtag, count(*) as posts, count(distinct account_id) as accounts
from post_hashtags
where created_at is not null
group by all
