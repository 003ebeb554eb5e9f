select hashtag, count(*) as posts, sum(0.5 ^ ((epoch_us(as_of) - epoch_us(created_at)) / 86400e6)) as heat, as_of
from (select *, (select max(created_at) from first_posts) as as_of from first_post_hashtags)
group by hashtag, as_of
