-- Both directions of every pair of hashtags that share a post.
select one.hashtag, other.hashtag as related, count(*) as together
from post_hashtags one
join post_hashtags other on one.id = other.id and one.hashtag <> other.hashtag
group by all
