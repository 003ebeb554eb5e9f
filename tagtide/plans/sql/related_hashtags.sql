select pairs.hashtag, (row_number() over (partition by pairs.hashtag order by together desc, related))::int as rank,
    related, together, together * (select count(distinct id) from post_hashtags) / (one.posts * other.posts) as lift
from hashtag_pairs pairs
join hashtag_totals one on one.hashtag = pairs.hashtag
join hashtag_totals other on other.hashtag = pairs.related
where together >= 2
qualify rank <= 10
