with recursive links as (
    select pairs.hashtag, related
    from hashtag_pairs pairs
    join hashtag_totals one on one.hashtag = pairs.hashtag
    join hashtag_totals other on other.hashtag = pairs.related
    where together >= 2 and 10 * together >= one.posts + other.posts - together
),
reached(origin, hashtag) as (
    select hashtag, hashtag from hashtag_totals
    union
    select origin, related from reached join links using (hashtag)
)
select hashtag, min(origin) as cluster, count(*) over (partition by min(origin)) as cluster_size
from reached
group by hashtag
