with ranked as (
    select *, (row_number() over (partition by day order by posts desc, hashtag))::int as rank from hashtag_days
)
select today.day, today.rank, today.hashtag, today.posts,
    yesterday.rank as previous_rank, coalesce(yesterday.posts, 0) as previous_posts
from ranked today
left join ranked yesterday on yesterday.hashtag = today.hashtag and yesterday.day = today.day - 1
where today.rank <= 10
