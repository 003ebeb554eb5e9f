select day, hashtag, posts, week_before / 7 as baseline, (posts - baseline) / sqrt(baseline + 1) as score, is_new
from (
    select today.day, today.hashtag, today.posts, count(earlier.day) = 0 as is_new,
        coalesce(sum(earlier.posts) filter (earlier.day >= today.day - 7), 0) as week_before
    from hashtag_days today
    left join hashtag_days earlier on earlier.hashtag = today.hashtag and earlier.day < today.day
    group by all
)
where posts >= 5 and 7 * posts >= 3 * week_before and day >= (select min(day) + 7 from posts)
