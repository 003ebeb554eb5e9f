with days as (
    select day, hashtag, count(*) as posts, avg(polarity) as mean from scored_hashtags group by all
)
select days.day, days.hashtag, posts, round(mean::decimal(18, 14), 9)::double as mean_polarity,
    count(*) as baseline_posts,
    round(avg(polarity)::decimal(18, 14), 9)::double as baseline_polarity,
    round((mean - avg(polarity))::decimal(18, 14), 9)::double as shift
from days
join scored_hashtags earlier on earlier.hashtag = days.hashtag and earlier.day between days.day - 7 and days.day - 1
group by days.day, days.hashtag, posts, mean
having posts >= 3 and baseline_posts >= 3 and abs(shift) >= 0.2
