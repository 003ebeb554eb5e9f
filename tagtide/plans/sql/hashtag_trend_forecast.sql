with calendar as (
    select hashtag, unnest(range(14))::int as place, (select max(day) from posts) as last_day from hashtag_totals
),
series as (
    select calendar.*, coalesce(posts, 0) as day_posts
    from calendar left join hashtag_days on hashtag_days.hashtag = calendar.hashtag and day = last_day - 13 + place
)
select hashtag, sum(day_posts)::bigint as posts, round(regr_slope(day_posts, place), 9) as slope,
    last_day + 1 as forecast_day,
    round(greatest(0, regr_intercept(day_posts, place) + 14 * regr_slope(day_posts, place)), 9) as forecast
from series
group by hashtag, last_day
having sum(day_posts) >= 5
