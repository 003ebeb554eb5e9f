select *, avg(posts) over (order by window_start rows 23 preceding) as mean_24h
from (
    select window_start, count(id) as posts, count(*) filter (len(tags) > 0) as tagged, count(reblog) as reblogs
    from (
        select unnest(generate_series(min(window_start), max(window_start), interval 1 hour)) as window_start
        from posts
    )
    left join posts using (window_start)
    group by window_start
)
