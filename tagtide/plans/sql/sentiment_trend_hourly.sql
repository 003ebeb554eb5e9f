select window_start, count(*) as posts,
    count(*) filter (label = 'positive') as positive,
    count(*) filter (label = 'neutral') as neutral,
    count(*) filter (label = 'negative') as negative,
    round(avg(polarity)::decimal(18, 14), 9)::double as mean_polarity
from scored_posts
where created_at is not null
group by window_start
