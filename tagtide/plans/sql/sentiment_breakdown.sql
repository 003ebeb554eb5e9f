select coalesce(code, 'ALL') as lang, coalesce(is_reblog::varchar, 'ALL') as reblog,
    coalesce(is_sensitive::varchar, 'ALL') as sensitive, count(*) as posts,
    count(*) filter (label = 'positive') as positive,
    count(*) filter (label = 'neutral') as neutral,
    count(*) filter (label = 'negative') as negative,
    round(avg(polarity)::decimal(18, 14), 9)::double as mean_polarity
from (
    select lower(coalesce(language, '')) as code, reblog is not null as is_reblog, sensitive is true as is_sensitive,
        label, polarity
    from scored_posts
)
group by cube (code, is_reblog, is_sensitive)
having count(*) > 0
