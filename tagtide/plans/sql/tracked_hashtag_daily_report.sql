select hashtag_tracked, (posted_at at time zone 'UTC')::date as day,
    count(*) as posts, count(distinct account_acct) as accounts,
    count(*) filter (label = 'positive') as positive,
    count(*) filter (label = 'neutral') as neutral,
    count(*) filter (label = 'negative') as negative,
    round(avg(polarity)::decimal(18, 14), 9)::double as mean_polarity
from (
    select * from times_of_raw_v1
    where id is not null and hashtag_tracked is not null
    qualify row_number() over (partition by id, hashtag_tracked order by arrival desc) = 1
)
join scores_of_raw_v1 using (text)
where posted_at is not null
group by all
