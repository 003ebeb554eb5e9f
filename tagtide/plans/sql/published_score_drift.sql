with compared as (
    select (msg_time at time zone 'UTC')::date as day, sentiment_polarity as published, polarity, label,
        case when published > 0.1 then 'positive' when published < -0.1 then 'negative' else 'neutral' end
            as published_label
    from record_texts join scores_of_record_texts using (text)
    where sentiment_polarity is not null
)
select day, count(*) as records,
    round(avg(published)::decimal(18, 14), 9)::double as mean_published,
    round(avg(polarity)::decimal(18, 14), 9)::double as mean_lexicon,
    round(avg(abs(published - polarity))::decimal(18, 14), 9)::double as mean_distance,
    count(*) filter (published_label = label) / count(*) as same_label_share
from compared
group by day
