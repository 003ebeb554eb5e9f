select hashtag, count(*) as posts,
    count(*) filter (label = 'positive') as positive,
    count(*) filter (label = 'neutral') as neutral,
    count(*) filter (label = 'negative') as negative,
    round(avg(polarity)::decimal(18, 14), 9)::double as mean_polarity,
    round(median(polarity), 9) as median_polarity,
    round(avg(subjectivity)::decimal(18, 14), 9)::double as mean_subjectivity
from scored_hashtags
group by hashtag
