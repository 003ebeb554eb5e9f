with verdicts as (
    select band_percent, held_out,
        rating = case
            when polarity > band_percent / 100 then 'positive'
            when polarity < -band_percent / 100 then 'negative'
            else 'neutral'
        end as is_right
    from (select *, unnest(range(51)) as band_percent from rated join scores_of_rated using (text))
)
select *, row_number() over (order by train_accuracy desc, band_percent) = 1 as chosen
from (
    select band_percent::int as band_percent,
        avg(is_right::int) filter (not held_out) as train_accuracy,
        avg(is_right::int) filter (held_out) as test_accuracy
    from range(51) bands(band_percent) left join verdicts using (band_percent)
    group by all
)
