with verdicts as (
    select rating, unnest(['band', 'sign', 'compound']) as scorer,
        unnest([label, sign_label, compound_label]) as verdict
    from rated join scores_of_rated using (text)
),
classes as (
    select scorer, unnest(['positive', 'neutral', 'negative']) as label
    from (select unnest(['band', 'sign', 'compound']) as scorer)
)
select *, correct / nullif(predicted, 0) as "precision", correct / nullif(rated, 0) as recall,
    2 * correct / nullif(rated + predicted, 0) as f1
from (
    select scorer, label, count(*) filter (rating = label) as rated, count(*) filter (verdict = label) as predicted,
        count(*) filter (rating = label and verdict = label) as correct
    from classes left join verdicts using (scorer)
    group by all
)
