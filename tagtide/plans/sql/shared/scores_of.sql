-- Both scorers' results for each distinct `text` of a table.
select *,
    case when polarity > 0.1 then 'positive' when polarity < -0.1 then 'negative' else 'neutral' end as label,
    case when polarity > 0 then 'positive' when polarity < 0 then 'negative' else 'neutral' end as sign_label,
    case when compound > 0.1 then 'positive' when compound < -0.1 then 'negative' else 'neutral' end as compound_label
from (
    select text, count(w) as words, count(score) as known_words,
        coalesce(round(avg(score)::decimal(18, 12), 6)::double, 0) as polarity,
        coalesce(round(avg(subjectivity)::decimal(18, 12), 6)::double, 0) as subjectivity,
        coalesce(round(sum(valence) / sqrt(sum(valence) ^ 2 + 15), 4), 0) as compound,
        coalesce(count(*) filter (valence = 0) / sum(abs(valence) + 1), 0) as neutral_share
    from (select distinct text from $table) left join tokens_of_$table using (text)
    group by text
)
