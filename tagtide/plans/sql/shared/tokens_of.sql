-- The tokens of each distinct `text` of a table, with the score and the valence of those that are lexicon words.
with placed as (
    select text, unnest(words) as w, generate_subscripts(words, 1) as place
    from (
        select distinct text, regexp_extract_all(replace(lower(text), '’', ''''), '\pL+(''\pL+)?') as words
        from $table
    )
),
modified as (
    select text, w, kind, polarity, subjectivity, valence,
        if(lag(kind) over earlier = 'intensifier', lag(intensity) over earlier, null) as factor,
        lag(kind) over earlier = 'negation' or (
            lag(kind, 2) over earlier = 'negation'
            and (lag(kind) over earlier = 'intensifier' or length(lag(w) over earlier) = 1)
        ) as negated
    from placed left join lexicon using (w)
    window earlier as (partition by text order by place)
)
select text, w,
    if(kind = 'word', greatest(-1, least(1, polarity * coalesce(factor, 1))) * if(negated, -0.5, 1), null) as score,
    if(kind = 'word', subjectivity, null) as subjectivity,
    case when factor >= 1 then 0.293 when factor < 1 then -0.293 else 0 end as step,
    if(kind = 'word', valence + sign(valence) * step, 0) * if(negated, -0.74, 1) as valence
from modified
