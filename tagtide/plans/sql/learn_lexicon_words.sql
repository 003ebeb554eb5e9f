with training as (
    select * from rated where not held_out and rating <> 'neutral'
),
rates as (
    select w, count(*) filter (rating = 'positive') as positive_posts,
        count(*) filter (rating = 'negative') as negative_posts,
        (positive_posts + 1) / (select count(*) + 2 from training where rating = 'positive') as a,
        (negative_posts + 1) / (select count(*) + 2 from training where rating = 'negative') as b
    from training join (select distinct text, w from tokens_of_rated) using (text)
    where w not in (select w from lexicon)
    group by w
    having count(*) >= 5
)
select w, positive_posts, negative_posts, round((a - b) / (a + b), 9) as polarity from rates
