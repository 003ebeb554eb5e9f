with runs as (
    select *, day - (row_number() over (partition by hashtag order by day))::int as run from hashtag_days
),
days as (
    select hashtag, count(*) as active_days, first(day order by posts desc, day) as peak_day,
        max(posts) as peak_posts, max(run_length) as longest_streak
    from (select *, count(*) over (partition by hashtag, run) as run_length from runs)
    group by hashtag
),
spans as (
    select hashtag, count(*) as posts, min(created_at) as first_at, max(created_at) as last_at,
        first(id order by created_at, id) as first_post
    from post_hashtags
    where created_at is not null
    group by hashtag
)
select * from spans join days using (hashtag)
