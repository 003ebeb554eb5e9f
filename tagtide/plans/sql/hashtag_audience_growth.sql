with weeks as (
    select distinct hashtag, account_id, date_trunc('week', day)::date as week_start
    from post_hashtags
    where day is not null and account_id is not null
)
select *, (sum(new_accounts) over (partition by hashtag order by week_start))::bigint as total_accounts
from (
    select hashtag, week_start, count(*) as accounts, count(*) filter (used_before is null) as new_accounts,
        count(*) filter (used_before = week_start - 7) as retained_accounts
    from (
        select *, lag(week_start) over (partition by hashtag, account_id order by week_start) as used_before
        from weeks
    )
    group by all
)
