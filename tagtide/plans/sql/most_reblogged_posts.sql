select day, (row_number() over (partition by day order by accounts desc, reblogs desc, original_id))::int as rank,
    original_id, original_acct, accounts, reblogs
from (
    select day, reblog.id as original_id, min(reblog.acct) as original_acct,
        count(distinct account_id) as accounts, count(*) as reblogs
    from posts
    where day is not null and reblog.id is not null
    group by all
)
qualify rank <= 10
