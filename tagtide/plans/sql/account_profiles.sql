with activity as (
    select account_id, first(account order by delivery_id desc) as latest, count(*) as posts, count(reblog) as reblogs,
        count(distinct day) as active_days, round(avg(polarity)::decimal(18, 14), 9)::double as mean_polarity
    from scored_posts
    where account_id is not null
    group by account_id
),
interests as (
    select account_id, count(*) as hashtags, first(hashtag order by uses desc, hashtag) as top_hashtag
    from (select account_id, hashtag, count(*) as uses from post_hashtags group by all)
    group by account_id
)
select account_id, latest.acct as acct, latest.display_name as display_name, posts, reblogs, active_days,
    coalesce(hashtags, 0) as hashtags, top_hashtag, mean_polarity
from activity left join interests using (account_id)
