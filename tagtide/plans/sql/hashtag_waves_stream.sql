with marked as (
    select hashtag, created_at, account_id,
        created_at > lag(created_at) over (partition by hashtag order by created_at) + interval 30 minute
            as after_silence
    from first_post_hashtags
)
select hashtag, min(created_at) as wave_start, max(created_at) as wave_end,
    count(*) as posts, count(distinct account_id) as accounts
from (select *, count(*) filter (after_silence) over (partition by hashtag order by created_at) as wave from marked)
group by hashtag, wave
