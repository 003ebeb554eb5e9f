select original.hashtag, original.label,
    count(distinct original.id) as originals,
    count(distinct share.reblog.id) as shared_originals,
    count(share.id) as reblogs,
    count(distinct share.account_id) as accounts,
    median((epoch_us(share.created_at) - epoch_us(original.created_at))::double) / 1e6 as median_delay_seconds
from scored_hashtags as original
left join posts as share on share.reblog.id = original.id
where original.reblog is null
group by all
