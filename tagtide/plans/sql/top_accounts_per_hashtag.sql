select hashtag, (row_number() over (partition by hashtag order by count(*) desc, account_id))::int as rank,
    account_id, count(*) as posts, count(*) / sum(count(*)) over (partition by hashtag) as share
from post_hashtags
where account_id is not null
group by hashtag, account_id
qualify rank <= 3
