select hashtag, (row_number() over (partition by hashtag order by created_at desc nulls last, id desc))::int as rank,
    id, created_at, account.acct as acct, content
from post_hashtags join watched using (hashtag)
qualify rank <= 40
