select (row_number() over (order by created_at desc nulls last, id desc))::int as rank, id, created_at, content
from post_hashtags
where hashtag = 'science'
qualify rank <= 40
