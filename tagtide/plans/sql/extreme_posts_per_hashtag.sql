select hashtag, label,
    (row_number() over (partition by hashtag, label order by abs(polarity) desc, id desc))::int as rank,
    id, polarity, content
from scored_hashtags join watched using (hashtag)
where reblog is null and label <> 'neutral'
qualify rank <= 5
