select hashtag, window_start, id as trigger_id, received_at as raised_at
from first_post_hashtags join watched using (hashtag) join scores_of_first_posts using (text)
where label = 'negative'
qualify row_number() over (partition by hashtag, window_start order by delivery_id) = 3
