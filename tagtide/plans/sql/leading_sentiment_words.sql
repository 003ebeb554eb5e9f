select hashtag, (row_number() over (partition by hashtag order by abs(total_score) desc, word))::int as rank,
    word, uses, total_score
from (
    select hashtag, w as word, count(*) as uses, round(sum(score)::decimal(18, 9), 6)::double as total_score
    from post_hashtags join watched using (hashtag) join tokens_of_posts using (text)
    where score is not null
    group by all
)
where total_score <> 0
qualify rank <= 10
