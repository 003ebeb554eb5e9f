select lower(coalesce(language, '')) as lang, count(*) as posts,
    count(*) filter (words = 0) as empty_posts,
    count(*) filter (words > 0 and known_words = 0) as unread_posts,
    count(*) filter (known_words > 0 and label = 'neutral') as neutral_posts,
    sum(words)::bigint as tokens,
    sum(known_words)::bigint as scoring_tokens,
    scoring_tokens / nullif(tokens, 0) as coverage
from scored_posts
group by lang
