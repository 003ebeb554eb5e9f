select distinct *, regexp_replace(coalesce(content, ''), '<[^<]+?>', '', 'g') as text
from rated_posts
where rating in ('positive', 'neutral', 'negative')
