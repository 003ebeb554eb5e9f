select lower(spelling) as hashtag, sum(uses)::bigint as count, count(*) as spellings,
    first(spelling order by uses desc, spelling) as display, max(uses) as display_count
from (select hashtag as spelling, count(*) as uses from records group by hashtag)
group by lower(spelling)
