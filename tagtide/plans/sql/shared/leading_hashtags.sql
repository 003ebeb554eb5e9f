select (row_number() over (order by count(*) desc, min(arrival)))::int as rank, hashtag, count(*) as count
from records
group by hashtag
qualify rank <= 10
