select (row_number() over (order by count(*) desc, min([delivery_id, place])))::int as rank, hashtag, count(*) as count
from (
    select delivery_id, unnest([tag.name for tag in tags]) as hashtag, generate_subscripts(tags, 1) as place
    from statuses
    where account.username is not null and content is not null and created_at is not null
)
where hashtag is not null
group by hashtag
qualify rank <= 10
