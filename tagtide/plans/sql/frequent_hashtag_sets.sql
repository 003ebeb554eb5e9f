with recursive subsets(id, members) as (
    select id, [hashtag] from post_hashtags join hashtag_totals using (hashtag) where posts >= 3
    union all
    select id, list_append(members, hashtag)
    from subsets join post_hashtags using (id) join hashtag_totals using (hashtag)
    where posts >= 3 and hashtag > members[-1] and len(members) < 4
)
select array_to_string(members, ',') as hashtags_csv, len(members)::int as set_size, count(*) as posts,
    count(*) / (select count(distinct id) from post_hashtags) as support
from subsets
where len(members) > 1
group by members
having count(*) >= 3 and 2000 * count(*) >= (select count(distinct id) from post_hashtags)
