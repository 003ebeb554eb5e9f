with versions as (
    select id, original.polarity as first_polarity, edited.polarity as last_polarity,
        list_sort([tag for tag in edited.hashtags if not list_contains(original.hashtags, tag)]) as added,
        list_sort([tag for tag in original.hashtags if not list_contains(edited.hashtags, tag)]) as removed
    from (select * from first_posts join scores_of_first_posts using (text)) as original
    join scored_posts as edited using (id)
)
select id, first_polarity, last_polarity,
    array_to_string(added, ',') as added_hashtags_csv,
    array_to_string(removed, ',') as removed_hashtags_csv
from versions
where first_polarity <> last_polarity or len(added) + len(removed) > 0
