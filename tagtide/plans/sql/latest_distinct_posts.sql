select (row_number() over (order by first_arrival))::int as place, * exclude (first_arrival)
from (
    select "user", content, "timestamp", string_agg(distinct hashtag, ',' order by hashtag) as hashtags_csv,
        count(*) as records, min(arrival) as first_arrival
    from records
    group by all
    order by first_arrival desc
    limit 20
)
