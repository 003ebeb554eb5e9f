with parsed as (
    select distinct line_id, if(try(json_type(payload)) = 'OBJECT', payload, null)::json as body
    from feed_lines
    where event_name = 'update'
),
judged as (
    select line_id,
        if(regexp_full_match(body ->> 'id', '[0-9]+'), try_cast(body ->> 'id' as bigint), null) as id,
        case when body is null then 'unreadable' when id is null then 'bad_id' else 'landed' end as outcome,
        if(id is null, null, body) as status
    from parsed
)
select line_id, outcome, id,
    case when regexp_full_match(status ->> 'created_at', '[\d-]{10}[T ][\d:]{8}(\.\d+)?(Z|[+-][\d:]+)')
        then try_cast(status ->> 'created_at' as timestamptz)
    end as created_at,
    status ->> 'language' as language,
    status ->> '$.account.acct' as acct,
    if(id is null, null, json_type(status, '$.reblog') is not distinct from 'OBJECT') as reblog,
    if(json_type(status, '$.sensitive') = 'BOOLEAN', (status ->> 'sensitive') = 'true', null) as sensitive,
    if(id is null, null, coalesce(json_array_length(status, '$.tags'), 0))::int as n_tags,
    status ->> 'content' as content
from judged
