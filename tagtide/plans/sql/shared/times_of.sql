-- A table with `posted_at`, the instant of its `time_text`.
select *,
    case when regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
        then try_cast(time_text as timestamptz)
    end as posted_at
from $table
