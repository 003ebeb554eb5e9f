select topic, msg_partition,
    lag(msg_offset) over by_offset + 1 as first_missing,
    msg_offset - 1 as last_missing,
    msg_offset - lag(msg_offset) over by_offset - 1 as missing,
    lag(msg_time) over by_offset as time_before,
    msg_time as time_after
from (select 'raw' as topic, * from raw_messages union all select 'processed', * from processed_messages)
window by_offset as (partition by topic, msg_partition order by msg_offset)
qualify missing > 0
