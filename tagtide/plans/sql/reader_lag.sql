with lags as (
    select reader_group, commits.msg_partition, (committed_at at time zone 'UTC')::date as day,
        greatest(coalesce(max(msg_offset) + 1 - next_offset, 0), 0) as behind
    from offset_commits as commits
    left join raw_messages on raw_messages.msg_partition = commits.msg_partition and msg_time <= committed_at
    group by reader_group, commits.msg_partition, committed_at, next_offset
)
select reader_group, msg_partition, day, count(*) as commits, avg(behind) as mean_lag, max(behind) as max_lag
from lags
group by all
