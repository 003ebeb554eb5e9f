with pairs as (
    select msg_partition, min(msg_offset) as oldest,
        unnest((select list(distinct reader_group) from offset_commits)) as reader_group
    from raw_messages
    group by msg_partition
),
starts as (
    select reader_group, msg_partition,
        coalesce(first(next_offset order by committed_at desc, next_offset desc), min(oldest)) as start_offset
    from pairs left join offset_commits using (reader_group, msg_partition)
    group by reader_group, msg_partition
)
select reader_group, starts.msg_partition, start_offset,
    coalesce(max(msg_offset) + 1, start_offset) as end_offset,
    count(msg_offset) as messages,
    end_offset - start_offset - messages as lost
from starts
left join raw_messages on raw_messages.msg_partition = starts.msg_partition and msg_offset >= start_offset
group by reader_group, starts.msg_partition, start_offset
