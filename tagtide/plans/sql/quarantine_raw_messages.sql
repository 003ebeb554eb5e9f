select msg_partition, msg_offset, reason, coalesce(octet_length(msg_value), 0) as value_bytes
from judged_messages
where reason is not null
