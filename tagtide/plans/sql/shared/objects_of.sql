-- A topic's messages with `body`, the value if that is a UTF-8 JSON object, and their place in arrival order.
select *, if(try(json_type(utf8)) = 'OBJECT', utf8, null)::json as body,
    row_number() over (order by msg_time, msg_partition, msg_offset) as arrival
from (select *, try(decode(msg_value)) as utf8 from $table)
