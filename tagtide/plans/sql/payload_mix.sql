select msg_partition, payload, count(*) as messages, count(reason) as faulty from judged_messages group by all
