select msg_partition, msg_offset, sign_label as label,
    count(*) filter (sign_label = 'positive') over so_far as positive,
    count(*) filter (sign_label = 'neutral') over so_far as neutral,
    count(*) filter (sign_label = 'negative') over so_far as negative
from chart_messages join scores_of_chart_messages using (text)
window so_far as (order by arrival)
