select sign_label as label, count(*) as count,
    (select left(arg_max(text, arrival), 200) || '...' from chart_messages) as latest_preview
from chart_messages join scores_of_chart_messages using (text)
group by sign_label
