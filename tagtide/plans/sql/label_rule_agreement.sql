select label as band_label, sign_label, compound_label, count(*) as posts, count(*) / sum(count(*)) over () as share
from scored_posts
group by label, sign_label, compound_label
