select delivery_id, compound, neutral_share, compound_label as label
from deliveries join scores_of_deliveries using (text)
