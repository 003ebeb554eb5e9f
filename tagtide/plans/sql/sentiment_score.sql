select delivery_id, polarity, subjectivity, label, sign_label
from deliveries join scores_of_deliveries using (text)
