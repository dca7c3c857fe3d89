"""Default job parameters, chosen for traffic data from 3 to 7 June 2024."""

PERIOD_START = "04/06/2024 08:15:30"
PERIOD_END = "05/06/2024 08:16:00"

# Retention cutoff: events before this timestamp are eligible for expiry.
RETAIN_FROM = "05/06/2024 00:00:00"

# When the statistics table was last built.
LAST_BUILD = "06/06/2024 08:16:00"

# Broker timestamps at which ingestion is stopped and restarted.
INGEST_STOPS = ("05/06/2024 17:16:00", "06/06/2024 08:16:00")

# Train/test split: models are trained on data before this timestamp and score the rest.
TRAIN_BEFORE = "06/06/2024 00:00:00"

# The start and end of the two periods that a before-and-after study compares.
BEFORE_CHANGE = ("03/06/2024 00:00:00", "04/06/2024 23:59:59")
AFTER_CHANGE = ("05/06/2024 00:00:00", "07/06/2024 23:59:59")

CENTRE_NODE = "CORE"
