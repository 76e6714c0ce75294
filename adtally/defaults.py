"""Default reporting timestamps.

Jobs never read the system clock, so reruns and backfills are deterministic. Jobs that need the
current time take an ``as_of`` argument that defaults to these values; a scheduler passes its own.
"""

from datetime import datetime, timedelta

# End of the reporting period covered by the stored tables.
AS_OF = datetime(2026, 5, 1)

# End of the additional period covered by the live event feed.
FEED_AS_OF = datetime(2026, 5, 15)

# A user with no events for this many days is considered churned.
CHURN_DAYS = 30

# Models are trained on events before this time and evaluated on the following 30 days.
TRAINING_CUTOFF = AS_OF - timedelta(days=30)
