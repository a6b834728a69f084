"""Fixed parameters of the nightly warehouse run the jobs reproduce by default.

Deliveries run up to 2025-01-31 23:59:59 UTC; the run's clock (``as_of``) is
the first instant after them. Every job also takes these as arguments.
"""

import datetime as dt

UTC = dt.timezone.utc

# Clock of the nightly run: current flags, created_ts and last_updated use it.
AS_OF = dt.datetime(2025, 2, 1, tzinfo=UTC)
# Clock of the following run, which merges the January sales feed.
NEXT_RUN = dt.datetime(2025, 2, 2, tzinfo=UTC)
# Calendar range of the gold date dimension, both ends included.
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2030-12-31"
