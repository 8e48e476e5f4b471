"""Default job parameters. Jobs never derive a date from the system clock."""

import datetime as dt

# The date to refresh or extract.
TARGET_DATE = dt.date(2024, 2, 29)

# Start date after a restart for lines without a cursor, and the first date considered recent.
START_DAY = dt.date(2024, 3, 4)

# Cutoff times at which a log replay processes the rows received so far.
EARLY_CUTOFF = dt.datetime(2024, 2, 19, 12)
CUTOFF = dt.datetime(2024, 3, 4, 12)
TWO_MINUTE_CUTOFFS = tuple(
    CUTOFF + dt.timedelta(minutes=minutes) for minutes in (0, 2, 4)
)

# Facts with a request date before this date are archived.
ARCHIVE_BEFORE = dt.date(2024, 3, 11)

# The operator and work order to look up.
OPERATOR = "OP001004"
ORDER = "WO-001000007"

# Models are trained on cycles before this date and applied to cycles on or after it.
HOLDOUT_START = dt.date(2024, 3, 11)
