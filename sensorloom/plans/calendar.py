"""Dates the scheduled jobs run against.

The daily reports take the run date as a parameter; these are the defaults
used for the period the landed readings cover.  Pass another ``as_of`` (for
example ``datetime.date.today()``) to report on a live feed.
"""

import datetime as dt

# Run date of the seven-day and staleness reports.
RUN_DATE = dt.date(2026, 11, 30)

# Calendar period of the gap-filled daily counts, both ends included.
PERIOD_START = dt.date(2026, 6, 1)
PERIOD_END = dt.date(2026, 11, 30)

# Files that landed before this instant were loaded by earlier incremental runs.
INCREMENTAL_LOADED_BEFORE = dt.datetime(2026, 9, 1)

# Recent reports keep rows dated on or after the run date minus this many days.
RECENT_DAYS = 7
