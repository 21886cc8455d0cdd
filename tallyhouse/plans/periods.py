"""Default reporting dates for the plans."""

from datetime import date

# As-of date for warehouse reports.
REPORT_DATE = date(2026, 6, 1)

# As-of date for feed reports: the day after the last delivery.
FEED_REPORT_DATE = date(2026, 12, 1)

# First monthly churn status snapshot: one month after the calendar starts.
FIRST_SNAPSHOT = date(2022, 2, 1)

# The last full year before the report date.
SPEND_START = date(2025, 1, 1)
SPEND_END = date(2025, 12, 31)

# The last winter season before the report date.
SEASON_START = date(2025, 11, 15)
SEASON_END = date(2026, 2, 14)
