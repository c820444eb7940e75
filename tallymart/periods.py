"""Default reporting period for date-dependent jobs."""

from datetime import date, datetime

# Service launch date.
PERIOD_START = date(2025, 1, 1)

# Closing timestamp (UTC) and closing date of the period.
PERIOD_CLOSE = datetime(2026, 6, 30, 14)
CLOSING_DAY = PERIOD_CLOSE.date()

# Start timestamps of the period's final month and final year.
CLOSING_MONTH = datetime(PERIOD_CLOSE.year, PERIOD_CLOSE.month, 1)
CLOSING_YEAR = datetime(PERIOD_CLOSE.year, 1, 1)

# Start of change data capture (CDC) for messages.
CAPTURE_START = datetime(2026, 5, 1)

# First prediction date for each model. Training uses only earlier dates.
CHURN_CUTOFF = date(2026, 5, 31)
FORECAST_START = date(2026, 5, 4)
