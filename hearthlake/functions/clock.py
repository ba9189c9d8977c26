"""Date and timestamp helpers independent of the system clock and the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date of the current market export. Jobs that need "today" take it as ``as_of``.
EXPORT_DATE = date(2025, 6, 19)

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def start_of_day(day: date) -> Column:
    """Return midnight UTC on ``day`` as a timestamp literal."""
    return F.lit(datetime.combine(day, time.min, UTC))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    epoch_hours = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR)
    return F.timestamp_seconds(epoch_hours * _SECONDS_PER_HOUR)
