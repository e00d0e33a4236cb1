"""Calendar arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` all convert through the session time zone,
which shifts readings that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, make_dt_interval, to_date, trunc

from gridlake.schema import TIME

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600


def timestamp_ntz_literal(timestamp: datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(str(timestamp)).cast("timestamp_ntz")


def span(duration: timedelta) -> Column:
    """Create an interval literal that can be compared with the difference of two timestamps."""
    return expr(f"make_dt_interval(0, 0, 0, {duration.total_seconds():f})")


def day_of(timestamp: Column | str = TIME) -> Column:
    """Return the timestamp's calendar date."""
    return to_date(timestamp)


def month_of(timestamp: Column | str = TIME) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return trunc(to_date(timestamp), "month")


def epoch_hour(col_name: str = TIME) -> Column:
    """Return whole wall-clock hours since 1970, a cheap key that increases by one each hour."""
    return expr(
        f"unix_date(to_date(`{col_name}`)) * {HOURS_PER_DAY} + hour(`{col_name}`)"
    )


def hour_start(epoch_hours: Column | str) -> Column:
    """Convert an :func:`epoch_hour` value to the timestamp at the start of that hour."""
    return timestamp_ntz_literal("1970-01-01") + make_dt_interval(hours=epoch_hours)


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval.cast("decimal(18,6)").cast("double")


def interval_to_hours(interval: Column) -> Column:
    """Convert an interval to fractional hours."""
    return interval_to_seconds(interval) / SECONDS_PER_HOUR
