"""Arithmetic on measures that may be null, NaN or infinite."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, struct, try_divide, when

from gridlake.functions.wallclock import timestamp_ntz_literal


def finite(name: str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return expr(f"IF(abs(`{name}`) < double('Infinity'), `{name}`, NULL)")


def finite_or_zero(name: str) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return expr(f"IF(abs(`{name}`) < double('Infinity'), `{name}`, 0D)")


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100``, or null when ``denominator`` is 0."""
    return try_divide(numerator, denominator) * 100


def round_metric(value: Column | str) -> Column:
    """Round to two decimal places, half away from zero, as used for gold-layer metrics."""
    return F.round(value, 2)


def value_time_struct(value: Column, timestamp: Column) -> Column:
    """Build a struct of ``value`` and ``at`` for use as an argmax key.

    Its maximum holds the largest value, with ties broken by the earliest timestamp.
    """
    tiebreaker = timestamp_ntz_literal("1970-01-01") - timestamp
    return struct(
        value.alias("value"), tiebreaker.alias("earliness"), timestamp.alias("at")
    )


def stable_mean(value: Column) -> Column:
    """Return a mean aggregate that avoids floating-point error when all values are equal."""
    return when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))
