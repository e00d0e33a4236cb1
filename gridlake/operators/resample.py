"""Resample readings to one value per clock hour or calendar day.

After resampling, the length of a grid's series is bounded by its date range, regardless of its
reporting frequency. One window partition can then hold all daily rows of a grid (at most 366 a
year); hourly rows are processed in time buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, floor, lag, sequence, when

from gridlake.functions.numeric import finite, stable_mean
from gridlake.functions.wallclock import HOURS_PER_DAY, day_of, epoch_hour
from gridlake.schema import GRID, TIME

TIME_BUCKET_HOURS = 30 * HOURS_PER_DAY


def filter_finite(readings: DataFrame, *measures: str) -> DataFrame:
    """Return the readings in which all ``measures`` are finite."""
    for name in measures:
        readings = readings.filter(finite(name).isNotNull())
    return readings


def hourly_demand(
    readings: DataFrame, agg_fn: Callable[[str], Column] = avg
) -> DataFrame:
    """Aggregate finite ``demand_mw`` values per ``grid_id`` and epoch ``hour``."""
    return (
        filter_finite(readings, "demand_mw")
        .groupBy(GRID, epoch_hour().alias("hour"))
        .agg(agg_fn("demand_mw").alias("demand_mw"))
    )


def with_previous_hour(
    hourly: DataFrame, lag_cols: Mapping[str, str], reach: int = 1
) -> DataFrame:
    """Add lagged values from the grid's previous row, if it is at most ``reach`` hours earlier.

    ``lag_cols`` maps each new column to its source column. The last hours of each time bucket are
    replicated into the next, so that buckets can be processed by separate tasks.
    """
    if reach > TIME_BUCKET_HOURS:
        raise ValueError(f"reach must not exceed {TIME_BUCKET_HOURS} hours.")
    hour = col("hour")
    window = Window.partitionBy(GRID, "stretch").orderBy("hour")
    bucket = floor(hour / TIME_BUCKET_HOURS)
    last_bucket = floor((hour + reach) / TIME_BUCKET_HOURS)
    in_lookback = hour - lag(hour).over(window) <= reach
    lagged = {
        name: when(in_lookback, lag(src).over(window)) for name, src in lag_cols.items()
    }
    return (
        hourly.withColumn("stretch", explode(sequence(bucket, last_bucket)))
        .withColumns(lagged)
        .filter(col("stretch") == bucket)
        .drop("stretch")
    )


def daily_means(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return ``mean_mw`` of the finite values, if any, per ``grid_id``, ``day`` and ``measure``."""
    return (
        readings.groupBy(GRID, day_of().alias("day"))
        .agg(*(stable_mean(finite(name)).alias(name) for name in measures))
        .unpivot([GRID, "day"], list(measures), "measure", "mean_mw")
        .filter("mean_mw IS NOT NULL")
    )


def demand_profiles(readings: DataFrame) -> DataFrame:
    """Return a ``profile`` of 24 hourly means of positive demand per ``grid_id`` and ``day``.

    Hours without positive demand are null.
    """
    hourly_means = (
        f"avg(IF(hour = {hour}, demand_mw, NULL))" for hour in range(HOURS_PER_DAY)
    )
    return (
        readings.filter(finite("demand_mw") > 0)
        .select(GRID, day_of().alias("day"), F.hour(TIME).alias("hour"), "demand_mw")
        .groupBy(GRID, "day")
        .agg(expr(f"array({', '.join(hourly_means)})").alias("profile"))
    )
