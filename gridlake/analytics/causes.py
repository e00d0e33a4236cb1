"""Root-cause analysis of load shedding: demand and each source compared with their baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from gridlake.analytics.shedding import episodes, is_shedding
from gridlake.functions.numeric import finite
from gridlake.functions.wallclock import HOURS_PER_DAY, day_of, epoch_hour
from gridlake.schema import GRID, SOURCES, TIME

COMPARED_MEASURES = ("demand_mw", *SOURCES)


def against_calm_hours(readings: DataFrame, lookback_days: int = 14) -> DataFrame:
    """Compare each measure's mean during an episode with its no-shedding baseline.

    A reading's baseline is the mean for the same hour of day over the previous ``lookback_days``,
    using only hours without load shedding. Readings with no value or no baseline are excluded.
    """

    def build_comparison(name: str) -> Column:
        actual = col(name)
        baseline = col("usual")[name]
        is_comparable = actual.isNotNull() & baseline.isNotNull()
        return struct(
            lit(name).alias("measure"),
            count_if(is_comparable).alias("compared_readings"),
            avg(when(is_comparable, actual)).alias("actual_mw"),
            avg(when(is_comparable, baseline)).alias("baseline_mw"),
        )

    return (
        _assign_episodes(readings)
        .join(_compute_baseline_levels(readings, lookback_days), [GRID, "hour"])
        .groupBy(GRID, "episode_start")
        .agg(array(*map(build_comparison, COMPARED_MEASURES)).alias("comparisons"))
        .select(GRID, "episode_start", inline("comparisons"))
    )


def _assign_episodes(readings: DataFrame) -> DataFrame:
    """Return each shedding reading with its ``hour`` and ``episode_start``.

    Each episode emits a marker row for every day it spans. ``episode_start`` is then forward-filled
    from the markers within each grid and day.
    """
    episode_days = explode(sequence(day_of("episode_start"), day_of("episode_end")))
    markers = episodes(readings).select(
        GRID,
        episode_days.alias("day"),
        col("episode_start").alias(TIME),
        "episode_start",
    )
    shedding_readings = readings.filter(is_shedding()).select(
        GRID,
        day_of().alias("day"),
        TIME,
        epoch_hour().alias("hour"),
        *(finite(name).alias(name) for name in COMPARED_MEASURES),
    )
    latest_start = F.max("episode_start").over(
        Window.partitionBy(GRID, "day").orderBy(TIME)
    )
    combined = shedding_readings.unionByName(markers, allowMissingColumns=True)
    return combined.withColumn("episode_start", latest_start).filter("hour IS NOT NULL")


def _compute_baseline_levels(readings: DataFrame, lookback_days: int) -> DataFrame:
    """Compute each measure's baseline mean (``usual``) for every grid and hour with shedding."""
    has_no_shedding = col("deepest") <= 0
    lookback_window = (
        Window.partitionBy(GRID, pmod("hour", HOURS_PER_DAY))
        .orderBy("hour")
        .rangeBetween(-lookback_days * HOURS_PER_DAY, -HOURS_PER_DAY)
    )
    baselines = (
        avg(when(has_no_shedding, col(name))).over(lookback_window).alias(name)
        for name in COMPARED_MEASURES
    )
    return (
        readings.groupBy(GRID, epoch_hour().alias("hour"))
        .agg(
            F.max(finite("load_shedding")).alias("deepest"),
            *(avg(finite(name)).alias(name) for name in COMPARED_MEASURES),
        )
        .select(GRID, "hour", "deepest", struct(*baselines).alias("usual"))
        .filter(~has_no_shedding)
    )
