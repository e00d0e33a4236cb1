"""Frequency, duration and severity of load shedding."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    bit_count,
    bit_or,
    col,
    count,
    desc,
    expr,
    length,
    lit,
    row_number,
    split,
    when,
)

from gridlake.functions.numeric import finite, percent, value_time_struct
from gridlake.functions.wallclock import day_of, interval_to_hours, month_of
from gridlake.operators.resample import filter_finite
from gridlake.operators.runs import find_runs
from gridlake.schema import GRID, TIME


def is_shedding() -> Column:
    """Return a predicate for readings whose load shedding is finite and positive."""
    return finite("load_shedding") > 0


def episodes(
    readings: DataFrame, max_step: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Group consecutive shedding readings into episodes, with their peak and total shedding."""
    shedding = col("load_shedding")
    with_metrics = readings.withColumns(
        {
            "reading_count": lit(1),
            "peak": value_time_struct(shedding, col(TIME)),
            "total": shedding,
        }
    )
    aggregations = {"reading_count": F.sum, "peak": F.max, "total": F.sum}
    return find_runs(
        with_metrics, when(is_shedding(), True), max_step, aggregations
    ).selectExpr(
        GRID,
        "start AS episode_start",
        "end AS episode_end",
        "reading_count",
        "peak.value AS peak_shedding_mw",
        "peak.at AS peak_at",
        "total AS total_shedding_mwh",
    )


def monthly_severity(readings: DataFrame) -> DataFrame:
    """Summarize :func:`episodes`, shedding days and the longest daily streak per grid and month."""
    duration = interval_to_hours(col("episode_end") - col("episode_start")) + 1
    episodes_by_month = episodes(readings).groupBy(
        GRID, month_of("episode_start").alias("month")
    )
    episode_stats = episodes_by_month.agg(
        count("*").alias("episode_count"),
        avg(duration).alias("avg_duration_hours"),
        F.max(duration).alias("max_duration_hours"),
        avg("peak_shedding_mw").alias("avg_peak_mw"),
    )
    # Build a bitmask with one bit per day of the month, so a streak is a run of set bits.
    day_mask = bit_or(
        when(is_shedding(), expr(f"shiftleft(1L, day({TIME}))")).otherwise(0)
    )
    day_stats = readings.groupBy(GRID, month_of().alias("month")).agg(
        bit_count(day_mask).alias("shedding_days"),
        length(array_max(split(F.bin(day_mask), "0"))).alias("longest_streak_days"),
    )
    return episode_stats.join(day_stats, [GRID, "month"], "right").fillna(
        0, "episode_count"
    )


def worst_days(readings: DataFrame, top: int = 10) -> DataFrame:
    """Return each grid's ``top`` days, ranked by the percentage of demand shed."""
    rank_window = Window.partitionBy(GRID).orderBy(desc("shedding_pct"), "day")
    return (
        filter_finite(readings, "load_shedding", "demand_mw")
        .groupBy(GRID, day_of().alias("day"))
        .agg(
            F.sum("load_shedding").alias("shedding_mwh"),
            F.sum("demand_mw").alias("demand_mwh"),
        )
        .filter("shedding_mwh > 0 AND demand_mwh > 0")
        .withColumn("shedding_pct", percent("shedding_mwh", "demand_mwh"))
        .withColumn("day_rank", row_number().over(rank_window))
        .filter(col("day_rank") <= top)
        .select(GRID, "day_rank", "day", "shedding_mwh", "demand_mwh", "shedding_pct")
    )
