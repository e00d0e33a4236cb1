"""Quality checks for typed time series: cadence, gaps, frozen feeds and implausible values."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lag,
    length,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from gridlake.functions.numeric import finite, finite_or_zero
from gridlake.functions.wallclock import (
    HOURS_PER_DAY,
    day_of,
    hour_start,
    month_of,
    interval_to_seconds,
    span,
)
from gridlake.operators.ranks import MAX_TASK_ROWS, with_median_and_mad
from gridlake.operators.runs import find_runs
from gridlake.schema import GRID, READING_KEY, SOURCES, TIME

HOUR = timedelta(hours=1)
PRIMARY_MEASURES = ("generation_mw", "demand_mw")


def cadence(readings: DataFrame) -> DataFrame:
    """Count 30-minute, hourly, other sub-hourly and longer reading intervals per grid and month.

    Intraday intervals are computed within daily partitions. Intervals that cross days are derived
    from the daily aggregates.
    """
    day_window = Window.partitionBy(GRID, "day").orderBy(TIME)
    buckets = _interval_conditions().items()
    daily_stats = (
        readings.select(GRID, day_of().alias("day"), TIME)
        .withColumn("step", col(TIME) - lag(TIME).over(day_window))
        .groupBy(GRID, "day")
        .agg(
            count("*").alias("readings"),
            F.min(TIME).alias("first"),
            F.max(TIME).alias("last"),
            F.max("step").alias("longest"),
            *(count_if(condition).alias(name) for name, condition in buckets),
        )
    )
    cross_day_step = col("first") - lag("last").over(
        Window.partitionBy(GRID).orderBy("day")
    )
    return (
        daily_stats.withColumn("step", cross_day_step)
        .groupBy(GRID, month_of("day").alias("month"))
        .agg(
            F.sum("readings").alias("reading_count"),
            *(
                (F.sum(name) + count_if(condition)).alias(name)
                for name, condition in buckets
            ),
            (interval_to_seconds(F.max(greatest("longest", "step"))) / 60).alias(
                "longest_step_minutes"
            ),
        )
    )


def uncovered_hours(readings: DataFrame) -> DataFrame:
    """Return ranges of clock hours with no readings, between each grid's first and last reading.

    Each day's covered hours are encoded as a bitmask, so only one row per day is shuffled.
    """
    day_start_hour = unix_date("day") * HOURS_PER_DAY
    grid_window = Window.partitionBy(GRID).orderBy("day")
    last_covered = lag(day_start_hour + col("last_hour")).over(grid_window)
    earlier_hours_mask = expr("nullif(covered & (shiftleft(1, hour) - 1), 0)")
    prev_covered_hour = coalesce(
        day_start_hour + length(F.bin(earlier_hours_mask)) - 1, "last_covered"
    )
    return (
        readings.groupBy(GRID, day_of().alias("day"))
        .agg(
            expr(f"bit_or(shiftleft(1, hour({TIME}))) AS covered"),
            F.max(F.hour(TIME)).alias("last_hour"),
        )
        .withColumn("last_covered", last_covered)
        .withColumn("hour", explode(sequence(lit(0), "last_hour")))
        .filter("bit_get(covered & ~shiftleft(covered, 1), hour) = 1")
        .select(
            GRID,
            (prev_covered_hour + 1).alias("start"),
            (day_start_hour + col("hour")).alias("end"),
        )
        .filter("start < end")
        .select(
            GRID,
            hour_start("start").alias("gap_start"),
            hour_start("end").alias("gap_end"),
            expr("bigint(end - start) AS missing_hours"),
        )
    )


def frozen_runs(readings: DataFrame, min_length: timedelta = 3 * HOUR) -> DataFrame:
    """Find runs where a grid's generation and demand stay constant for at least ``min_length``."""
    generation, demand = map(finite, PRIMARY_MEASURES)
    run_label = when(
        generation.isNotNull() & demand.isNotNull(), struct(*PRIMARY_MEASURES)
    )
    with_count = readings.withColumn("reading_count", lit(1))
    return find_runs(
        with_count, run_label, HOUR, {"reading_count": F.sum}, min_length
    ).selectExpr(
        GRID, "start AS run_start", "end AS run_end", "reading_count", "label.*"
    )


def unbalanced_readings(readings: DataFrame, tolerance_pct: float = 2) -> DataFrame:
    """Return readings whose source sum differs from total generation by over ``tolerance_pct``."""
    generation = col("generation_mw")
    return (
        readings.select(
            *READING_KEY,
            finite("generation_mw").alias("generation_mw"),
            sum(map(finite_or_zero, SOURCES)).alias("source_sum_mw"),
            sum(finite(name).isNull().cast("int") for name in SOURCES).alias(
                "missing_sources"
            ),
        )
        .withColumn("imbalance_mw", generation - col("source_sum_mw"))
        .filter(F.abs("imbalance_mw") * 100 > F.abs(generation) * tolerance_pct)
        .select(
            *READING_KEY, generation, "source_sum_mw", "imbalance_mw", "missing_sources"
        )
    )


def outliers(
    readings: DataFrame, max_mads: float = 6, max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Find generation and demand outliers using the median absolute deviation (MAD).

    An outlier is more than ``max_mads`` MADs from the median for its grid and month.
    """
    values = readings.select(
        *READING_KEY,
        month_of().alias("month"),
        *(finite(name).alias(name) for name in PRIMARY_MEASURES),
    )
    measure_structs = (
        struct(
            lit(name).alias("measure"),
            col(name).alias("value_mw"),
            col(f"{name}_median").alias("median_mw"),
            col(f"{name}_mad").alias("mad_mw"),
        )
        for name in PRIMARY_MEASURES
    )
    return (
        with_median_and_mad(values, [GRID, "month"], PRIMARY_MEASURES, max_task_rows)
        .select(*READING_KEY, inline(array(*measure_structs)))
        .filter("mad_mw > 0")
        .filter(expr("abs(value_mw - median_mw)") > col("mad_mw") * max_mads)
    )


def _interval_conditions() -> dict[str, Column]:
    step = col("step")
    half_hour = span(HOUR / 2)
    hour = span(HOUR)
    return {
        "half_hour_steps": step == half_hour,
        "hour_steps": step == hour,
        "other_short_steps": (step < hour) & (step != half_hour),
        "long_steps": step > hour,
    }
