"""Hourly resampling and time-weighted energy for readings with mixed sampling intervals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    lead,
    least,
    when,
)

from gridlake.functions.numeric import finite
from gridlake.functions.wallclock import (
    day_of,
    epoch_hour,
    hour_start,
    interval_to_hours,
    span,
)
from gridlake.operators.resample import hourly_demand, with_previous_hour
from gridlake.schema import GRID, MEASURES, TIME, TOTALS


def hourly_means(readings: DataFrame) -> DataFrame:
    """Compute the mean of every measure for each grid and clock hour that has readings."""
    means = [avg(finite(name)).alias(name) for name in MEASURES]
    return (
        readings.groupBy(GRID, epoch_hour().alias("hour"))
        .agg(*means, count("*").alias("reading_count"))
        .select(
            GRID, hour_start("hour").alias("hour_start"), *MEASURES, "reading_count"
        )
    )


def fill_demand_gaps(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return hourly demand, linearly interpolating gaps of up to ``max_gap_hours``."""
    lag_columns = {"previous_hour": "hour", "previous_mw": "demand_mw"}
    interpolated = expr(
        "previous_mw + (demand_mw - previous_mw) * (step - back) / step"
    )
    is_filled = col("back") > 0
    return (
        with_previous_hour(
            hourly_demand(readings), lag_columns, reach=max_gap_hours + 1
        )
        .withColumn("step", expr("coalesce(hour - previous_hour, 1)"))
        .withColumn("back", explode(expr("sequence(0, step - 1)")))
        .select(
            GRID,
            hour_start(expr("hour - back")).alias("hour_start"),
            when(is_filled, interpolated)
            .otherwise(col("demand_mw"))
            .alias("demand_mw"),
            is_filled.alias("is_filled"),
        )
    )


def weighted_energy(
    readings: DataFrame, max_hold: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Compute time-weighted daily energy.

    Each reading is weighted by the time until the next reading or midnight, capped at ``max_hold``.
    """
    midnight = date_add("day", 1).cast("timestamp_ntz")
    next_timestamp = lead(TIME).over(Window.partitionBy(GRID, "day").orderBy(TIME))
    hold_duration = least(
        coalesce(next_timestamp, midnight) - col(TIME), span(max_hold)
    )

    def sum_energy(measure: str) -> Column:
        return F.sum(finite(measure) * col("hours"))

    return (
        readings.select(GRID, day_of().alias("day"), TIME, *TOTALS)
        .withColumn("held", hold_duration)
        .withColumn("hours", interval_to_hours(col("held")))
        .groupBy(GRID, "day")
        .agg(
            interval_to_hours(F.sum("held")).alias("covered_hours"),
            sum_energy("generation_mw").alias("generation_mwh"),
            sum_energy("demand_mw").alias("demand_mwh"),
            sum_energy("load_shedding").alias("shedding_mwh"),
            F.sum(finite("generation_mw")).alias("plain_generation_mwh"),
        )
    )
