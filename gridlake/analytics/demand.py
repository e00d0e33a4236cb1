"""Peaks, ramps, profiles and the distribution of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    hour,
    lit,
    min_by,
    percentile_approx,
    sequence,
    weekday,
    when,
)

from gridlake.functions.numeric import finite, percent, value_time_struct
from gridlake.functions.wallclock import day_of, hour_start, month_of
from gridlake.operators.ranks import MAX_TASK_ROWS, rank_values
from gridlake.operators.resample import hourly_demand, filter_finite, with_previous_hour
from gridlake.schema import EVENING_PEAK, GRID, REMARKS, TIME

PERCENTILES = {"p05_mw": 0.05, "p50_mw": 0.5, "p95_mw": 0.95, "p99_mw": 0.99}
CURVE_STEPS = 20


def daily_peaks(readings: DataFrame) -> DataFrame:
    """Compute each day's peak demand, load factor, record-high flag and marked evening peak."""
    demand = col("demand_mw")
    peak = col("peak.value")
    marked_at = when(col(REMARKS) == EVENING_PEAK, col(TIME))
    grid_window = Window.partitionBy(GRID).orderBy("day")
    preceding_window = grid_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        filter_finite(readings, "demand_mw")
        .groupBy(GRID, day_of().alias("day"))
        .agg(
            F.max(value_time_struct(demand, col(TIME))).alias("peak"),
            avg(demand).alias("mean"),
            F.min(marked_at).alias("marked_peak_at"),
            min_by(demand, marked_at).alias("marked_peak_mw"),
        )
        .select(
            GRID,
            "day",
            peak.alias("peak_demand_mw"),
            col("peak.at").alias("peak_at"),
            when(peak > 0, col("mean") / peak).alias("load_factor"),
            coalesce(peak > F.max(peak).over(preceding_window), lit(True)).alias(
                "is_record"
            ),
            "marked_peak_at",
            "marked_peak_mw",
        )
    )


def supply_gaps(readings: DataFrame) -> DataFrame:
    """Compute the generation deficit, demand coverage and largest shortfall per grid and day."""
    gap = col("demand_mw") - col("generation_mw")
    max_gap = F.max(value_time_struct(gap, col(TIME)))
    return (
        filter_finite(readings, "demand_mw", "generation_mw")
        .groupBy(GRID, day_of().alias("day"))
        .agg(
            count("*").alias("reading_count"),
            count_if(gap > 0).alias("deficit_readings"),
            F.sum(greatest(gap, lit(0.0))).alias("deficit_mwh"),
            max_gap["value"].alias("max_gap_mw"),
            max_gap["at"].alias("max_gap_at"),
            percent(F.sum("generation_mw"), F.sum("demand_mw")).alias("coverage_pct"),
        )
    )


def weekly_profile(readings: DataFrame) -> DataFrame:
    """Compute mean demand, generation and shedding frequency by weekday (1 is Monday) and hour."""
    shedding = finite("load_shedding")
    time_keys = [
        (weekday(day_of()) + 1).alias("weekday"),
        hour(TIME).alias("hour_of_day"),
    ]
    return readings.groupBy(GRID, *time_keys).agg(
        count("*").alias("reading_count"),
        avg(finite("demand_mw")).alias("avg_demand_mw"),
        avg(finite("generation_mw")).alias("avg_generation_mw"),
        percent(count_if(shedding > 0), count(shedding)).alias("shedding_pct"),
    )


def duration_curve(
    readings: DataFrame, max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Compute the load duration curve per grid and year.

    Returns the exact demand met or exceeded in 0%, 5%, ... 100% of the readings.
    """
    year = F.year(day_of()).alias("year")
    demand_values = filter_finite(readings, "demand_mw").select(GRID, year, "demand_mw")
    # In descending order, a value occupies ranks above + 1 through above + copies. Step k selects
    # rank ceil(total * k / steps), or rank 1 when k is 0.
    first_step = expr(f"IF(above = 0, 0, above * {CURVE_STEPS} DIV total + 1)")
    last_step = expr(f"(above + copies) * {CURVE_STEPS} DIV total")
    return (
        rank_values(demand_values, [GRID, "year"], "demand_mw", max_task_rows)
        .withColumn("above", expr("total - below - copies"))
        .filter(first_step <= last_step)
        .withColumn("step", explode(sequence(first_step, last_step)))
        .select(
            GRID,
            "year",
            (col("step") * (100 // CURVE_STEPS)).cast("int").alias("exceeded_pct"),
            "demand_mw",
            col("total").alias("reading_count"),
        )
    )


def estimate_percentiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate monthly demand percentiles using mergeable sketches.

    The relative rank error is at most ``1 / accuracy``.
    """
    estimates = percentile_approx("demand_mw", list(PERCENTILES.values()), accuracy)
    return (
        filter_finite(readings, "demand_mw")
        .groupBy(GRID, month_of().alias("month"))
        .agg(
            count("*").alias("reading_count"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def monthly_ramps(readings: DataFrame) -> DataFrame:
    """Find each month's largest hour-over-hour increase and decrease in hourly peak demand."""
    ramp, ramp_at = col("ramp"), col("at")
    return (
        with_previous_hour(hourly_demand(readings, F.max), {"previous_mw": "demand_mw"})
        .select(
            GRID,
            hour_start("hour").alias("at"),
            expr("demand_mw - previous_mw AS ramp"),
        )
        .filter(ramp.isNotNull())
        .groupBy(GRID, month_of(ramp_at).alias("month"))
        .agg(
            count("*").alias("ramp_count"),
            avg(F.abs(ramp)).alias("avg_abs_ramp_mw"),
            F.max(ramp).alias("max_ramp_mw"),
            F.max(value_time_struct(ramp, ramp_at))["at"].alias("max_ramp_at"),
            F.min(ramp).alias("min_ramp_mw"),
            F.max(value_time_struct(-ramp, ramp_at))["at"].alias("min_ramp_at"),
        )
    )


def system_peaks(readings: DataFrame) -> DataFrame:
    """Find each month's system-wide peak hour and each grid's coincident demand."""
    hourly = (
        hourly_demand(readings)
        .select(GRID, hour_start("hour").alias("at"), "demand_mw")
        .withColumn("month", month_of("at"))
    )
    monthly_peaks = (
        hourly.groupBy("month", "at")
        .agg(F.sum("demand_mw").alias("total"))
        .groupBy("month")
        .agg(F.max(value_time_struct(col("total"), col("at"))).alias("peak"))
        .selectExpr("month", "peak.at AS peak_hour", "peak.value AS total_demand_mw")
    )
    # Safe to broadcast: one row per calendar month, regardless of the number of grids and readings.
    return (
        hourly.join(broadcast(monthly_peaks), "month")
        .groupBy("month", GRID, "peak_hour", "total_demand_mw")
        .agg(
            expr("max(IF(at = peak_hour, demand_mw, NULL)) AS grid_demand_mw"),
            F.max("demand_mw").alias("own_peak_mw"),
        )
        .filter("grid_demand_mw IS NOT NULL")
    )
