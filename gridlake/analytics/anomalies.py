"""Outlier detection for daily generation within each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    greatest,
    inline,
    lit,
    nullif,
    sequence,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from gridlake.functions.numeric import stable_mean
from gridlake.functions.wallclock import day_of, month_of
from gridlake.operators.resample import filter_finite
from gridlake.schema import GRID

MAX_STDDEVS = 2.5


def score_days(readings: DataFrame, max_deviations: float = MAX_STDDEVS) -> DataFrame:
    """Compute the z-score of each day's mean generation within its month and flag anomalies."""
    daily_mean = col("avg_generation_mw")
    month_window = Window.partitionBy(GRID, "month")
    has_variance = F.min(daily_mean).over(month_window) < F.max(daily_mean).over(
        month_window
    )
    z_score = try_divide(
        daily_mean - avg(daily_mean).over(month_window),
        stddev_samp(daily_mean).over(month_window),
    )
    return (
        _daily_generation(readings)
        .select(
            GRID,
            "day",
            daily_mean,
            avg(daily_mean).over(month_window).alias("month_mean_mw"),
            when(has_variance, z_score).alias("z_score"),
        )
        .withColumn(
            "is_anomaly", coalesce(F.abs("z_score") > max_deviations, lit(False))
        )
    )


def clip_days(readings: DataFrame, max_deviations: float = MAX_STDDEVS) -> DataFrame:
    """Sigma-clip daily generation until no outliers remain, giving each month's baseline.

    A month has at most 31 days, so clipping runs on an array in one row, with no Spark job per
    pass. ``passes`` holds the initial values and those left after each pass that removed outliers.
    """

    def apply_clip_pass(passes: Column, pass_number: Column) -> Column:
        inliers = element_at(passes, -1)
        updated_passes = array_union(
            passes, array(_filter_within_stddevs(inliers, max_deviations))
        )
        return when(size(passes) == pass_number, updated_passes).otherwise(passes)

    values = col("days.avg_generation_mw")
    value = col("avg_generation_mw")
    passes = aggregate(sequence(lit(1), size(values)), array(values), apply_clip_pass)
    inlier_pass_count = size(
        F.filter("passes", lambda inliers: array_contains(inliers, value))
    )
    return (
        _daily_generation(readings)
        .groupBy(GRID, "month")
        .agg(sort_array(collect_list(struct("day", value))).alias("days"))
        .withColumn("passes", passes)
        .withColumn("baseline_mw", _compute_moments(element_at("passes", -1))["mean"])
        .select(GRID, inline("days"), "passes", "baseline_mw")
        .withColumn("removed_in_round", nullif(inlier_pass_count, size("passes")))
        .select(GRID, "day", value, "removed_in_round", "baseline_mw")
    )


def _daily_generation(readings: DataFrame) -> DataFrame:
    return (
        filter_finite(readings, "generation_mw")
        .groupBy(GRID, day_of().alias("day"))
        .agg(stable_mean(col("generation_mw")).alias("avg_generation_mw"))
        .withColumn("month", month_of("day"))
    )


def _filter_within_stddevs(values: Column, max_deviations: float) -> Column:
    """Keep the values within ``max_deviations`` sample standard deviations of the mean."""

    def filter_inliers(moments: Column) -> Column:
        variance = moments["squares"] / greatest(moments["count"] - 1, lit(1))
        threshold = sqrt(variance) * max_deviations
        return F.filter(
            values, lambda value: F.abs(value - moments["mean"]) <= threshold
        )

    return _compute_moments(values, filter_inliers)


def _compute_moments(values: Column, finish=None) -> Column:
    """Compute the count, mean and sum of squared deviations of an array.

    Uses Welford's algorithm, which is exact when all values are equal.
    """

    def update_moments(moments: Column, value: Column) -> Column:
        count = moments["count"] + 1
        delta = value - moments["mean"]
        return struct(
            count.alias("count"),
            (moments["mean"] + delta / count).alias("mean"),
            (moments["squares"] + delta * delta * moments["count"] / count).alias(
                "squares"
            ),
        )

    initial_moments = expr("struct(0 AS count, 0D AS mean, 0D AS squares)")
    return aggregate(values, initial_moments, update_moments, finish)
