"""Generation mix analytics: source shares, rollups, level shifts and load following."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    format_string,
    least,
    lit,
    rank,
    regr_slope,
    try_divide,
    when,
)

from gridlake.functions.numeric import finite, finite_or_zero, percent
from gridlake.functions.wallclock import epoch_hour, month_of
from gridlake.operators.dedup import deduplicate_by_key
from gridlake.operators.resample import daily_means, with_previous_hour
from gridlake.schema import (
    FOSSIL_SOURCES,
    GRID,
    HOME_SOURCES,
    IMPORT_LINKS,
    RENEWABLE_SOURCES,
    SOURCES,
)

SOURCE_GROUPS = {
    "fossil_mwh": FOSSIL_SOURCES,
    "renewable_mwh": RENEWABLE_SOURCES,
    "import_mwh": IMPORT_LINKS,
}

# Splits whose gains are within this relative tolerance count as tied, to absorb rounding error.
TIE_TOLERANCE = 1e-12


def source_shares(readings: DataFrame) -> DataFrame:
    """Compute the energy, share and rank of each of the ten sources per grid and month."""
    month_window = Window.partitionBy(GRID, "month")
    return (
        _monthly_totals(readings)
        .unpivot([GRID, "month"], SOURCES, "source", "total_mwh")
        .withColumns(
            {
                "share_pct": percent(
                    "total_mwh", F.sum("total_mwh").over(month_window)
                ),
                "source_rank": rank().over(month_window.orderBy(desc("total_mwh"))),
            }
        )
    )


def energy_rollup(readings: DataFrame) -> DataFrame:
    """Roll up fossil, renewable and imported energy by month, year and all time.

    Totals are computed per grid and across all grids. These six grouping sets are expanded from
    monthly totals rather than individual readings.
    """
    year = F.year("month")
    month = F.month("month")
    all_label = lit("all")
    grid_scopes = array(col(GRID).cast("string"), all_label)
    time_scopes = array(
        format_string("%04d-%02d", year, month), format_string("%04d", year), all_label
    )
    sums = [
        F.sum(expr(" + ".join(group))).alias(name)
        for name, group in SOURCE_GROUPS.items()
    ]
    total = expr(" + ".join(SOURCE_GROUPS))
    return (
        _monthly_totals(readings)
        .withColumn("grid_scope", explode(grid_scopes))
        .withColumn("time_scope", explode(time_scopes))
        .groupBy("grid_scope", "time_scope")
        .agg(F.sum("reading_count").alias("reading_count"), *sums)
        .withColumn("renewable_pct", percent("renewable_mwh", total))
        .withColumn("import_pct", percent("import_mwh", total))
    )


def level_shifts(readings: DataFrame, min_days: int = 3) -> DataFrame:
    """Find the best single change point in daily mean output per grid and domestic source.

    Minimizing the within-segment sum of squares is equivalent to maximizing the between-segment
    sum of squares, which can be computed for every candidate split from running sums.
    """
    source_window = Window.partitionBy(GRID, "source").orderBy("day")
    preceding_window = source_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = source_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gain = expr("days_before * days_after * pow(mean_after_mw - mean_before_mw, 2)")
    candidate_splits = (
        daily_means(readings, HOME_SOURCES)
        .withColumnRenamed("measure", "source")
        .withColumns(
            {
                "days_before": count("*").over(preceding_window),
                "days_after": count("*").over(full_window)
                - count("*").over(preceding_window),
                "sum_before": F.sum("mean_mw").over(preceding_window),
                "sum_after": F.sum("mean_mw").over(full_window)
                - F.sum("mean_mw").over(preceding_window),
                "varies": F.min("mean_mw").over(full_window)
                < F.max("mean_mw").over(full_window),
            }
        )
        .filter(col("varies") & (least("days_before", "days_after") >= min_days))
        .withColumns(
            {
                "mean_before_mw": try_divide("sum_before", "days_before"),
                "mean_after_mw": try_divide("sum_after", "days_after"),
            }
        )
        .withColumn("gain", gain)
        .withColumn(
            "is_best",
            col("gain") >= F.max("gain").over(full_window) * (1 - TIE_TOLERANCE),
        )
    )
    return deduplicate_by_key(
        candidate_splits.filter("is_best"), [GRID, "source"], ["day"]
    ).select(
        GRID,
        "source",
        col("day").alias("shift_day"),
        "days_before",
        "days_after",
        "mean_before_mw",
        "mean_after_mw",
    )


def load_following(readings: DataFrame) -> DataFrame:
    """Estimate each source's share of the hourly change in total generation, per grid.

    ``following_share`` is the least-squares slope of the source's change against the total change:
    near 0 for base load, and highest for the plants that operators ramp. Hourly peaks are used
    because, unlike means, they don't depend on summation order. ``ramp_count`` is the sample
    size. The share is null when the total change is constant.
    """
    measures = ("generation_mw", *SOURCES)
    hourly_peaks = readings.groupBy(GRID, epoch_hour().alias("hour")).agg(
        *(F.max(finite(name)).alias(name) for name in measures)
    )
    total_has_variance = F.min("generation_mw") < F.max("generation_mw")
    return (
        with_previous_hour(
            hourly_peaks, {f"previous_{name}": name for name in measures}
        )
        .selectExpr(GRID, *(f"{name} - previous_{name} AS {name}" for name in measures))
        .unpivot([GRID, "generation_mw"], SOURCES, "source", "change_mw")
        .filter("generation_mw IS NOT NULL AND change_mw IS NOT NULL")
        .groupBy(GRID, "source")
        .agg(
            count("*").alias("ramp_count"),
            when(total_has_variance, regr_slope("change_mw", "generation_mw")).alias(
                "following_share"
            ),
        )
    )


def _monthly_totals(readings: DataFrame) -> DataFrame:
    return readings.groupBy(GRID, month_of().alias("month")).agg(
        count("*").alias("reading_count"),
        *(F.sum(finite_or_zero(name)).alias(name) for name in SOURCES),
    )
