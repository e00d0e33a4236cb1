"""Rolling averages, year-over-year growth and linear trends for demand and generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    month,
    regr_r2,
    regr_slope,
    unix_date,
    when,
    year,
)

from gridlake.functions.numeric import finite, percent
from gridlake.functions.wallclock import day_of, month_of
from gridlake.operators.resample import daily_means, filter_finite
from gridlake.schema import GRID, TOTALS

DAYS_PER_YEAR = 365.25


def rolling_demand(readings: DataFrame) -> DataFrame:
    """Compute daily mean demand, its trailing 7-day and 30-day means, and the 30-day peak."""
    date_window = Window.partitionBy(GRID).orderBy("date_number")
    window_7d = date_window.rangeBetween(-6, 0)
    window_30d = date_window.rangeBetween(-29, 0)
    return (
        filter_finite(readings, "demand_mw")
        .groupBy(GRID, day_of().alias("day"))
        .agg(avg("demand_mw").alias("avg_demand_mw"), F.max("demand_mw").alias("peak"))
        .withColumn("date_number", unix_date("day"))
        .select(
            GRID,
            "day",
            "avg_demand_mw",
            avg("avg_demand_mw").over(window_7d).alias("avg_7d_mw"),
            avg("avg_demand_mw").over(window_30d).alias("avg_30d_mw"),
            count("*").over(window_30d).cast("int").alias("days_in_30d"),
            F.max("peak").over(window_30d).alias("peak_30d_mw"),
        )
    )


def against_last_year(readings: DataFrame) -> DataFrame:
    """Compare monthly mean demand, generation and shedding year over year."""
    month_index = year("month") * 12 + month("month")
    prior_year_window = (
        Window.partitionBy(GRID, "measure").orderBy(month_index).rangeBetween(-12, -12)
    )
    current = col("avg_mw")
    prior = col("prior_avg_mw")
    return (
        readings.groupBy(GRID, month_of().alias("month"))
        .agg(*(avg(finite(name)).alias(name) for name in TOTALS))
        .unpivot([GRID, "month"], TOTALS, "measure", "avg_mw")
        .withColumn("prior_avg_mw", F.max(current).over(prior_year_window))
        .withColumn("growth_pct", when(prior > 0, percent(current - prior, prior)))
    )


def linear_trends(readings: DataFrame) -> DataFrame:
    """Fit least-squares trend lines to each grid's daily mean demand and generation."""
    epoch_day = unix_date("day").cast("double")
    mean = col("mean_mw")
    has_variance = F.min(mean) < F.max(mean)
    slope = when(has_variance, regr_slope(mean, epoch_day)).otherwise(0.0)
    return (
        daily_means(readings, ["demand_mw", "generation_mw"])
        .groupBy(GRID, "measure")
        .agg(
            count("*").alias("day_count"),
            (slope * DAYS_PER_YEAR).alias("slope_mw_per_year"),
            (avg(mean) + slope * (F.max(epoch_day) - avg(epoch_day))).alias(
                "trend_end_mw"
            ),
            when(has_variance, regr_r2(mean, epoch_day)).alias("r_squared"),
        )
        .filter("day_count >= 2")
    )
