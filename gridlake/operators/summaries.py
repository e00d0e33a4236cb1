"""Aggregate silver into the three gold summary tables.

Two conventions apply throughout. Each reading counts as one hour regardless of the reporting
frequency, so "MWh" is a plain sum of MW. NaN is not treated as missing: it propagates through sums
and compares greater than every number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, try_divide

from gridlake.functions.numeric import percent, round_metric
from gridlake.functions.wallclock import HOURS_PER_DAY, day_of, month_of
from gridlake.schema import GRID, TIME

# Maps each total column of the daily table to the measure that it sums.
DAILY_TOTALS = {
    "total_gas_mwh": "gas",
    "total_liquid_fuel_mwh": "liquid_fuel",
    "total_coal_mwh": "coal",
    "total_hydro_mwh": "hydro",
    "total_solar_mwh": "solar",
    "total_wind_mwh": "wind",
    "total_import_hvdc_mwh": "india_bheramara_hvdc",
    "total_generation_mwh": "generation_mw",
}

# Energy sources that a grid may not have, so a day without values totals 0 rather than null.
ZERO_WHEN_ABSENT = ("solar", "wind", "india_bheramara_hvdc")


def day_totals(silver: DataFrame) -> DataFrame:
    """Compute the unrounded sums and counts per grid and day from which all of gold is derived.

    Measure columns missing from silver are treated as null.
    """
    sum_cols = (*DAILY_TOTALS.values(), "demand_mw", "load_shedding")
    missing_cols = set(sum_cols) - set(silver.columns)
    return (
        silver.withColumns({name: lit(None).cast("double") for name in missing_cols})
        .filter(col(TIME).isNotNull())
        .groupBy(GRID, day_of().alias("day"))
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            count("demand_mw").alias("demand_count"),
            count("generation_mw").alias("generation_count"),
            count("load_shedding").alias("shedding_count"),
            F.max("demand_mw").alias("peak_demand"),
            F.max("load_shedding").alias("peak_shedding"),
            count("*").alias("record_count"),
        )
    )


def daily_mix(totals: DataFrame) -> DataFrame:
    """Return the energy per source for each grid and day of :func:`day_totals`."""

    def get_total(measure: str) -> Column:
        return (
            coalesce(measure, lit(0.0)) if measure in ZERO_WHEN_ABSENT else col(measure)
        )

    metrics = [
        round_metric(get_total(src)).alias(name) for name, src in DAILY_TOTALS.items()
    ]
    return totals.select(GRID, "day", *metrics, "record_count")


def summarize_by_month(totals: DataFrame, *, net_outages: bool = False) -> DataFrame:
    """Aggregate demand, generation and load shedding from :func:`day_totals` per grid and month.

    ``had_outages`` is true if any reading has positive load shedding. With ``net_outages``, the
    monthly sum must be positive instead, so that negative corrections can cancel an outage.
    """
    demand = F.sum("demand_mw")
    shedding = F.sum("load_shedding")
    outage_metric = shedding if net_outages else F.max("peak_shedding")

    def rounded_mean(total: Column, count_col: str) -> Column:
        return round_metric(try_divide(total, F.sum(count_col)))

    return totals.groupBy(GRID, month_of("day").alias("month")).agg(
        rounded_mean(demand, "demand_count").alias("avg_demand_mw"),
        round_metric(F.max("peak_demand")).alias("peak_demand_mw"),
        rounded_mean(F.sum("generation_mw"), "generation_count").alias(
            "avg_generation_mw"
        ),
        rounded_mean(shedding, "shedding_count").alias("avg_load_shedding_mw"),
        round_metric(shedding).alias("total_load_shedding_mwh"),
        round_metric(percent(shedding, demand)).alias("load_shedding_pct"),
        coalesce(outage_metric > 0, lit(False)).alias("had_outages"),
    )


def reading_totals(silver: DataFrame) -> DataFrame:
    """Project each reading to the input schema of :func:`summarize_by_month`.

    Used by streaming queries, which aggregate only once.
    """
    return silver.filter(col(TIME).isNotNull()).select(
        GRID,
        day_of().alias("day"),
        "demand_mw",
        "generation_mw",
        "load_shedding",
        isnotnull("demand_mw").cast("int").alias("demand_count"),
        isnotnull("generation_mw").cast("int").alias("generation_count"),
        isnotnull("load_shedding").cast("int").alias("shedding_count"),
        col("demand_mw").alias("peak_demand"),
        col("load_shedding").alias("peak_shedding"),
    )


def compare_daily_to_monthly(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Join each day to its month and add generation as a percentage of average daily demand.

    The percentage uses the published, rounded figures and assumes a full day. The monthly side
    grows with the number of grids, so Spark decides from its size whether to broadcast it.
    """
    avg_daily_demand = col("avg_demand_mw") * HOURS_PER_DAY
    return (
        daily.withColumn("month", month_of("day"))
        .join(monthly, [GRID, "month"])
        .select(
            GRID,
            "day",
            "total_generation_mwh",
            "total_gas_mwh",
            "total_coal_mwh",
            "total_hydro_mwh",
            *(
                col(name).alias(f"month_{name}")
                for name in ("avg_demand_mw", "peak_demand_mw", "had_outages")
            ),
            round_metric(percent("total_generation_mwh", avg_daily_demand)).alias(
                "generation_to_monthly_demand_ratio"
            ),
        )
    )
