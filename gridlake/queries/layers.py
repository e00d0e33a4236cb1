"""Build, update and inspect the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from gridlake.functions.parsing import has_invalid_measure
from gridlake.functions.wallclock import day_of, month_of
from gridlake.operators.strict import strict_readings
from gridlake.operators.summaries import (
    compare_daily_to_monthly,
    daily_mix,
    day_totals,
    summarize_by_month,
)
from gridlake.plans import bronze, gold, silver, upkeep
from gridlake.runtime import run_concurrently, snapshot, temporary_snapshots
from gridlake.schema import GRID, MEASURES, READING_KEY, SILVER_COLUMNS
from gridlake.sources.datasets import raw_readings, reading_history
from gridlake.sources.lakehouse import Lakehouse, run_sql
from gridlake.sources.layouts import MONTH_PARTITION

MONTHLY_PEAK_READINGS = """
SELECT r.grid_id, r.datetime, r.demand_mw, r.load_shedding, r.remarks,
       d.total_generation_mwh AS day_generation_mwh,
       m.avg_demand_mw AS month_avg_demand_mw
FROM silver_readings r
JOIN gold_monthly_demand_summary m
  ON m.grid_id = r.grid_id
 AND m.month = trunc(to_date(r.datetime), 'month')
 AND m.peak_demand_mw = round(r.demand_mw, 2)
JOIN gold_daily_generation_mix d
  ON d.grid_id = r.grid_id AND d.day = to_date(r.datetime)
WHERE abs(r.demand_mw) < double('Infinity')
"""


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from all of bronze, keeping the first valid row per grid and timestamp."""
    lake = Lakehouse.scratch(spark)
    silver.rebuild_silver(lake, raw_readings(spark, data_dir))
    return lake.readings.read().drop("seq", "batch_id", "received_at")


def silver_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate silver from the batches in which every row passes strict schema validation."""
    lake = Lakehouse.scratch(spark)
    raw_df = raw_readings(spark, data_dir)
    silver.recreate_strict_silver(lake, raw_df, silver.validate_batches(lake, raw_df))
    return lake.readings.read().select("seq", "batch_id", *SILVER_COLUMNS)


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new bronze readings into existing silver and return each row with its origin."""
    lake = create_lakehouse_with_history(spark, data_dir)
    silver.merge_bronze(
        lake, raw_readings(spark, data_dir), silver.ConflictPolicy.STORED
    )
    origin = coalesce("last_action", lit("stored"))
    return lake.readings.read().select(*SILVER_COLUMNS, origin.alias("origin"))


def silver_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each reading's latest arrival into silver and return rows with their merge action."""
    lake = create_lakehouse_with_history(spark, data_dir)
    silver.merge_bronze(
        lake, raw_readings(spark, data_dir), silver.ConflictPolicy.LATEST_ARRIVAL
    )
    action = coalesce("last_action", lit("kept"))
    return lake.readings.read().select(*SILVER_COLUMNS, action.alias("action"))


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined rows with unambiguous fixes and return the readings added to silver."""
    lake = Lakehouse.scratch(spark)
    silver.rebuild_silver(lake, raw_readings(spark, data_dir))
    silver.merge_repairs(lake)
    repaired = lake.readings.read(isnotnull("repaired_columns"))
    return repaired.select("seq", *SILVER_COLUMNS, "repaired_columns")


def silver_compaction(
    spark: SparkSession, data_dir: str, appends: int = 4
) -> DataFrame:
    """Load silver in several appends, compact each month, and return readings with file counts."""
    lake = Lakehouse.scratch(spark)
    history = reading_history(spark, data_dir)
    for bucket in range(appends):
        lake.readings.append(
            history.filter(pmod(xxhash64(*READING_KEY), appends) == bucket)
        )
    file_counts = upkeep.compact_silver(lake)
    readings = lake.readings.stored().join(broadcast(file_counts), MONTH_PARTITION)
    return readings.select(*SILVER_COLUMNS, "files_before", "files_after")


def load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back every batch containing an invalid measure and report the impact per day."""
    lake = create_lakehouse_from_bronze(spark, data_dir)
    rolled_back = upkeep.withdraw_batches(
        lake, lake.raw_readings.read().filter(has_invalid_measure(MEASURES))
    )
    is_replaced = col("is_replaced")
    day_keys = [GRID, "day"]
    changes = rolled_back.groupBy(GRID, day_of().alias("day")).agg(
        count_if(is_replaced).alias("replaced_readings"),
        count_if(~is_replaced).alias("removed_readings"),
    )
    daily = (
        lake.daily.read()
        .select(*day_keys, "record_count")
        .join(changes, day_keys, "full")
        .fillna(0)
    )
    unchanged_count = (col("record_count") - col("replaced_readings")).alias(
        "kept_readings"
    )
    counts = daily.select(
        *day_keys, unchanged_count, "replaced_readings", "removed_readings"
    )
    return counts.join(lake.comparison.read(), day_keys, "left")


def daily_generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of daily energy per source."""
    lake = Lakehouse.scratch(spark)
    lake.daily.overwrite(daily_mix(day_totals(reading_history(spark, data_dir))))
    return lake.daily.read().orderBy(GRID, "day")


def monthly_demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of monthly demand, generation and load shedding."""
    lake = Lakehouse.scratch(spark)
    lake.monthly.overwrite(
        summarize_by_month(day_totals(reading_history(spark, data_dir)))
    )
    return lake.monthly.read().orderBy(GRID, "month")


def daily_vs_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table comparing daily generation with monthly demand."""
    lake = Lakehouse.scratch(spark)
    with temporary_snapshots(spark):
        totals = snapshot(day_totals(reading_history(spark, data_dir)))
        lake.comparison.overwrite(
            compare_daily_to_monthly(daily_mix(totals), summarize_by_month(totals))
        )
    return lake.comparison.read().orderBy(GRID, "day")


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all gold tables from existing silver and summarize them per grid and month."""
    lake = Lakehouse.scratch(spark)
    gold.rebuild_gold(lake, reading_history(spark, data_dir))
    return gold.gold_overview(lake)


def gold_build_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate gold from strict silver, and return its comparison table."""
    lake = Lakehouse.scratch(spark)
    raw_df = raw_readings(spark, data_dir)
    gold.recreate_strict_gold(
        lake, strict_readings(raw_df, silver.validate_batches(lake, raw_df))
    )
    return lake.comparison.read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze into silver and refresh gold for the affected months, flagging their days."""
    lake = create_lakehouse_with_gold(spark, data_dir)
    silver.merge_bronze(
        lake, raw_readings(spark, data_dir), silver.ConflictPolicy.STORED
    )
    stale_days = snapshot(silver.find_stale_days(lake))
    gold.refresh_gold(lake, stale_days)
    refreshed_months = stale_days.groupBy(GRID, month_of("day").alias("month")).agg(
        expr("true AS refreshed")
    )
    comparison = lake.comparison.read().withColumn("month", month_of("day"))
    return (
        comparison.join(refreshed_months, [GRID, "month"], "left")
        .fillna(False, "refreshed")
        .drop("month")
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze, silver and gold, and count the rows of the five tables."""
    return create_lakehouse_from_bronze(spark, data_dir).row_counts()


def layer_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and truncate the five tables, reporting sizes and whether schemas were preserved."""
    lake = Lakehouse.scratch(spark)
    history = reading_history(spark, data_dir)
    lake.create_layers()
    run_concurrently(
        spark,
        lambda: bronze.append_rows(lake, raw_readings(spark, data_dir)),
        lambda: lake.readings.append(history),
        lambda: gold.rebuild_gold(lake, history),
    )
    lake.create_layers()
    return lake.truncate()


def sql_over_layers(
    spark: SparkSession, data_dir: str, text: str = MONTHLY_PEAK_READINGS
) -> DataFrame:
    """Run SQL over silver and gold. The default query returns each month's peak-demand readings."""
    history = reading_history(spark, data_dir)
    totals = snapshot(day_totals(history))
    daily = daily_mix(totals)
    monthly = summarize_by_month(totals)
    tables = {
        "silver.readings": history,
        "gold.daily_generation_mix": daily,
        "gold.monthly_demand_summary": monthly,
        "gold.daily_vs_monthly": compare_daily_to_monthly(daily, monthly),
    }
    return run_sql(spark, text, tables)


def create_lakehouse_from_bronze(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a lakehouse, load the raw readings into bronze, and build silver and gold."""
    lake = Lakehouse.scratch(spark)
    raw_df = raw_readings(spark, data_dir)
    run_concurrently(
        spark,
        lambda: bronze.append_rows(lake, raw_df),
        lambda: silver.rebuild_silver(lake, raw_df),
    )
    gold.rebuild_gold(lake, lake.readings.read())
    return lake


def create_lakehouse_with_history(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a lakehouse and load the reading history into silver."""
    lake = Lakehouse.scratch(spark)
    lake.readings.append(reading_history(spark, data_dir))
    return lake


def create_lakehouse_with_gold(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a lakehouse, load the reading history into silver, and build gold from it."""
    lake = Lakehouse.scratch(spark)
    history = reading_history(spark, data_dir)
    run_concurrently(
        spark,
        lambda: lake.readings.append(history),
        lambda: gold.rebuild_gold(lake, history),
    )
    return lake
