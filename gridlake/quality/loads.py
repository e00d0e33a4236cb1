"""Quality checks for bronze loads: rejected rows, duplicates, conflicts and late-arriving data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    equal_null,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from gridlake.functions.numeric import round_metric
from gridlake.functions.parsing import has_invalid_measure, parse_time
from gridlake.functions.wallclock import day_of, interval_to_hours, month_of
from gridlake.operators.cleaning import (
    clean_readings,
    get_measure_columns,
    get_valid_readings,
)
from gridlake.operators.prefix import with_chunks, with_prefix_max
from gridlake.operators.strict import broken_rule, is_invalid, strict_readings
from gridlake.runtime import broadcast_if_small, snapshot
from gridlake.schema import GRID, MEASURES, READING_KEY, TIME

# 2^14 HyperLogLog registers give a standard error of 0.8% in about 8 kB per grid.
SKETCH_BITS = 14


def strict_violations(bronze: DataFrame) -> DataFrame:
    """Return each value that fails strict validation, with the rule it violates."""
    value_columns = (TIME, *MEASURES)
    id_columns = ["seq", "batch_id", GRID]
    return (
        bronze.filter(is_invalid())
        .select(*id_columns, *value_columns)
        .distinct()
        .unpivot(id_columns, value_columns, "column_name", "raw_value")
        .withColumn("rule", broken_rule("column_name", "raw_value"))
        .filter("rule IS NOT NULL")
        .select("seq", "column_name", "batch_id", GRID, "rule", "raw_value")
    )


def batch_accounts(bronze: DataFrame) -> DataFrame:
    """Count each batch's rows by outcome: no timestamp, invalid measure, retained or duplicate."""
    parsed = snapshot(
        bronze.select(
            "seq",
            "batch_id",
            GRID,
            parse_time(TIME).alias(TIME),
            has_invalid_measure(get_measure_columns(bronze)).alias("is_junk"),
        )
    )
    retained_counts = (
        parsed.filter(f"{TIME} IS NOT NULL AND NOT is_junk")
        .groupBy(*READING_KEY)
        .agg(min_by("batch_id", "seq").alias("batch_id"))
        .groupBy("batch_id")
        .agg(count("*").alias("kept_rows"))
    )
    batch_stats = parsed.groupBy("batch_id").agg(
        count("*").alias("row_count"),
        count_if(isnull(TIME)).alias("no_time_rows"),
        count_if(isnotnull(TIME) & col("is_junk")).alias("junk_rows"),
        F.min(TIME).alias("first_reading"),
        F.max(TIME).alias("last_reading"),
    )
    return (
        batch_stats.join(retained_counts, "batch_id", "left")
        .fillna(0, "kept_rows")
        .selectExpr(
            "batch_id",
            "row_count",
            "no_time_rows",
            "junk_rows",
            "kept_rows",
            "row_count - no_time_rows - junk_rows - kept_rows AS repeated_rows",
            "first_reading",
            "last_reading",
        )
    )


def conflicting_readings(bronze: DataFrame) -> DataFrame:
    """Return readings with conflicting duplicates, listing the measures that differ."""

    def name_if_conflicting(name: str) -> Column:
        has_conflict = (
            f"min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*))"
        )
        return expr(f"IF({has_conflict}, '{name}', NULL)")

    # Most keys are unique, so find duplicates on a narrow projection and aggregate only those.
    duplicate_keys = snapshot(
        bronze.groupBy(GRID, parse_time(TIME).alias(TIME))
        .agg(F.min("seq").alias("first"), F.max("seq").alias("last"))
        .filter("first < last")
        .select(*READING_KEY)
    )
    return (
        get_valid_readings(bronze)
        .select(*READING_KEY, "seq", *MEASURES)
        .join(broadcast_if_small(duplicate_keys), list(READING_KEY), "left_semi")
        .dropDuplicates(["seq"])
        .groupBy(*READING_KEY, *MEASURES)
        .agg(
            count("*").alias("deliveries"),
            F.min("seq").alias("first"),
            F.max("seq").alias("last"),
        )
        .groupBy(*READING_KEY)
        .agg(
            F.sum("deliveries").alias("delivery_count"),
            count("*").alias("version_count"),
            F.min("first").alias("first_seq"),
            F.max("last").alias("last_seq"),
            concat_ws(",", *map(name_if_conflicting, MEASURES)).alias(
                "differing_columns"
            ),
        )
        .filter("version_count > 1")
    )


def lenient_against_strict(bronze: DataFrame) -> DataFrame:
    """Compare row counts and generation under lenient and strict cleaning, per grid and day."""

    def aggregate_by_day(silver: DataFrame, prefix: str) -> DataFrame:
        return silver.groupBy(GRID, day_of().alias("day")).agg(
            count("*").alias(f"{prefix}_count"),
            round_metric(F.sum("generation_mw")).alias(f"{prefix}_generation_mwh"),
        )

    count_columns = ["lenient_count", "strict_count"]
    total_columns = ["lenient_generation_mwh", "strict_generation_mwh"]
    verdict = (
        when(col("strict_count") == 0, "lenient_only")
        .when(col("lenient_count") == 0, "strict_only")
        .when(equal_null(*count_columns) & equal_null(*total_columns), "same")
        .otherwise("different")
    )
    return (
        aggregate_by_day(clean_readings(bronze), "lenient")
        .join(
            aggregate_by_day(strict_readings(bronze), "strict"), [GRID, "day"], "full"
        )
        .fillna(0, count_columns)
        .select(GRID, "day", *count_columns, *total_columns, verdict.alias("verdict"))
    )


def arrival_delays(bronze: DataFrame) -> DataFrame:
    """Summarize new readings' arrival delays and out-of-order counts per grid and arrival month."""
    first_arrivals = snapshot(
        get_valid_readings(bronze)
        .groupBy(*READING_KEY)
        .agg(
            F.min("seq").alias("seq"), min_by("received_at", "seq").alias("received_at")
        )
    )
    event_time = col(TIME)
    delay = interval_to_hours(col("received_at") - col(TIME))
    return (
        with_prefix_max(
            with_chunks(first_arrivals, "seq"), [GRID], "seq", TIME, "newest_so_far"
        )
        .groupBy(GRID, month_of("received_at").alias("received_month"))
        .agg(
            count("*").alias("reading_count"),
            avg(delay).alias("avg_delay_hours"),
            F.max(delay).alias("max_delay_hours"),
            count_if(day_of() < month_of("received_at")).alias("past_month_count"),
            count_if(col("newest_so_far") > event_time).alias("out_of_order_count"),
        )
    )


def restatements(bronze: DataFrame, grace_days: int = 5) -> DataFrame:
    """Return closing and current metrics for months that received new readings after closing.

    A month closes ``grace_days`` after its end. Metrics are rounded as in the monthly gold table.
    """
    is_on_time = day_of("received_at") < date_add(add_months(month_of(), 1), grace_days)
    metrics = {
        "avg_demand_mw": (avg, "demand_mw"),
        "peak_demand_mw": (F.max, "demand_mw"),
        "total_load_shedding_mwh": (F.sum, "load_shedding"),
    }
    metric_exprs = [
        round_metric(agg_func(when(condition, col(measure)))).alias(f"{prefix}_{name}")
        for name, (agg_func, measure) in metrics.items()
        for prefix, condition in (("closing", col("on_time")), ("current", lit(True)))
    ]
    return (
        clean_readings(bronze)
        .withColumn("on_time", is_on_time)
        .groupBy(GRID, month_of().alias("month"))
        .agg(
            expr("count_if(on_time) AS on_time_count"),
            expr("count_if(NOT on_time) AS late_count"),
            *metric_exprs,
        )
        .filter("late_count > 0")
    )


def estimate_distinct_readings(bronze: DataFrame) -> DataFrame:
    """Count rows and estimate distinct timestamp strings per grid and overall (scope ``all``).

    Readings are disjoint across grids, so the overall estimate is the sum of per-grid estimates.
    """
    # Hash the values first because the HyperLogLog sketch ignores empty strings.
    sketch = hll_sketch_agg(when(isnotnull(TIME), xxhash64(TIME)), SKETCH_BITS)
    per_grid = bronze.groupBy(GRID).agg(
        count("*").alias("row_count"),
        least(hll_sketch_estimate(sketch), count(TIME)).alias("distinct_readings"),
    )
    count_columns = ("row_count", "distinct_readings")
    overall = per_grid.agg(
        lit("all"), *(coalesce(F.sum(name), lit(0)) for name in count_columns)
    )
    return per_grid.select(
        col(GRID).cast("string").alias("grid_scope"), *count_columns
    ).union(overall)
