"""Column profiling for bronze: missing-value representations and free-text remarks."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    spark_partition_id,
    translate,
    when,
)

from gridlake.functions.numeric import percent
from gridlake.functions.parsing import is_missing
from gridlake.schema import DAY_PEAK, EVENING_PEAK, GRID, READING_COLUMNS, REMARKS

# Maps each count column in the missing-value profile to its SQL predicate.
MISSING_VALUE_PREDICATES = {
    "null_count": "IS NULL",
    "empty_count": "= ''",
    "nan_text_count": "= 'nan'",
    "null_text_count": "= 'NULL'",
}

# Maps each allowed remark to its normalized variants (lowercase; no spaces, hyphens, underscores).
LABEL_VARIANTS = {EVENING_PEAK: ("eveningpeak", "ep"), DAY_PEAK: ("daypeak", "dp")}

# Tracking this many items keeps the sketch's count error below 0.1% of all remarks.
MAX_TRACKED_REMARKS = 4000
MERGE_GROUPS = 256


def missing_values(bronze: DataFrame) -> DataFrame:
    """Count each missing-value representation per grid and reading column."""

    def count_missing(name: str) -> Column:
        fields = (
            f"count_if({name} {predicate}) AS {alias}"
            for alias, predicate in MISSING_VALUE_PREDICATES.items()
        )
        return expr(f"struct({', '.join(fields)}) AS {name}")

    return (
        bronze.groupBy(GRID)
        .agg(count("*").alias("row_count"), *map(count_missing, READING_COLUMNS))
        .unpivot([GRID, "row_count"], READING_COLUMNS, "column_name", "counts")
        .select(GRID, "column_name", "row_count", "counts.*")
        .withColumn(
            "missing_pct",
            percent(expr(" + ".join(MISSING_VALUE_PREDICATES)), "row_count"),
        )
    )


def labelled_remarks(bronze: DataFrame) -> DataFrame:
    """Map each grid's distinct remarks to their canonical label, if any."""
    normalized = translate(
        REMARKS, string.ascii_uppercase + " -_", string.ascii_lowercase
    )
    label = coalesce(
        *(
            when(normalized.isin(*variants), name)
            for name, variants in LABEL_VARIANTS.items()
        )
    )
    status = (
        when(isnull("label"), "unknown")
        .when(col("label") == col(REMARKS), "valid")
        .otherwise("variant")
    )
    return (
        bronze.filter(~is_missing(REMARKS))
        .groupBy(GRID, REMARKS)
        .agg(count("*").alias("row_count"))
        .withColumn("label", label)
        .select(GRID, REMARKS, "label", status.alias("status"), "row_count")
    )


def common_remarks(bronze: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return non-canonical remarks estimated to make up at least ``min_share`` of all such remarks.

    Each task emits one fixed-size sketch regardless of cardinality. Sketches are merged in groups
    first, so that no single task has to merge them all.
    """
    top_k = int(1 / min_share) + 1
    sketch = expr(
        f"approx_top_k_accumulate({REMARKS}, {MAX_TRACKED_REMARKS}) AS sketch"
    )
    merged_sketch = expr(
        f"approx_top_k_combine(sketch, {MAX_TRACKED_REMARKS}) AS sketch"
    )
    return (
        bronze.filter(~is_missing(REMARKS) & ~col(REMARKS).isin(*LABEL_VARIANTS))
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch, count("*").alias("total"))
        # Group by a constant so that empty input yields no rows instead of an untyped sketch.
        .groupBy(lit("all"))
        .agg(merged_sketch, F.sum("total").alias("total"))
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total")
        .filter(col("count") >= col("total") * min_share)
        .select(col("item").alias(REMARKS), col("count").alias("estimated_count"))
    )
