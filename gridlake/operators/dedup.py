"""Arrival ordering and deterministic deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from gridlake.operators.prefix import assign_ordered_ids
from gridlake.schema import ARRIVAL_COLUMNS


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Null is treated as a regular key.

    Spark also applies the rank limit before the shuffle, so each key shuffles at most one row per
    input partition regardless of how many duplicates it has.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def arrival_columns(df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that define arrival order, most significant first."""
    columns = [name for name in ARRIVAL_COLUMNS if name in df.columns]
    if not columns:
        raise ValueError(
            f"Rows need one of {ARRIVAL_COLUMNS} to tell which arrived first."
        )
    return columns


def with_seq(bronze: DataFrame) -> DataFrame:
    """Assign ``seq`` to file-sourced rows in arrival order, above the current maximum."""
    order_by = [name for name in arrival_columns(bronze) if name != "seq"]
    if not order_by:
        return bronze
    if "seq" not in bronze.columns:
        return assign_ordered_ids(bronze, order_by, "seq", after=0)
    sequenced_df = bronze.filter("seq IS NOT NULL")
    max_seq = sequenced_df.agg(F.max("seq")).first()[0] or 0
    return sequenced_df.unionByName(
        assign_ordered_ids(bronze.filter("seq IS NULL"), order_by, "seq", max_seq)
    )
