"""Distributed prefix sums over any number of rows and any sort key type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, spark_partition_id

from gridlake.runtime import snapshot


def with_global_prefix_sum(
    df: DataFrame, sort_key: Column, value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of the integer ``value`` in ``sort_key`` order.

    Rows are range-partitioned and materialized so that retried tasks see the same partitions. Each
    partition's running sum is offset by the total of earlier partitions. ``sort_key`` must be unique.
    """
    partitioned = snapshot(
        df.repartitionByRange(sort_key).withColumn("_range", spark_partition_id())
    )
    partition_totals = dict(partitioned.groupBy("_range").agg(F.sum(value)).collect())
    offsets = [0]
    for partition_id in range(max(partition_totals, default=0)):
        offsets.append(offsets[-1] + partition_totals.get(partition_id, 0))
    partition_offset = from_json(lit(str(offsets)), "array<long>")[col("_range")]
    window = (
        Window.partitionBy("_range")
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = partition_offset + F.sum(value).over(window) - value
    return partitioned.withColumn(output_col, prefix_sum).drop("_range")
