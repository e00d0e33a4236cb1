"""Running totals and ranks over groups of any size.

Spark processes each window partition in a single task. To avoid that bottleneck, rows are split by
range into chunks of roughly equal size. Window functions run within each chunk, and only one
summary row per chunk is aggregated across chunks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    expr,
    greatest,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
)

from gridlake.runtime import parallelism, snapshot

CHUNKS_PER_TASK = 4


class SliceBoundary(NamedTuple):
    """A slice's first ``value``, with row counts ``below`` it and equal to it (``copies``)."""

    value: int
    below: int
    copies: int

    @property
    def last(self) -> int:
        """The zero-based position of the last row with this value."""
        return self.below + self.copies - 1


def with_chunks(df: DataFrame, order_col: str) -> DataFrame:
    """Add a ``chunk`` id that is non-decreasing in the numeric column ``order_col``.

    The boundaries are quantiles computed eagerly in one pass over ``df``, so they are stable across
    re-evaluations and task retries.
    """
    spark = df.sparkSession
    num_tasks = max(
        parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    num_chunks = CHUNKS_PER_TASK * num_tasks
    quantiles = df.approxQuantile(
        order_col, [k / num_chunks for k in range(1, num_chunks)], 0.25 / num_chunks
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    chunked_df = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="chunk"
    ).transform(df)
    return chunked_df.withColumn("chunk", col("chunk").cast("int"))


def with_prefix_sum(
    chunked_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add each key's exclusive prefix sum of ``value_col`` as ``output_col``, and its ``total``."""
    df = _with_prefix_aggregate(chunked_df, keys, order_col, value_col, F.sum)
    prefix_sum = expr("coalesce(_earlier_chunks, 0) + coalesce(_earlier_rows, 0)")
    return df.withColumn(output_col, prefix_sum).drop(
        "_earlier_chunks", "_earlier_rows"
    )


def with_prefix_max(
    chunked_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the maximum ``value_col`` over the key's preceding rows (null if none)."""
    df = _with_prefix_aggregate(chunked_df, keys, order_col, value_col, F.max)
    prefix_max = greatest("_earlier_chunks", "_earlier_rows")
    return df.withColumn(output_col, prefix_max).drop(
        "_earlier_chunks", "_earlier_rows", "total"
    )


def find_slice_boundaries(
    df: DataFrame, order_col: str, num_slices: int
) -> tuple[int, list[SliceBoundary]]:
    """Return the slice size ``n // num_slices`` and the slice boundaries along ``order_col``.

    Avoids numbering or shuffling the full dataset: per-chunk counts identify the chunks containing
    a boundary, and only those are sorted. The first slice has no boundary, and boundaries with the
    same value are deduplicated.
    """
    chunked_df = with_chunks(df.select(order_col), order_col)
    offsets, total = [], 0
    for chunk, count in sorted(chunked_df.groupBy("chunk").count().collect()):
        offsets.append((chunk, total, total + count))
        total += count
    slice_size = total // num_slices
    positions = [slice_size * index for index in range(1, num_slices) if slice_size]
    boundary_chunks = {
        chunk: start
        for chunk, start, end in offsets
        if any(start <= p < end for p in positions)
    }
    if not boundary_chunks:
        return slice_size, []

    start = map_from_arrays(
        lit(list(boundary_chunks)), lit(list(boundary_chunks.values()))
    )[col("chunk")]
    cumulative_count = start + F.sum("copies").over(
        Window.partitionBy("chunk").orderBy(order_col)
    )
    num_below = col("below")
    num_equal = col("copies")
    boundaries_df = (
        chunked_df.filter(col("chunk").isin(*boundary_chunks))
        .groupBy("chunk", order_col)
        .agg(F.count("*").alias("copies"))
        .select(order_col, (cumulative_count - num_equal).alias("below"), num_equal)
        .filter(
            exists(
                lit(positions), lambda p: (num_below <= p) & (p < num_below + num_equal)
            )
        )
    )
    return slice_size, sorted(SliceBoundary(*row) for row in boundaries_df.collect())


def assign_ordered_ids(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int
) -> DataFrame:
    """Add ``output_col`` with ids above ``after``, increasing by ``order_by``. Ids may have gaps."""
    ids = monotonically_increasing_id() + (after + 1)
    return snapshot(df.orderBy(*order_by).withColumn(output_col, ids))


def _with_prefix_aggregate(
    chunked_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    agg_fn: Callable[[str], Column],
) -> DataFrame:
    chunk_keys = [*keys, "chunk"]
    key_window = Window.partitionBy(*keys)
    preceding_chunks = key_window.orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*chunk_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_summary_df = (
        chunked_df.groupBy(*chunk_keys)
        .agg(agg_fn(value_col).alias("_summary"))
        .select(
            *chunk_keys,
            agg_fn("_summary").over(preceding_chunks).alias("_earlier_chunks"),
            agg_fn("_summary").over(key_window).alias("total"),
        )
    )
    local_prefix_df = chunked_df.withColumn(
        "_earlier_rows", agg_fn(value_col).over(preceding_rows)
    )
    return local_prefix_df.join(chunk_summary_df, chunk_keys)
