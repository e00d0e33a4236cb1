"""Exact order statistics per group, without ever processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, median

from gridlake.operators.prefix import with_chunks, with_prefix_sum
from gridlake.runtime import broadcast_if_small, snapshot

MAX_TASK_ROWS = 1_000_000


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    small: Callable[[DataFrame], DataFrame],
    large: Callable[[DataFrame], DataFrame],
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Apply ``small`` to groups of at most ``max_task_rows`` rows and ``large`` to the rest."""
    group_sizes = df.groupBy(*keys).count()
    large_keys = snapshot(
        group_sizes.filter(col("count") > max_task_rows).select(*keys)
    )
    if large_keys.isEmpty():
        return small(df)
    large_keys = broadcast_if_small(large_keys)
    small_groups = df.join(large_keys, list(keys), "left_anti")
    return small(small_groups).unionByName(
        large(df.join(large_keys, list(keys), "left_semi"))
    )


def rank_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Return the frequency and rank of each distinct value of ``value_col`` per group.

    Adds ``copies`` (rows with that value), ``below`` (rows with a smaller value) and ``total``
    (rows in the group). The values must be finite.
    """
    return apply_by_group_size(
        df,
        keys,
        small=lambda groups: _rank_in_one_task(groups, keys, value_col),
        large=lambda groups: _rank_in_chunks(groups, keys, value_col),
        max_task_rows=max_task_rows,
    )


def with_median_and_mad(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Add ``<column>_median`` and ``<column>_mad`` (median absolute deviation) per group.

    Both are exact and ignore nulls. Small groups need a single shuffle for all ``columns``.
    """

    def abs_deviation(name: str) -> Column:
        return F.abs(col(name) - col(f"{name}_median"))

    def compute_in_one_task(groups: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        medians = {f"{name}_median": median(name).over(window) for name in columns}
        mads = {
            f"{name}_mad": median(abs_deviation(name)).over(window) for name in columns
        }
        return groups.withColumns(medians).withColumns(mads)

    def compute_in_chunks(groups: DataFrame) -> DataFrame:
        for suffix, expr_fn in (("median", col), ("mad", abs_deviation)):
            aliases = [f"{name}_{suffix}" for name in columns]
            wide_df = groups.select(
                *keys, *(expr_fn(c).alias(a) for c, a in zip(columns, aliases))
            )
            medians = broadcast_if_small(
                snapshot(_medians_in_chunks(wide_df, keys, aliases))
            )
            groups = groups.join(medians, list(keys), "left")
        return groups

    return apply_by_group_size(
        df, keys, compute_in_one_task, compute_in_chunks, max_task_rows
    )


def _rank_in_one_task(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(value_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    return counts.withColumns(
        {
            "below": F.sum("copies").over(window) - col("copies"),
            "total": F.sum("copies").over(unbounded_window),
        }
    )


def _rank_in_chunks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    counts = snapshot(df.groupBy(*keys, value_col).agg(count("*").alias("copies")))
    return with_prefix_sum(
        with_chunks(counts, value_col), keys, value_col, "copies", "below"
    ).drop("chunk")


def _medians_in_chunks(
    df: DataFrame, keys: Sequence[str], columns: list[str]
) -> DataFrame:
    long_df = df.unpivot(list(keys), columns, "name", "value").dropna(subset="value")
    ranked = _rank_in_chunks(long_df, [*keys, "name"], "value")
    middle_values = ranked.filter(
        "2 * below <= total AND 2 * (below + copies) >= total"
    )
    return middle_values.groupBy(*keys).pivot("name", columns).avg("value")
