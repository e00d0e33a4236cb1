"""Bounded sampling of labelled rows for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, xxhash64


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` distinct rows, choosing those with the smallest hashes.

    A plain top-k would send ``max_rows`` rows from every partition to a single task. To avoid that,
    a threshold on the same hash first filters the input to about twice that many rows in total.
    """
    uniform_hash = xxhash64(*df.columns) / 2.0**64 + 0.5
    distinct_count = df.agg(approx_count_distinct(uniform_hash)).first()[0]
    return (
        df.filter(uniform_hash * distinct_count <= 2 * max_rows + 100)
        .distinct()
        .orderBy(uniform_hash)
        .limit(max_rows)
    )
