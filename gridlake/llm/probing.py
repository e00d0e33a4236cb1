"""Join corpus hashes against an index, optimized for very low match rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod

from gridlake.runtime import is_broadcastable

# Maximum number of 64-bit cells per filter. The false positive rate is about 1% at 5 million keys.
BLOOM_FILTER_CELLS = 2**20


def probe_index(df: DataFrame, index: DataFrame, how: str = "inner") -> DataFrame:
    """Inner- or semi-join ``df`` to a materialized ``index`` on the 64-bit ``hash`` column.

    A small index is broadcast. Otherwise, only rows that pass :func:`apply_bloom_filter` are shuffled.
    """
    if is_broadcastable(index):
        return df.join(broadcast(index), "hash", how)
    return apply_bloom_filter(df, index).join(index, "hash", how)


def apply_bloom_filter(df: DataFrame, index: DataFrame) -> DataFrame:
    """Keep rows whose ``hash`` is in ``index``, plus a fixed-size Bloom filter's false positives."""
    cell_id = pmod("hash", lit(BLOOM_FILTER_CELLS))
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in (20, 26, 32)
    )
    bitmask = expr(" | ".join(bit_exprs))
    bloom_filter = index.groupBy(cell_id.alias("cell")).agg(
        bit_or(bitmask).alias("set_bits")
    )
    might_contain = (cell_id == col("cell")) & (
        col("set_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
