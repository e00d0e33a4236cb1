"""Bottom-k fingerprints: the ``k`` smallest hashes of a text's word shingles.

A fingerprint is a uniform sample of the shingle set, drawn consistently across texts. Comparing two
fingerprints estimates Jaccard similarity or containment, the largest hash estimates the distinct
shingle count, and merging fingerprints gives the fingerprint of the union. Results are exact for
texts with fewer than ``k`` shingles. Only built-in Spark functions are used.

Case and whitespace differences are ignored. A null, empty or blank text has the empty fingerprint,
which is similar only to itself and is contained in every fingerprint. A null fingerprint is treated
as empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode_outer,
    get,
    lit,
    lpad,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from gridlake.llm.columns import (
    NON_WHITESPACE_PATTERN,
    let,
    lower_words,
    shingle_hashes,
    unused_name,
)

MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """Builds and compares fingerprints. The estimation error is about ``1 / sqrt(k)`` or less."""

    k: int = 128
    shingle_words: int = 5

    def of(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text as an ascending array of hashes."""
        return self._smallest(
            shingle_hashes(
                lower_words(text, NON_WHITESPACE_PATTERN), self.shingle_words
            )
        )

    def describe(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and estimated ``n_shingles`` for every row.

        Rows with null or duplicate ids are kept.
        """
        fingerprints = docs.select("doc_id", self.of("text").alias("fingerprint"))
        return fingerprints.withColumn(
            "n_shingles", self.distinct_shingles(col("fingerprint"))
        )

    def merged(self, *fingerprints: Column) -> Column:
        """Return the fingerprint of the union of the shingle sets. No shingle spans two inputs."""
        return self._smallest(concat(*map(_empty_if_null, fingerprints)))

    def merged_by(self, fingerprints: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Group by ``keys``, including null keys, and merge each group's ``fingerprint`` values.

        Hashes are distributed across tasks and each task emits at most ``k`` per key, so groups
        can be arbitrarily large.
        """
        hash_col = unused_name("hash")
        rank_col = unused_name("rank")
        rank = row_number().over(
            Window.partitionBy(*keys).orderBy(asc_nulls_last(hash_col))
        )
        return (
            fingerprints.select(*keys, explode_outer("fingerprint").alias(hash_col))
            .distinct()
            .withColumn(rank_col, rank)
            .filter(col(rank_col) <= self.k)
            .groupBy(*keys)
            .agg(sort_array(collect_list(hash_col)).alias("fingerprint"))
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity as the fraction of the merged sample found in both inputs."""
        left, right = _empty_if_null(left), _empty_if_null(right)
        return let(
            self.merged(left, right),
            lambda sample: _overlap_fraction(sample, array_intersect(left, right)),
        )

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of ``query``'s shingles that also occur in ``reference``.

        Returns null if ``reference`` is so much larger that all of ``query``'s hashes are above its
        k-th smallest hash.
        """
        query, reference = _empty_if_null(query), _empty_if_null(reference)
        cutoff = coalesce(get(reference, self.k - 1), lit(MAX_HASH))
        query_sample = let(
            cutoff, lambda limit: F.filter(query, lambda value: value <= limit)
        )
        can_estimate = (size(query) == 0) | (get(query, 0) <= cutoff)
        return when(
            can_estimate,
            let(query_sample, lambda sample: _overlap_fraction(sample, reference)),
        )

    def distinct_shingles(self, fingerprint: Column) -> Column:
        """Return an unbiased estimate of the distinct shingle count.

        The estimate uses the fraction of the hash space below the k-th smallest hash.
        """
        fingerprint = _empty_if_null(fingerprint)
        fraction_below = get(fingerprint, self.k - 1) / 2.0**64 + 0.5
        return coalesce(try_divide(lit(self.k - 1), fraction_below), size(fingerprint))

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(sort_array(array_distinct(hashes)), 1, self.k)


def to_hex(fingerprint: Column) -> Column:
    """Serialize a fingerprint as 16 hexadecimal digits per hash."""
    hex_hashes = transform(
        _empty_if_null(fingerprint), lambda value: lpad(F.hex(value), 16, "0")
    )
    return array_join(hex_hashes, "")


def from_hex(hex_string: Column) -> Column:
    """Parse a fingerprint serialized by :func:`to_hex`."""
    hex_hashes = regexp_extract_all(hex_string, lit(".{16}"), 0)
    return _empty_if_null(
        transform(hex_hashes, lambda value: conv(value, 16, -10).cast("long"))
    )


def _overlap_fraction(sample: Column, reference: Column) -> Column:
    num_shared = size(array_intersect(sample, reference))
    return coalesce(try_divide(num_shared, size(sample)), lit(1.0))


def _empty_if_null(fingerprint: Column) -> Column:
    return coalesce(fingerprint, F.slice(array(lit(MAX_HASH)), 1, 0))
