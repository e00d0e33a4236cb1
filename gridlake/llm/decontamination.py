"""Find short benchmark items inside long documents, using only built-in Spark functions.

An item has leaked into a document if the document contains at least a ``threshold`` fraction of its
word shingles. The Jaccard similarity of such a pair is close to 0, so fixed-length signatures can't
find it. Instead:

1. Items are bucketed into power-of-two size classes. Each class has its own signature length,
   chosen so that no leak is missed or, for large items, the miss rate is within ``max_miss_rate``.
2. An item's signature consists of that many of its smallest shingle hashes.
3. A document's sketch contains all its hashes up to the largest hash in any signature, so it grows
   with the document and covers the signature of any item in it. Sketches are joined to signatures.
4. Candidate pairs with enough matches are verified by counting their shared shingle strings.

Words are sequences of letters and digits, so case, punctuation and spacing don't hide a leak. An
item shorter than one shingle is matched as a single phrase. Null texts, texts without words and
rows with a null id never match. Rows that share an id are treated as one document or item with the
union of their shingles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    row_number,
    size,
)

from gridlake.llm.columns import (
    ALPHANUMERIC_PATTERN,
    let,
    lower_words,
    shingle_hashes,
    shingle_texts,
    unused_name,
)
from gridlake.llm.probing import probe_index
from gridlake.runtime import materialize_lookup, broadcast_if_small, snapshot

SIZE_CLASSES = 32
# Require several matches so that one common phrase doesn't make a document a candidate.
TARGET_SIGNATURE_MATCHES = 3


class ContainmentConfig(NamedTuple):
    """Leak criteria and the maximum false-negative rate for a leak exactly at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    max_miss_rate: float = 1e-9


def signature_length(size_class: int, config: ContainmentConfig) -> int:
    """Return the signature length for shingle counts in ``[2**size_class, 2**(size_class + 1))``.

    A leak can lack only a bounded number of shingles, so a signature that exceeds that bound by
    ``TARGET_SIGNATURE_MATCHES`` never misses. A shorter one is enough for large items, since each
    hash appears in the document with probability ``threshold``.
    """
    max_shingles = 2 ** (size_class + 1) - 1
    p = config.threshold
    guaranteed_length = (
        max_shingles - math.floor(p * max_shingles) + TARGET_SIGNATURE_MATCHES
    )

    def compute_miss_rate(length: int) -> float:
        return sum(
            math.comb(length, matches) * p**matches * (1 - p) ** (length - matches)
            for matches in range(TARGET_SIGNATURE_MATCHES)
        )

    lengths = range(TARGET_SIGNATURE_MATCHES, guaranteed_length)
    return next(
        (n for n in lengths if compute_miss_rate(n) <= config.max_miss_rate),
        guaranteed_length,
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) that it contains.

    The output has both ids, ``item_shingles``, ``shared_shingles`` and their ratio ``containment``.
    """
    if not 0 < config.threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    item_shingles = snapshot(_build_item_shingles(benchmark, config))
    signatures = item_shingles.filter("in_signature")
    cutoffs = dict(signatures.groupBy("width").agg(F.max("hash")).collect())
    cutoffs = cutoffs or {config.shingle_words: -(2**63)}
    candidates = snapshot(_find_candidate_pairs(texts, signatures, cutoffs))
    return _verify_candidates(texts, item_shingles, candidates, cutoffs)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, leaving all other rows unchanged."""
    id_col = unused_name("leaked")
    leaked_ids = (
        find_leaks(docs, benchmark, config)
        .select(col("doc_id").alias(id_col))
        .distinct()
    )
    return docs.join(
        materialize_lookup(leaked_ids), col("doc_id") == col(id_col), "left_anti"
    )


def _build_item_shingles(benchmark: DataFrame, config: ContainmentConfig) -> DataFrame:
    """Return one row per item and distinct shingle, with a signature flag and match thresholds."""
    width = config.shingle_words
    words = col("words")
    shingles = arrays_zip(
        shingle_hashes(words, width).alias("hash"),
        shingle_texts(words, width).alias("shingle"),
    )
    item_window = Window.partitionBy("item_id")
    item_size = col("item_shingles")
    sig_lengths = lit([signature_length(n, config) for n in range(SIZE_CLASSES)])
    sig_length = least(sig_lengths[F.length(F.bin(item_size)) - 1], item_size)
    threshold = Fraction(config.threshold).limit_denominator(1_000_000)
    min_shared = ceil(item_size * threshold.numerator / threshold.denominator)
    min_matches = greatest(
        min_shared - (item_size - sig_length),
        least(min_shared, lit(TARGET_SIGNATURE_MATCHES)),
    )
    return (
        benchmark.filter("item_id IS NOT NULL")
        .select("item_id", lower_words("text", ALPHANUMERIC_PATTERN).alias("words"))
        .select(
            "item_id", least(size(words), lit(width)).alias("width"), inline(shingles)
        )
        .distinct()
        .withColumn("item_shingles", count("*").over(item_window))
        .withColumns(
            {
                "in_signature": row_number().over(
                    item_window.orderBy("hash", "shingle")
                )
                <= sig_length,
                "needed_matches": min_matches,
                "needed_shingles": min_shared,
            }
        )
    )


def _find_candidate_pairs(
    texts: DataFrame, signatures: DataFrame, cutoffs: dict[int, int]
) -> DataFrame:
    """Find (``doc_id``, ``item_id``) pairs whose sketch and signature share enough hashes."""

    def build_sketch(words: Column, width: int) -> Column:
        return F.filter(
            shingle_hashes(words, width), lambda value: value <= cutoffs[width]
        )

    sketches = texts.select(
        "doc_id",
        explode(_concat_shingles_by_width(cutoffs, build_sketch)).alias("hash"),
    )
    return (
        probe_index(sketches, signatures.select("hash", "item_id", "needed_matches"))
        .groupBy("doc_id", "item_id", "needed_matches")
        .count()
        .filter("count >= needed_matches")
        .select("doc_id", "item_id")
    )


def _verify_candidates(
    texts: DataFrame,
    item_shingles: DataFrame,
    candidates: DataFrame,
    widths: Iterable[int],
) -> DataFrame:
    """Count shared shingles per pair. Only shingles whose hash is in the benchmark are shuffled."""

    def build_hashed_shingles(words: Column, width: int) -> Column:
        hashes = shingle_hashes(words, width)
        strings = shingle_texts(words, width)
        return arrays_zip(hashes.alias("hash"), strings.alias("shingle"))

    candidate_docs = texts.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    doc_shingles = candidate_docs.select(
        "doc_id", inline(_concat_shingles_by_width(widths, build_hashed_shingles))
    )
    matched_shingles = (
        probe_index(doc_shingles, item_shingles.select("hash"), "left_semi")
        .select("doc_id", "shingle")
        .distinct()
    )
    return (
        candidates.join(item_shingles, "item_id")
        .join(matched_shingles, ["doc_id", "shingle"])
        .groupBy("doc_id", "item_id", "item_shingles", "needed_shingles")
        .agg(count("*").alias("shared_shingles"))
        .filter("shared_shingles >= needed_shingles")
        .withColumn("containment", col("shared_shingles") / col("item_shingles"))
        .drop("needed_shingles")
    )


def _concat_shingles_by_width(
    widths: Iterable[int], shingle_func: Callable[[Column, int], Column]
) -> Column:
    """Apply ``shingle_func`` to a document's words for each width and concatenate the results."""
    return let(
        lower_words("text", ALPHANUMERIC_PATTERN),
        lambda words: reduce(concat, (shingle_func(words, width) for width in widths)),
    )
