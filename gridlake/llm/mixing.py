"""Mix sources to target weights by upsampling and downsampling their documents.

Each source's sampling rate is its target token count divided by its total tokens. A document is
emitted ``floor(rate)`` times, plus once more if a hash of its id is below the rate's fractional
part. Texts are never grouped by source, so skewed sources are safe. Sampling variance can leave a
source with few documents far from its target; :func:`with_best_seeds` mitigates that.

A null source is treated as a separate source. A source with no tokens or no weight has rate 0. Empty
texts have size 0 and are sampled at their source's rate. Duplicate rows are all counted, and rows
with the same source and id, including a null id, get the same sampling decision.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    min_by,
    octet_length,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gridlake.llm.columns import unused_name, word_count
from gridlake.llm.ordering import with_global_prefix_sum
from gridlake.runtime import snapshot

MAX_BROADCAST_BYTES = 32 * 1024**2
RATE_ROW_BYTES = 64
CANDIDATE_SEEDS = range(32)

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get weight 0 and are excluded from the mix."""
    _validate_weights(list(weights.values()))
    cases = (
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    )
    weight = coalesce(*cases, lit(0.0))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_global_prefix_sum(
            sources, col("source").asc_nulls_last(), lit(1), "rank"
        )
        weight = lit([float(w) for w in weights])[
            (col("rank") % len(weights)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("rank")

    return assign_weights


def materialize_doc_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` in words, so planning scans the texts once."""
    return snapshot(docs.select("doc_id", "source", word_count().alias("size")))


def compute_source_rates(
    docs: DataFrame,
    weighting: Weighting,
    *,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_repeats: float = 3.0,
) -> DataFrame:
    """Return one row per ``source`` with ``source_size``, ``weight``, ``target`` and ``rate``.

    The budget, ``budget_share`` times the total token count, is allocated by weight. Each target is
    capped at ``max_repeats`` times the source's size, and the excess is redistributed by weight to
    any sources below their cap. ``size`` is a document's token count and defaults to its word count.
    """
    token_count = coalesce(F.sum(word_count() if size is None else size), lit(0))
    sources = snapshot(
        weighting(docs.groupBy("source").agg(token_count.alias("source_size")))
    )
    source_size = col("source_size")
    token_cap = source_size * float(max_repeats)
    target = least(
        col("weight") * _solve_tokens_per_weight(sources, budget_share, token_cap),
        token_cap,
    )
    rate = coalesce(try_divide(target, source_size), lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def with_best_seeds(
    docs: DataFrame,
    rates: DataFrame,
    size: Column,
    seeds: Sequence[int] = CANDIDATE_SEEDS,
) -> DataFrame:
    """Return the rate of each source in ``docs`` with the ``seed`` that minimizes its target error.

    Trying ``n`` seeds reduces the error to about ``1 / n`` of a single seed's. Ties go to the
    smallest seed. A document's probability of an extra copy stays close to the rate's fractional
    part, unless the document makes up a large share of its source.
    """
    if not seeds:
        raise ValueError("Give at least one seed.")
    rates = rates.drop("seed")
    sampled_tokens = F.sum(col("size") * _sample_copy_count(col("rate"), col("seed")))
    return snapshot(
        _with_rates(docs, rates, size, "inner")
        .withColumn("seed", explode(lit(sorted(set(seeds)))))
        .groupBy(*rates.columns, "seed")
        .agg(F.abs(sampled_tokens - col("target")).alias("miss"))
        .groupBy(*rates.columns)
        .agg(min_by("seed", struct("miss", "seed")).alias("seed"))
    )


def plan_copies(
    docs: DataFrame, rates: DataFrame, size: Column, *, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``size``, the ``rates`` columns and the number of ``copies`` for each row.

    A ``seed`` column in ``rates`` takes precedence over the ``seed`` argument.
    """
    docs_with_rates = _with_rates(docs, rates, size, "left")
    return docs_with_rates.withColumn(
        "copies", _sample_copy_count(col("rate"), _resolve_seed(rates, seed))
    )


def mix_sources(docs: DataFrame, rates: DataFrame, *, seed: int = 0) -> DataFrame:
    """Emit each row of ``docs`` unchanged, as many times as :func:`plan_copies` specifies."""
    source_col, rate_col, seed_col, copy_col = map(
        unused_name, ("source", "rate", "seed", "copy")
    )
    lookup = _broadcast_if_small(rates).select(
        "source", "rate", _resolve_seed(rates, seed)
    )
    join_condition = col("source").eqNullSafe(col(source_col))
    joined = docs.join(lookup.toDF(source_col, rate_col, seed_col), join_condition)
    repeats = array_repeat(
        lit(True), _sample_copy_count(col(rate_col), col(seed_col)).cast("int")
    )
    return joined.withColumn(copy_col, explode(repeats)).drop(
        source_col, rate_col, seed_col, copy_col
    )


def _with_rates(docs: DataFrame, rates: DataFrame, size: Column, how: str) -> DataFrame:
    doc_sizes = docs.select(
        "doc_id", size.alias("size"), col("source").alias("doc_source")
    )
    join_condition = col("doc_source").eqNullSafe(col("source"))
    return doc_sizes.join(_broadcast_if_small(rates), join_condition, how).drop(
        "doc_source"
    )


def _resolve_seed(rates: DataFrame, default: int) -> Column:
    return col("seed") if "seed" in rates.columns else lit(default)


def _solve_tokens_per_weight(
    sources: DataFrame, budget_share: float, token_cap: Column
) -> float:
    """Solve for tokens per unit weight by water-filling, redistributing capped sources' excess."""
    tokens_per_weight = 0.0
    while True:
        is_capped = col("weight") * tokens_per_weight >= token_cap
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, token_cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_estimate = (
            (total_tokens * budget_share - capped_tokens) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_estimate <= tokens_per_weight:
            return tokens_per_weight
        tokens_per_weight = next_estimate


def _sample_copy_count(rate: Column, seed: Column) -> Column:
    id_hash = xxhash64(seed, col("doc_id").cast("long"))
    uniform_hash = shiftrightunsigned(id_hash, 11) / float(2**53)
    return coalesce(
        floor(rate) + (uniform_hash < rate - floor(rate)).cast("long"), lit(0)
    )


def _broadcast_if_small(rates: DataFrame) -> DataFrame:
    """Broadcast ``rates`` if small enough. Otherwise the join shuffles and splits skewed sources."""
    source_bytes = coalesce(octet_length(col("source").cast("string")), lit(0))
    total_bytes = rates.agg(F.sum(source_bytes + RATE_ROW_BYTES)).first()[0] or 0
    return rates.hint("broadcast") if total_bytes <= MAX_BROADCAST_BYTES else rates


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError(
            "Give at least one weight, and only finite weights of 0 or more."
        )
