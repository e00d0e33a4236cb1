"""Test source mixing targets against a Python reference, and sampled copies against the plan."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridlake.llm import mixing, queries
from gridlake.llm.columns import NON_WHITESPACE_PATTERN, word_count
from gridlake.llm.ordering import with_global_prefix_sum
from gridlake.sources.datasets import read_dataset
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, edge_case_rows

CYCLIC_WEIGHTS = mixing.cyclic_weights([5, 2, 1])


def count_words(text: str | None) -> int:
    return len(re.findall(NON_WHITESPACE_PATTERN, text or ""))


def expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets, remaining_budget = {}, sum(sizes.values())
    while weights:
        allocations = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in allocations
                if allocations[source] > 3 * sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3.0 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets


def test_source_mix_reports_sizes_and_targets_deterministically(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    sizes = Counter()
    rows = collect_rows(
        read_dataset(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    for _, text, source in rows:
        sizes[source] += count_words(text)
    targets = expected_targets(sizes)
    mix = collect_rows(queries.source_mix(spark, data_dir))
    expected = [
        (i, count_words(text), sizes[source], targets[source])
        for i, text, source in rows
    ]
    assert_same_rows([row[:4] for row in mix], expected)
    assert all(
        sampled_size in (0, size, 2 * size, 3 * size)
        for _, size, _, _, sampled_size, *_ in mix
    )
    assert_same_rows(queries.source_mix(spark, data_dir), mix)


def test_small_sources_are_sampled_close_to_target(spark, data_root):
    mix = queries.source_mix(spark, str(data_root / "sf0.01"))
    for _, target, sampled_size in collect_rows(
        mix.groupBy("source", "target").sum("taken")
    ):
        assert sampled_size == pytest.approx(target, rel=0.05)


def test_best_seed_minimizes_target_error_per_source(spark):
    rows = [
        (n, "word " * (n * n % 97), ("web", "books", None)[n % 3]) for n in range(60)
    ]
    docs = documents(spark, [*rows, rows[7], (None, "no id", "web")])
    seeds = [3, 1, 4, 1]
    rates = mixing.compute_source_rates(docs, CYCLIC_WEIGHTS)
    targets = dict(collect_rows(rates.select("source", "target")))

    def compute_target_errors(mixed_df) -> dict:
        sampled_sizes = dict(
            collect_rows(mixed_df.groupBy("source").agg(F.sum(word_count())))
        )
        return {
            source: abs(sampled_sizes.get(source, 0) - target)
            for source, target in targets.items()
        }

    errors_per_seed = [
        compute_target_errors(mixing.mix_sources(docs, rates, seed=seed))
        for seed in set(seeds)
    ]
    seeded_rates = mixing.with_best_seeds(docs, rates, word_count(), seeds)
    min_errors = {
        source: min(errors[source] for errors in errors_per_seed) for source in targets
    }
    assert compute_target_errors(mixing.mix_sources(docs, seeded_rates)) == min_errors
    with pytest.raises(ValueError, match="seed"):
        mixing.with_best_seeds(docs, rates, word_count(), [])


@pytest.mark.parametrize("broadcast_bytes", [mixing.MAX_BROADCAST_BYTES, 0])
def test_sources_meet_targets_after_repeated_budget_redistribution(
    spark, monkeypatch, setting, broadcast_bytes
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", broadcast_bytes)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    sizes = {"B": 10, "a": 1300, "é": 20_000, "￿": 4000, "🌫": 3000, None: 3000}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs = documents(spark, [(n, "word", source) for n, source in enumerate(sources)])
    rates = mixing.compute_source_rates(docs, CYCLIC_WEIGHTS)
    targets = expected_targets(sizes)
    assert_same_rows(rates.select("source", "target"), targets.items())
    for source, sampled_size in collect_rows(
        mixing.mix_sources(docs, rates).groupBy("source").count()
    ):
        assert abs(sampled_size - targets[source]) <= 2 * math.sqrt(sizes[source])


def test_edge_case_rows_are_emitted_unchanged_with_planned_copy_counts(spark):
    rows = [
        (*row, "big" if count_words(row[1]) > 9 else None) for row in edge_case_rows()
    ]
    docs = documents(spark, [*rows, (50, None, "wordless"), (51, "text", "unweighted")])
    weighting = mixing.named_weights({"big": 1, None: 1, "wordless": 1})
    rates = mixing.compute_source_rates(docs, weighting, budget_share=2, max_repeats=2)
    mixed_df = mixing.mix_sources(docs, rates)
    assert mixed_df.columns == docs.columns
    assert_same_rows(mixed_df, 2 * collect_rows(documents(spark, rows)))
    copy_plan = mixing.plan_copies(docs, rates, word_count()).select(
        "doc_id", "size", "copies"
    )
    assert_same_rows(
        copy_plan,
        [*((i, count_words(t), 2) for i, t, _ in rows), (50, 0, 0), (51, 1, 0)],
    )


def test_different_seeds_sample_different_documents(spark):
    docs = documents(spark, [(n, "word", "web") for n in range(200)])
    rates = mixing.compute_source_rates(docs, CYCLIC_WEIGHTS, budget_share=0.5)
    sample_a, sample_b = (
        {*collect_rows(mixing.mix_sources(docs, rates, seed=seed))} for seed in (1, 2)
    )
    assert 25 < len(sample_a & sample_b) < 75


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_empty_corpus_produces_empty_mix(spark, rows):
    docs = documents(spark, rows)
    assert mixing.mix_sources(
        docs, mixing.compute_source_rates(docs, CYCLIC_WEIGHTS)
    ).isEmpty()
    assert mixing.mix_sources(
        docs, queries.compute_mix_rates(mixing.materialize_doc_sizes(docs))
    ).isEmpty()


@pytest.mark.parametrize("cycle", [[], [1, -1], [math.nan]])
def test_rejects_invalid_weights(cycle):
    with pytest.raises(ValueError, match="weight"):
        mixing.cyclic_weights(cycle)


def test_global_prefix_sum_carries_across_range_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    prefix_sums = with_global_prefix_sum(
        spark.range(1000), col("id"), col("id") * 2**32, "before"
    )
    assert_same_rows(prefix_sums, [(n, sum(range(n)) * 2**32) for n in range(1000)])
