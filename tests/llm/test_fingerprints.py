"""Test bottom-k sketch estimates against exact shingle sets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, split

from gridlake.llm.fingerprints import BottomK, from_hex, to_hex
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_native_plan,
    documents,
    mutate_text,
    edge_case_rows,
    random_text,
)
from tests.llm.test_near_duplicates import shingles

SKETCH = BottomK()


def estimate_similarity(spark, pairs: list[tuple]) -> list[tuple]:
    left, right = col("one"), col("other")
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    estimates = pairs_df.withColumns(
        {"one": SKETCH.of(left), "other": SKETCH.of(right)}
    ).select(
        SKETCH.resemblance(left, right),
        SKETCH.containment(left, right),
        SKETCH.distinct_shingles(left),
    )
    assert_native_plan(estimates)
    return collect_rows(estimates)


def exact_similarity(left: str, right: str) -> tuple:
    a, b = shingles(left), shingles(right)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a)


def test_estimates_for_short_texts_are_exact(spark):
    pairs = [
        (random_text(n, 3 + n), mutate_text(random_text(n, 50), n, n % 4).upper())
        for n in range(45)
    ]
    assert estimate_similarity(spark, pairs) == [
        pytest.approx(exact_similarity(*pair)) for pair in pairs
    ]


def test_estimates_for_long_texts_are_close_and_unbiased(spark):
    pairs = [
        (random_text(n, 2000), mutate_text(random_text(n, 3000), n, 3 * n))
        for n in range(150)
    ]
    errors = [
        (resemblance - exact[0], containment - exact[1], count / exact[2] - 1)
        for (resemblance, containment, count), pair in zip(
            estimate_similarity(spark, pairs), pairs
        )
        for exact in [exact_similarity(*pair)]
    ]
    for metric_errors, tolerance in zip(zip(*errors), (0.16, 0.2, 0.35)):
        assert (
            max(map(abs, metric_errors)) < tolerance
            and abs(sum(metric_errors) / len(metric_errors)) < tolerance / 12
        )


def test_handles_empty_texts_and_insufficient_samples(spark):
    pairs = [
        (None, " \n"),
        ("", "word"),
        ("word", None),
        ("word", random_text(0, 200_000)),
    ]
    assert estimate_similarity(spark, pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (0, None, 1),
    ]


def test_merged_chunk_fingerprints_match_full_text_fingerprint(spark):
    texts = {"long": random_text(1, 9000), None: random_text(2, 60), "blank": " "}
    chunks = [
        (start, " ".join(text.split()[start : start + 24]), source)
        for source, text in texts.items()
        for start in range(0, max(len(text.split()) - 4, 1), 20)
    ]
    chunk_fingerprints = documents(spark, 2 * chunks).withColumn(
        "fingerprint", SKETCH.of("text")
    )
    full_docs = documents(spark, [(0, text, source) for source, text in texts.items()])
    merged_df = SKETCH.merged_by(chunk_fingerprints, ["source"])
    assert_same_rows(merged_df, full_docs.select("source", SKETCH.of("text")))

    words = split("text", " ")
    halves = (array_join(F.slice(words, start, 4504), " ") for start in (1, 4501))
    merged_halves = SKETCH.merged(*map(SKETCH.of, halves), lit(None))
    assert_same_rows(full_docs.select("source", merged_halves), merged_df)


def test_edge_case_fingerprints_round_trip_through_hex(spark):
    fingerprints = SKETCH.describe(documents(spark, edge_case_rows()))
    rows = collect_rows(fingerprints.select("*", from_hex(to_hex(col("fingerprint")))))
    assert [row[0] for row in rows] == [doc_id for doc_id, _ in edge_case_rows()]
    for (_, text), (_, fingerprint, count, decoded) in zip(edge_case_rows(), rows):
        assert fingerprint == decoded == sorted(set(fingerprint))[: SKETCH.k]
        assert count == pytest.approx(len(shingles(text)), rel=0.3)
    assert SKETCH.describe(documents(spark, [])).isEmpty()
