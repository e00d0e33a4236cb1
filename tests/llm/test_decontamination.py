"""Test leak detection against a brute-force comparison of every benchmark item and document."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from gridlake import runtime
from gridlake.llm import queries, sql
from gridlake.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_leaks,
    signature_length,
)
from gridlake.llm.probing import apply_bloom_filter
from tests.comparing import assert_matches_text, assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    assert_native_plan,
    documents,
    mutate_text,
    edge_case_rows,
    random_text,
)


def make_benchmark_df(spark, rows):
    return documents(spark, rows).drop("item_id").withColumnRenamed("doc_id", "item_id")


def ngrams_by_id(rows: list[tuple], get_ngram_sizes) -> dict[int, set]:
    ngrams = defaultdict(set)
    for row_id, text in rows:
        if row_id is not None and (
            words := re.findall(r"[^\W_]+", (text or "").lower())
        ):
            for ngram_size in get_ngram_sizes(len(words)):
                ngrams[row_id].update(zip(*(words[n:] for n in range(ngram_size))))
    return ngrams


def expected_overlaps(
    docs: list[tuple], items: list[tuple], threshold_pct: int = 80
) -> list[tuple]:
    ngrams_by_doc = ngrams_by_id(docs, lambda _: range(1, 6))
    return [
        (doc_id, item_id, len(item_ngrams), num_shared, num_shared / len(item_ngrams))
        for item_id, item_ngrams in ngrams_by_id(
            items, lambda num_words: [min(num_words, 5)]
        ).items()
        for doc_id, doc_ngrams in ngrams_by_doc.items()
        if 100 * (num_shared := len(item_ngrams & doc_ngrams))
        >= threshold_pct * len(item_ngrams)
    ]


def test_benchmark_leaks_matches_reference_sql(spark, data_root):
    leaks = queries.benchmark_leaks(spark, str(data_root / "sf0.01"))
    assert_native_plan(leaks)
    assert not leaks.isEmpty()
    assert_matches_text(leaks, sql.BENCHMARK_LEAKS, data_root / "sf0.01")


@pytest.mark.parametrize(
    ("percent", "broadcast_rows"), [(80, 10**6), (30, -1), (100, 10**6)]
)
def test_finds_exact_truncated_and_edited_items_of_all_sizes(
    spark, monkeypatch, percent, broadcast_rows
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng, docs = random.Random(4), []
    items = [
        (n, random_text(f"item {n}", n)) for n in (*range(2, 40), 68, 130, 500, 3000)
    ]
    for doc_id, (num_words, text) in enumerate(items * 8):
        truncated = " ".join(text.split()[: round(num_words * rng.uniform(0.7, 1.1))])
        leaked_text = mutate_text(truncated, doc_id, rng.randint(0, num_words // 25))
        docs.append(
            (
                doc_id,
                f"{random_text(doc_id, 300)} {leaked_text} {random_text(-doc_id - 1, 50)}",
            )
        )
    config = ContainmentConfig(threshold=percent / 100)
    leaks = find_leaks(documents(spark, docs), make_benchmark_df(spark, items), config)
    assert len(expected := expected_overlaps(docs, items, percent)) > 50
    assert_same_rows(leaks, expected)


def test_signature_length_is_monotonic_and_bounded():
    lengths = [
        signature_length(size_class, ContainmentConfig()) for size_class in range(20)
    ]
    assert lengths == sorted(lengths) and lengths[0] < 5 and lengths[-1] < 25


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    suffix = " ".join(LONG_TEXT.split()[-12:])
    items = [
        (1, suffix),
        (1, suffix),
        (2, suffix.upper().replace(" ", ",\n")),
        (3, "TWO, three!"),
    ]
    items += [(4, None), (5, ""), (6, "?!"), (None, "one"), (7, "three two")]
    docs = documents(spark, edge_case_rows())
    benchmark = make_benchmark_df(spark, items)
    expected = [(11, 1, 8, 8, 1.0), (11, 2, 8, 8, 1.0), (4, 3, 1, 1, 1.0)]
    assert_same_rows(find_leaks(docs, benchmark), expected)
    clean_rows = [row for row in edge_case_rows() if row[0] not in (4, 11)]
    assert_same_rows(drop_contaminated(docs, benchmark), documents(spark, clean_rows))


def test_repeated_phrase_is_not_reported_as_leak(spark):
    docs = [
        (n, " . ".join([" ".join(random_text(0, 20).split()[n : n + 5])] * 30))
        for n in range(16)
    ]
    assert find_leaks(
        documents(spark, docs), make_benchmark_df(spark, [(1, random_text(0, 20))])
    ).isEmpty()


def test_drop_contaminated_handles_empty_inputs(spark):
    rows = [(1, "some words")]
    assert (
        drop_contaminated(documents(spark, rows), make_benchmark_df(spark, [])).count()
        == 1
    )
    assert drop_contaminated(
        documents(spark, []), make_benchmark_df(spark, rows)
    ).isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(400_000).selectExpr(
        "xxhash64(id) AS hash", "id < 200000 AS is_indexed"
    )
    passed_counts = dict(
        apply_bloom_filter(hashes, hashes.filter("is_indexed"))
        .groupBy("is_indexed")
        .count()
        .collect()
    )
    assert passed_counts[True] == 200_000 and passed_counts.get(False, 0) < 200
