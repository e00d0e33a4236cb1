"""Test connected components against brute force, and sketches against exact Jaccard similarity."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gridlake import runtime
from gridlake.llm import components, hyperminhash, near_duplicates, queries, sql
from gridlake.llm.components import connected_components
from gridlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from gridlake.llm.tiles import MEMBER_WEIGHT, TILE_KEY
from tests.comparing import assert_matches_text, assert_same_rows, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    mutate_text,
    edge_case_rows,
    random_text,
)

SMALL_BLOCK_SIMILARITY = SimilarityConfig(block_weight=20 * MEMBER_WEIGHT)


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, 1))
        if words
    }


def expected_component_roots(edges) -> dict[int, int]:
    groups = {}
    for edge in edges:
        merged = {*edge}.union(*(groups.get(node, ()) for node in edge))
        groups |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in groups.items()}


def expected_clusters(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    roots = expected_component_roots(
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
        if None not in (id_a, id_b) and a and 9 * len(a & b) >= 4 * (len(a) + len(b))
    )
    return [
        (i, len(doc_shingles), roots.get(i, i), roots.get(i, i) == i)
        for i, doc_shingles in shingle_sets
    ]


@pytest.fixture
def tile_sizes(monkeypatch) -> list[int]:
    """Record the member count of every tile created during a near-duplicate search."""
    original = near_duplicates.deal_into_tiles
    sizes = []

    def record_tile_sizes(*args):
        assignments_df = original(*args)
        sizes.extend(
            row[-1] for row in assignments_df.groupBy(*TILE_KEY).count().collect()
        )
        return assignments_df

    monkeypatch.setattr(near_duplicates, "deal_into_tiles", record_tile_sizes)
    return sizes


def test_near_duplicates_query_matches_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_matches_text(
        queries.near_duplicates(spark, str(data_dir)), sql.NEAR_DUPLICATES, data_dir
    )


@pytest.mark.parametrize(
    "is_huge", [False, True], ids=["usual", "small tiles, no broadcasts"]
)
def test_matches_brute_force_on_sparse_clusters_chains_and_short_texts(
    spark, monkeypatch, setting, is_huge
):
    if is_huge:
        for module in (runtime, components):
            monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", -1)
        setting("spark.sql.autoBroadcastJoinThreshold", -1)
    base = random_text("base", 200)
    variants = [mutate_text(base, n, 2 + n % 5) for n in range(200)]
    texts = (
        variants
        + [mutate_text(text, text, 1) for text in variants[::4]]
        + [random_text("chain", 100)]
    )
    for step in range(60):
        texts.append(mutate_text(texts[-1], step, 2))
    for n in range(200):
        texts += [random_text(n, 8 + n % 4), random_text(n, 9 + n % 7)]
    random.Random(0).shuffle(texts)
    rows = [(2**61 * (n % 3 - 1) + n, text) for n, text in enumerate(texts)]
    actual_df = find_near_duplicates(
        documents(spark, rows),
        SMALL_BLOCK_SIMILARITY if is_huge else SimilarityConfig(),
    )
    assert_same_rows(actual_df, expected_clusters(rows))


def test_large_duplicate_and_template_groups_scale_linearly(spark, tile_sizes):
    similar = [mutate_text(random_text("base", 300), n, 1) for n in range(1500)]
    templated = [
        f"{random_text('template', 140)} {random_text(n, 45)}" for n in range(1500)
    ]
    below_threshold = [
        f"{random_text('other', 140)} {random_text(-n - 1, 20)}" for n in range(1500)
    ]
    reposted = [f"{text} again" for text in templated]
    rows = list(
        enumerate(
            similar + templated + below_threshold + ["The same."] * 1500 + reposted
        )
    )
    actual = collect_rows(
        find_near_duplicates(documents(spark, rows), SMALL_BLOCK_SIMILARITY).orderBy(
            "doc_id"
        )
    )
    expected = [0] * 1500 + [*range(1500, 4500)] + [4500] * 1500 + [*range(1500, 3000)]
    assert [row[2] for row in actual] == expected
    # A tile holds two blocks of 20, but uneven hash partitioning can make it somewhat larger.
    assert max(tile_sizes) < 2 * 40 and sum(tile_sizes) < 10 * len(rows)


def test_clusters_edge_case_rows_and_keeps_one_row_per_cluster(spark):
    rows = edge_case_rows() + [
        (20, LONG_TEXT.upper() + " end"),
        (21, "OTHER"),
        (22, "\tone "),
        (23, ""),
    ]
    docs_df = documents(spark, rows)
    expected = expected_clusters(rows)
    assert_same_rows(find_near_duplicates(docs_df), expected)
    assert [row[2] for row in expected[-4:]] == [11, 3, 3, 23]
    deduplicated = dict.fromkeys(
        row for row, assignment in zip(rows, expected) if assignment[-1]
    )
    del deduplicated[3, "other"]
    assert_same_rows(drop_near_duplicates(docs_df), documents(spark, deduplicated))


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_on_long_chains_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.choices(range(400), k=2) for _ in range(220)),
    ]
    actual_df = connected_components(
        spark.createDataFrame([*edges, (5, None)], "a long, b long")
    )
    assert_same_rows(
        actual_df,
        [
            pair
            for pair in expected_component_roots(edges).items()
            if pair[0] != pair[1]
        ],
    )


def test_jaccard_estimates_are_unbiased_and_account_for_collisions():
    rng, size = np.random.default_rng(1), 3000

    def make_sketches(overlap: int) -> tuple:
        base_hashes = rng.integers(0, 2**64, size, np.uint64)
        unique_hashes = rng.integers(0, 2**64, (4000, size - overlap), np.uint64)
        hash_sets = [
            base_hashes,
            *(
                np.append(rng.permutation(base_hashes)[:overlap], rest)
                for rest in unique_hashes
            ),
        ]
        registers = hyperminhash.build_sketches(list(map(np.sort, hash_sets)))
        return registers[0], registers[1:], size, np.full(len(unique_hashes), size)

    assert hyperminhash.estimate_jaccard(*make_sketches(2000))[
        0
    ].mean() == pytest.approx(0.5, abs=0.02)
    base_sketch, other_sketches, *sizes = make_sketches(0)
    expected = hyperminhash.expected_collisions(*sizes).sum()
    assert np.sum(other_sketches == base_sketch) == pytest.approx(expected, rel=0.25)


@pytest.mark.parametrize("union", [5, 10, 40, 200, 1000])
def test_pairs_at_threshold_pass_lsh_banding_and_sketch_filter(union):
    lsh_params = hyperminhash.choose_lsh_params(0.8, SimilarityConfig().max_miss_rate)
    word_lists = [[f"{pair}.{n}" for n in range(union)] for pair in range(500)]
    texts = [
        " ".join(doc_words)
        for words in word_lists
        for doc_words in (words, words[union // 5 :])
    ]
    registers = hyperminhash.build_sketches(
        hyperminhash.build_shingle_sets(pa.array(texts), 1)
    )
    keys = hyperminhash.compute_band_keys(registers, *lsh_params)
    sizes = np.array([union * 4 // 5])
    assert (keys[::2] == keys[1::2]).any(axis=1).all()
    assert not (keys[2::2] == keys[:-2:2]).any()
    for full_sketch, subset_sketch in zip(registers[::2], registers[1::2]):
        assert hyperminhash.may_reach_threshold(
            full_sketch, subset_sketch[None], union, sizes, 0.8
        )
