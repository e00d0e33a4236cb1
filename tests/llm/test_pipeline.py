"""End-to-end pipeline tests on a synthetic corpus with one targeted case per stage."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from gridlake.llm.token_store import TokenStore
from gridlake.runtime import snapshot
from gridlake.sources.datasets import read_dataset
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, mutate_text, edge_case_rows, random_text

CLEAN_DOCS = [
    (n, random_text(n, 120), "wiki" if n % 10 else "books") for n in range(100, 400)
]
TOXIC_DOCS = [(n, random_text(n, 100) + " idiot" * 4, "wiki") for n in range(400, 440)]
DUPLICATE_DOCS = [
    (500, CLEAN_DOCS[0][1], "wiki"),
    (501, mutate_text(CLEAN_DOCS[1][1], 0, 1), "books"),
]
CONTAMINATED_DOCS = [
    (600, f"{random_text(600, 900)} {random_text('item', 15)}", "wiki")
]
# The first stage drops the toxic original, so deduplication must keep its clean near-duplicate.
CLEAN_NEAR_DUPLICATE_DOCS = [(700, random_text(400, 100), "wiki")]


def make_data_dir(spark, tmp_path, rows: list[tuple]) -> str:
    labels = [
        (row[0], int(row in TOXIC_DOCS)) for row in CLEAN_DOCS[::2] + TOXIC_DOCS[::2]
    ]
    tables = {
        "documents": documents(spark, rows),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, random_text("item", 15))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    data_dir = make_data_dir(
        spark,
        tmp_path,
        CLEAN_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + CLEAN_NEAR_DUPLICATE_DOCS
        + edge_case_rows(),
    )
    stage_dfs = [read_dataset(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(snapshot(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    raw, non_toxic, deduplicated, decontaminated, mixed, stored = (
        Counter(row[0] for row in collect_rows(df.select("doc_id"))) for df in stage_dfs
    )
    assert sorted(raw - non_toxic) == [row[0] for row in TOXIC_DOCS]
    assert sorted(non_toxic - deduplicated) == [3, 4, 500, 501]
    assert sorted(deduplicated - decontaminated) == [600]
    assert (
        mixed.keys() <= decontaminated.keys() and mixed[100] == max(mixed.values()) == 3
    )
    assert stored == mixed
    _, starts, lengths, _ = zip(*collect_rows(stage_dfs[-1].orderBy("start")))
    assert starts == (0, *accumulate(lengths[:-1]))
    assert_same_rows(corpus_pipeline.run(spark, data_dir), stage_dfs[-1])


def test_writes_shards_to_configured_directory_without_overwriting(
    spark, tmp_path, setting
):
    output_dir = str(tmp_path / "shards")
    setting(corpus_pipeline.TOKEN_DIR_CONFIG_KEY, output_dir)
    corpus_pipeline.write_token_shards(
        spark, documents(spark, CLEAN_DOCS[:3]), str(tmp_path)
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        corpus_pipeline.write_token_shards(
            spark, documents(spark, CLEAN_DOCS[3:5]), str(tmp_path)
        )
    stored_df = TokenStore(spark, output_dir).documents().select("doc_id")
    assert_same_rows(stored_df, [(100,), (101,), (102,)])


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_empty_corpus_produces_no_tokens(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, make_data_dir(spark, tmp_path, rows)).isEmpty()
