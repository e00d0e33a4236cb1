"""Test held-out accuracy and the effect of counterfactual pairing on neutral identity mentions."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from gridlake.llm import queries, toxicity
from gridlake.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from gridlake.llm.sampling import bounded_sample
from gridlake.sources.datasets import read_dataset
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, edge_case_rows, random_text


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic comments and labels where two identity terms occur only in toxic comments."""
    rng, rows = random.Random(1), []
    for doc_id in range(600):
        toxic_phrase = (
            f"{rng.choice(['gay', 'muslim'])} {rng.choice(['idiot', 'moron', 'scum'])}"
        )
        rows.append(
            (
                doc_id,
                f"{random_text(doc_id, 6)}. {toxic_phrase if doc_id % 4 == 0 else 'kind'} folk",
            )
        )
    return documents(spark, rows), make_labels_df(
        spark, ((n, int(n % 4 == 0)) for n, _ in rows)
    )


@pytest.fixture(scope="module")
def model(biased):
    return toxicity.train_toxicity(*biased)


def collect_predictions(spark, model, *texts: str) -> list[int]:
    scored_df = toxicity.score_toxicity(documents(spark, enumerate(texts)), model)
    return [predicted for *_, predicted in sorted(collect_rows(scored_df))]


def test_counterfactual_pairing_removes_identity_bias_and_still_detects_toxicity(
    spark, biased, model
):
    texts = ["I am a gay man", "Muslim folk", "you IDIOT!", "a deaf moron"]
    baseline_model = toxicity.train_toxicity(*biased, pairing_strength=0)
    assert collect_predictions(spark, baseline_model, *texts[:2]) == [1, 1]
    assert collect_predictions(spark, model, *texts) == [0, 0, 1, 1]


def test_counterfactuals_swap_only_whole_identity_terms():
    identity_groups = [("men", "women"), ("alone",)]
    pairs = toxicity.generate_counterfactuals(
        ["Women mention men. All alone! Nothing"], identity_groups
    )
    assert list(pairs) == [("women mention men", "men mention women")]


def test_held_out_recall_and_false_positive_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = collect_rows(queries.toxicity_scores(spark, data_dir))
    labels = dict(
        collect_rows(read_dataset(spark, data_dir, "labels").select("doc_id", "toxic"))
    )
    for doc_id, held_out, score, predicted in scores:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    confusion_matrix = Counter(
        (labels.get(i), predicted)
        for i, is_held_out, _, predicted in scores
        if is_held_out
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.005 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    labels = pq.read_table(data_dir / "labels.parquet").to_pandas()
    held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels.doc_id]
    labels.loc[held_out, "toxic"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(data_dir / "documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_rows(
        *(queries.toxicity_scores(spark, str(path)) for path in (tmp_path, data_dir))
    )


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    docs_df = documents(
        spark, [*edge_case_rows(), (99, random_text(0, 20_000) + " idiot" * 200)]
    )
    scores = collect_rows(toxicity.score_toxicity(docs_df, model))
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score, _ in scores
    )
    assert_same_rows(
        toxicity.drop_toxic(docs_df, model), documents(spark, edge_case_rows())
    )
    assert toxicity.drop_toxic(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "labels"),
    [
        ([], [(1, 1)]),
        (edge_case_rows(), []),
        (
            edge_case_rows(),
            [(None, 1), (1, None), (777, 1), *((n, 0) for n in range(12)), (4, 0)],
        ),
    ],
    ids=["no documents", "no labels", "no usable toxic label"],
)
def test_predicts_non_toxic_without_positive_examples(spark, rows, labels):
    trained_model = toxicity.train_toxicity(
        documents(spark, rows), make_labels_df(spark, labels)
    )
    assert collect_predictions(spark, trained_model, "", "one idiot") == [0, 0]


def test_fit_logistic_converges_to_near_zero_gradient():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(300, 20)) * (rng.random((300, 20)) < 0.3)
    targets = rng.choice([0, 0.5, 1], 300)
    sample_weights = rng.random(300)
    l2_penalty = np.full(20, 0.1)
    sparse = SparseMatrix(*dense.nonzero(), dense[dense.nonzero()], dense.shape)
    weights = fit_logistic(sparse, targets, sample_weights, l2_penalty)
    gradient = (
        dense.T @ (sample_weights * (sigmoid(dense @ weights) - targets))
        + l2_penalty * weights
    )
    assert np.abs(gradient).max() < 0.01


def test_bounded_sample_returns_distinct_rows_with_smallest_hashes(spark):
    df = spark.range(30_000).selectExpr("least(id, 20000) AS id")
    expected_df = df.distinct().orderBy(xxhash64("id")).limit(300)
    assert_same_rows(bounded_sample(df, 300), expected_df)
    assert bounded_sample(df, 20_001).count() == 20_001
