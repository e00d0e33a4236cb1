"""Test secret candidate extraction, offsets, and random forest accuracy on held-out findings.

Every credential here is synthetic, produced for the tests by a seeded random generator.
"""

from __future__ import annotations

import hashlib
import random
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import expr

from gridlake.llm.forests import train_forest
from gridlake.llm.secret_scan import find_candidates, scan_secrets, train_secret_forest
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    assert_native_plan,
    documents,
    edge_case_rows,
    random_text,
)

FINDINGS_SCHEMA = (
    "path string, before string, candidate string, after string, is_secret boolean"
)
HEX = "0123456789abcdef"


def random_string(
    seed, length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def make_findings_df(spark, seeds: range):
    rows = []
    for seed in seeds:
        choose = random.Random(seed).choice
        secret_prefix = choose(['token = "', "api_key: ", "Bearer ", "password="])
        prefix, candidate, is_secret = choose(
            [
                (secret_prefix, random_string(seed, choose([12, 24, 40])), True),
                (secret_prefix, random_string(seed, 40, HEX), True),
                (
                    choose(["commit ", "sha1: ", ""]),
                    random_string(seed, 40, HEX),
                    False,
                ),
                (
                    secret_prefix,
                    choose(["your_key_here", "changeme", "x" * 20, "getAccessToken"]),
                    False,
                ),
            ]
        )
        path = choose([".env", "app/main.py", "web", None, "tests/fixtures.py"])
        is_live = is_secret and path != "tests/fixtures.py"
        before = f"{random_text(seed, 3)} {prefix}"
        after = choose(["", '" w1', None])
        rows.append((path, before, candidate, after, is_live))
    return spark.createDataFrame(rows, FINDINGS_SCHEMA)


@pytest.fixture(scope="module")
def forest(spark):
    edge_case_df = spark.createDataFrame(
        [(None,) * 4 + (False,), ("a", "b", "c", "d", None)] * 2, FINDINGS_SCHEMA
    )
    return train_secret_forest(make_findings_df(spark, range(1500)).union(edge_case_df))


def test_classifies_held_out_findings_accurately(spark, forest):
    scored = collect_rows(
        forest.scored(make_findings_df(spark, range(2000, 3000)), ["is_secret"])
    )
    assert sum(is_secret == (score >= 0.5) for is_secret, score in scored) >= 980


def test_prediction_depends_on_context_and_path(spark, forest):
    value = random_string("value", 40, HEX)
    rows = [
        (1, f'🌫 token = "{value}"', ".env"),
        (2, f"fixed in commit {value}", ".env"),
        (3, f'🌫 token = "{value}"', "tests/test_login.py"),
    ]
    report_df = scan_secrets(documents(spark, rows), forest)
    assert_native_plan(report_df)
    digest = hashlib.sha256(value.encode()).hexdigest()
    expected = [
        (1, 11, 51, digest, True),
        (2, 16, 56, digest, False),
        (3, 11, 51, digest, False),
    ]
    assert_same_rows(report_df.drop("score"), expected)


def test_finds_candidates_and_offsets_in_edge_case_rows(spark):
    keys = [random_string(n, 20) for n in range(5000)]
    expected = {
        "é PASSWORD='s3cr#t!', pwd: hunter22 key=short": ["s3cr#t!", "hunter22"],
        f"{keys[0]}== Donaudampfschifffahrt 12345678901234567 {keys[0]}": [
            keys[0] + "==",
            keys[0],
        ],
        f"{LONG_TEXT} {keys[1]}": [keys[1]],
        "\n".join(keys): keys,
    }
    rows = [(100 + n, text, None) for n, text in enumerate(expected)]
    docs_df = documents(spark, [*edge_case_rows(), *rows, *rows, (None, keys[2])])
    actual = collect_rows(find_candidates(docs_df).orderBy("doc_id", "start"))
    assert actual[0] == (None, "", 0, 20, "", keys[2], "")
    assert [row[5] for row in actual[1:]] == [
        key for candidates in expected.values() for key in candidates
    ]
    for doc_id, _, start, end, before, candidate, after in actual[1:]:
        text = rows[doc_id - 100][1]
        assert (
            text[start - len(before) : end + len(after)] == before + candidate + after
        )


def test_empty_training_set_flags_all_and_single_class_predicts_that_class(spark):
    docs_df = documents(spark, [(1, random_string(1, 30))])
    for condition, expected in [
        ("false", True),
        ("NOT is_secret", False),
        ("is_secret", True),
    ]:
        model = train_secret_forest(
            make_findings_df(spark, range(30)).filter(condition), trees=3
        )
        assert scan_secrets(docs_df, model).first().is_secret is expected
    assert scan_secrets(documents(spark, []), model).isEmpty()


def test_forest_sql_expression_matches_mean_tree_prediction(spark):
    df = spark.range(0, 400, 1, 1).selectExpr("sin(id) AS a", "cos(id * 7) * 1e-5 AS b")
    df = df.withColumn("label", expr("double(a * b > 0)"))
    score_expr = train_forest(df, ["a", "b"], "label", trees=3, depth=4, seed=1)
    features_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        df
    )
    trees = (
        RandomForestClassifier(numTrees=3, maxDepth=4, seed=1).fit(features_df).trees
    )
    tree_predictions = zip(
        *(tree.transform(features_df).select("prediction").collect() for tree in trees)
    )
    expected = [sum(row.prediction for row in votes) / 3 for votes in tree_predictions]
    assert [
        score for (score,) in collect_rows(df.selectExpr(score_expr))
    ] == pytest.approx(expected)
