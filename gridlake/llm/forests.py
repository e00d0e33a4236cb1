"""Train random forests with Spark ML and export them as SQL expressions for inference."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


def train_forest(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    trees: int,
    depth: int,
    seed: int,
) -> str:
    """Train on the numeric ``feature_cols`` and return SQL for the fraction of trees voting 1."""
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="vector"
    ).transform(train_df)
    forest = RandomForestClassifier(
        featuresCol="vector",
        labelCol=label_col,
        numTrees=trees,
        maxDepth=depth,
        seed=seed,
    ).fit(assembled_df)
    tree_exprs = (
        _subtree_to_sql(iter(tree.toDebugString.splitlines()[1:]), feature_cols)
        for tree in forest.trees
    )
    # aggregate() forces interpreted evaluation. Codegen would exceed the JVM method size limit.
    return f"aggregate(array({', '.join(tree_exprs)}), 0, (total, vote) -> total + vote) / {trees}"


def _subtree_to_sql(lines: Iterator[str], feature_cols: Sequence[str]) -> str:
    """Convert the subtree starting at the next debug string line to nested ``IF`` expressions."""
    line = next(lines).strip()
    if not (split := _SPLIT_PATTERN.fullmatch(line)):
        return str(int(float(line.removeprefix("Predict:"))))
    left_sql = _subtree_to_sql(lines, feature_cols)
    next(lines)
    right_sql = _subtree_to_sql(lines, feature_cols)
    condition = f"{feature_cols[int(split[1])]} <= {split[2]}D"
    return (
        left_sql
        if left_sql == right_sql
        else f"IF({condition}, {left_sql}, {right_sql})"
    )
