"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum, which benefits from partial aggregation, and a join, whose skewed
partitions Spark splits. No task needs all edges of a node, and a chain of n nodes converges in
about log n steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, greatest, least, when

from gridlake.runtime import MAX_BROADCAST_ROWS, snapshot


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component.

    ``input_edges`` has two id columns, in either order. Self-loops, duplicates and nulls are
    ignored.
    """
    edges = snapshot(_orient_edges(input_edges.toDF("one", "other")).distinct())
    while True:
        count, converged = _check_convergence(edges)
        if converged:
            return edges
        edges = snapshot(_small_star(_large_star(edges, count), count))


def _orient_edges(edges: DataFrame) -> DataFrame:
    node = greatest("one", "other")
    root = least("one", "other")
    return edges.select(node.alias("node"), root.alias("root")).filter("node > root")


def _find_min_neighbours(edges: DataFrame, count: int) -> DataFrame:
    """Find the minimum of each node's smaller neighbours.

    A step never adds edges, so the edge ``count`` is an upper bound on the result size.
    """
    min_ids = edges.groupBy(col("node").alias("centre")).agg(
        F.min("root").alias("lowest")
    )
    return (
        min_ids.hint("broadcast") if count <= MAX_BROADCAST_ROWS else snapshot(min_ids)
    )


def _large_star(edges: DataFrame, count: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _find_min_neighbours(edges, count), col("root") == col("centre"), "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(
        _find_min_neighbours(edges, count), col("node") == col("centre")
    )
    child = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(child.alias("node"), col("lowest").alias("root")).distinct()


def _check_convergence(edges: DataFrame) -> tuple[int, bool]:
    """Return the edge count and whether every component is a star.

    In a star, each leaf has exactly one root and the root is not itself a leaf.
    """
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_leaf)")
    degrees = endpoints.groupBy("id").agg(
        count_if("is_leaf").alias("up"), F.count("*").alias("edges")
    )
    count, num_unconverged = degrees.agg(
        F.sum("up"), expr("count_if(up > 0 AND edges > 1)")
    ).first()
    return count or 0, num_unconverged == 0
