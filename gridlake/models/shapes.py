"""Cluster daily load shapes across all grids with k-means."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    expr,
    get,
    max_by,
    posexplode,
    struct,
    transform,
)

from gridlake.functions.wallclock import HOURS_PER_DAY
from gridlake.operators.resample import demand_profiles
from gridlake.runtime import snapshot
from gridlake.schema import GRID

# Maximum centroid shift at convergence. A day's distance to its assigned centroid then exceeds the
# distance to its nearest centroid by at most twice this value.
CONVERGENCE_TOLERANCE = 0.004

Centroid = list[float]


class ShapeClusters(NamedTuple):
    """Centroids (``cluster_id``, ``shape``) and the cluster assignment of each complete day."""

    centres: DataFrame
    days: DataFrame


def daily_shapes(readings: DataFrame) -> DataFrame:
    """Return ``peak_hour`` and peak-normalized demand (``shape``) for days with all 24 hours."""
    return (
        demand_profiles(readings)
        .filter("size(array_compact(profile)) = size(profile)")
        .withColumn("peak", array_max("profile"))
        .selectExpr(
            GRID,
            "day",
            "int(array_position(profile, peak)) - 1 AS peak_hour",
            "transform(profile, demand -> demand / peak) AS shape",
        )
    )


def cluster_shapes(
    readings: DataFrame, num_clusters: int = 5, seed: int = 0
) -> ShapeClusters:
    """Group daily shapes into ``num_clusters`` clusters, capped at the number of distinct shapes."""
    shapes = snapshot(daily_shapes(readings))
    centroids, means = _refine_centroids(
        shapes, _initialize_centroids(shapes, num_clusters, seed), num_clusters
    )
    assignments_df = (
        shapes.withColumn("cluster_id", _nearest_centroid_id(centroids))
        .withColumn("distance", get(_centroid_distances(means), "cluster_id"))
        .drop("shape")
    )
    centroids_df = readings.sparkSession.range(1).select(
        posexplode(expr(_centroids_to_sql(means))).alias("cluster_id", "shape")
    )
    return ShapeClusters(centroids_df, assignments_df)


def _initialize_centroids(
    shapes: DataFrame, num_clusters: int, seed: int
) -> list[Centroid]:
    if shapes.isEmpty():
        return []
    vectors = shapes.select(array_to_vector(col("shape")).alias("features"))
    # The default block solver fails when initialized with fewer than k distinct centroids.
    model = KMeans(
        k=num_clusters,
        seed=seed,
        tol=CONVERGENCE_TOLERANCE / 2,
        maxIter=100,
        solver="row",
    ).fit(vectors)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _refine_centroids(
    shapes: DataFrame, centroids: list[Centroid], num_clusters: int
) -> tuple[list[Centroid], list[Centroid]]:
    """Iterate to convergence and return the centroids used for assignment and the cluster means.

    MLlib may stop early or leave a cluster empty. Empty clusters are reseeded at the farthest shape.
    """
    mean_shape = array(*(expr(f"avg(shape[{hour}])") for hour in range(HOURS_PER_DAY)))
    while centroids:
        means_df = shapes.groupBy(_nearest_centroid_id(centroids)).agg(mean_shape)
        means = [mean for _, mean in sorted(means_df.collect())]
        if len(means) < num_clusters and (
            farthest := _find_farthest_shape(shapes, means)
        ):
            centroids = [*means, farthest]
        elif (
            len(means) == len(centroids)
            and max(map(math.dist, means, centroids)) <= CONVERGENCE_TOLERANCE
        ):
            return centroids, means
        else:
            centroids = means
    return [], []


def _find_farthest_shape(
    shapes: DataFrame, centroids: list[Centroid]
) -> Centroid | None:
    distance = array_min(_centroid_distances(centroids))
    return shapes.filter(distance > 1e-9).agg(max_by("shape", distance)).first()[0]


def _nearest_centroid_id(centroids: list[Centroid]) -> Column:
    def with_index(distance: Column, index: Column) -> Column:
        return struct(distance, index.alias("id"))

    return array_min(transform(_centroid_distances(centroids), with_index))["id"]


def _centroid_distances(centroids: list[Centroid]) -> Column:
    squared_distance_sql = " + ".join(
        f"pow(shape[{hour}] - centre[{hour}], 2)" for hour in range(HOURS_PER_DAY)
    )
    return expr(
        f"transform({_centroids_to_sql(centroids)}, centre -> sqrt({squared_distance_sql}))"
    )


def _centroids_to_sql(centroids: list[Centroid]) -> str:
    arrays = (
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids
    )
    return f"CAST(array({', '.join(arrays)}) AS array<array<double>>)"
