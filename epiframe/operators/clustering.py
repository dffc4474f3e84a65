"""k-means initialised from given cluster assignments, which Spark ML's estimator does not support.

A meaningful initial assignment makes the result deterministic and never worse than that assignment.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from epiframe.functions.literals import array_literal

type Centres = list[list[float]]

# Round centroids to this many decimals so that task completion order cannot affect tie-breaking.
_DECIMALS = 12
_DISTANCE_EPSILON = 1e-9


def refine_clusters(
    points: DataFrame,
    features_col: str,
    num_features: int,
    k: int,
    tolerance: float = 0.005,
    max_iter: int = 300,
) -> DataFrame:
    """Refine ``cluster_id`` with Lloyd's algorithm and add each point's ``distance`` to its centroid.

    Each iteration runs one aggregation that returns a row per cluster, so ``points`` should be materialized.

    Args:
        points: Rows with an array of doubles and an initial ``cluster_id``.
        features_col: The name of the array column.
        num_features: The length of the arrays.
        k: The number of clusters, all of which are used if there are that many distinct points.
        tolerance: The fraction of points that may still be closer to another centroid at convergence.
        max_iter: The maximum number of iterations before raising an error.
    """
    point = col(features_col)
    centroid = array(
        *(F.round(avg(point[index]), _DECIMALS) for index in range(num_features))
    ).alias("mean")
    centroids = [row.mean for row in _collect_cluster_aggregates(points, [centroid])]
    if not centroids:
        return points.withColumn("distance", lit(0.0))

    assign = _make_cluster_assigner(point)
    aggregates = [
        centroid,
        count("*").alias("points"),
        count_if("moved").alias("moved"),
        F.max(struct("distance", point.alias("point"))).alias("outlier"),
    ]
    # The assignment that produced ``centroids``. Only set after an iteration that neither lost nor added a cluster.
    assigned_df = None
    for _ in range(max_iter):
        stats = _collect_cluster_aggregates(
            assign(points if assigned_df is None else assigned_df, centroids),
            aggregates,
        )
        num_reassigned, num_points = (
            sum(row[name] for row in stats) for name in ("moved", "points")
        )
        if assigned_df is not None and num_reassigned <= tolerance * num_points:
            assigned_centroid = get(
                array_literal(centroids, "array<double>"), "cluster_id"
            )
            return assigned_df.select(
                *points.columns,
                _euclidean_distance(point, assigned_centroid).alias("distance"),
            )

        assigned_df = (
            assign(points, centroids) if len(stats) == len(centroids) else None
        )
        centroids = [row.mean for row in stats]
        outlier = max(row.outlier for row in stats)
        if len(centroids) < k and outlier.distance > _DISTANCE_EPSILON:
            assigned_df = None
            centroids = [*centroids, outlier.point]
    raise RuntimeError(f"The clusters did not settle in {max_iter} steps")


def _make_cluster_assigner(point: Column) -> Callable[[DataFrame, Centres], DataFrame]:
    """Return a function that assigns each point to its nearest centroid and adds ``distance`` and a ``moved`` flag."""
    distances = transform(
        "centres", lambda centroid: _euclidean_distance(point, centroid)
    )
    nearest = (array_position("distances", array_min("distances")) - 1).cast("int")
    output_cols = {
        "cluster_id": nearest,
        "moved": nearest != col("cluster_id"),
        "distance": array_min("distances"),
    }

    def assign(points: DataFrame, centroids: Centres) -> DataFrame:
        with_centroids = points.withColumn(
            "centres", array_literal(centroids, "array<double>")
        )
        return with_centroids.withColumn("distances", distances).withColumns(
            output_cols
        )

    return assign


def _collect_cluster_aggregates(
    points: DataFrame, aggregates: list[Column]
) -> list[Row]:
    return sorted(points.groupBy("cluster_id").agg(*aggregates).collect())


def _euclidean_distance(point: Column, centroid: Column) -> Column:
    squared_diffs = zip_with(point, centroid, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
