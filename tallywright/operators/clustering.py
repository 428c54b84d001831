"""Refine existing cluster assignments with k-means, using one aggregation per iteration.

No iteration increases the within-cluster sum of squares, so the result is at least as good as the
initial assignment. MLlib's estimator only supports random initialization and can converge to a
worse result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywright.operators.reshape import aggregate
from tallywright.operators.scaling import standardize
from tallywright.sources.checkpoints import stage

MAX_PASSES = 200
# The clusters have converged once at most this fraction of rows is closer to another centroid.
SETTLED_SHARE = 0.01

# Squared distances below this are rounding errors.
_SAME_POINT = 1e-20

Point = dict[str, float]


def refine_clusters(df: DataFrame, features: Sequence[Column], k: int) -> DataFrame:
    """Reassign ``cluster`` to ``k`` converged clusters, or fewer if distinct points run out.

    Features are standardized and must not be null. Identical points end up in the same cluster.
    Raises ``ArithmeticError`` if the clusters do not converge within ``MAX_PASSES`` iterations.
    """
    feature_columns = {
        f"_axis_{index}": feature for index, feature in enumerate(features)
    }
    points = stage(standardize(df.withColumns(feature_columns), list(feature_columns)))
    assignment = F.col("cluster")
    means, _ = _reassign(points, list(feature_columns), assignment, assignment)
    if not means:
        return points.withColumn("cluster", assignment.cast("int")).select(df.columns)
    for iteration in range(MAX_PASSES):
        centroids = _fill_empty_clusters(points, means, k)
        distances = _squared_distances(centroids)
        nearest = F.array_position(distances, F.array_min(distances)) - 1
        new_means, reassigned_fraction = _reassign(
            points, list(feature_columns), assignment, nearest
        )
        if (
            iteration
            and len(centroids) == len(means)
            and reassigned_fraction <= SETTLED_SHARE
        ):
            return points.withColumn("cluster", assignment.cast("int")).select(
                df.columns
            )
        assignment, means = nearest, new_means
    raise ArithmeticError(f"The clusters did not settle in {MAX_PASSES} passes")


def _reassign(
    points: DataFrame,
    feature_columns: Sequence[str],
    old_cluster: Column,
    new_cluster: Column,
) -> tuple[list[Point], float]:
    """Return the means of the non-empty new clusters and the fraction of rows reassigned."""
    clusters = aggregate(
        points.select(
            *feature_columns, old_cluster.alias("old"), new_cluster.alias("new")
        ),
        ["new"],
        rows=F.count("*"),
        moved=F.expr("count_if(old <> new)"),
        **{name: F.avg(name) for name in feature_columns},
    ).collect()
    means = [
        {name: cluster[name] for name in feature_columns}
        for cluster in sorted(clusters)
    ]
    row_count = sum(cluster.rows for cluster in clusters)
    return means, sum(cluster.moved for cluster in clusters) / max(row_count, 1)


def _fill_empty_clusters(
    points: DataFrame, centroids: list[Point], k: int
) -> list[Point]:
    """Reseed empty clusters with the points furthest from their nearest centroid."""
    while len(centroids) < k:
        distances = points.select(
            F.array_min(_squared_distances(centroids)).alias("distance"), *centroids[0]
        )
        furthest = (
            distances.orderBy(distances.columns, ascending=False).first().asDict()
        )
        if furthest.pop("distance") < _SAME_POINT:
            break
        centroids = [*centroids, furthest]
    return centroids


def _squared_distances(centroids: Sequence[Point]) -> Column:
    """Return an array of the row's squared distance to each centroid."""

    def squared_distance_sql(centroid: Point) -> str:
        deltas = [f"({name} - ({value!r}D))" for name, value in centroid.items()]
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    return F.expr(f"array({', '.join(map(squared_distance_sql, centroids))})")
