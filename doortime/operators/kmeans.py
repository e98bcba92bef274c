"""K-means for low-dimensional data, in a small number of passes.

K-means needs many restarts to avoid a poor local optimum, especially with outliers, and in the
standard implementation each restart scans the data dozens of times. Here one aggregation reduces
the points to a grid of bounded size, on which restarts are cheap. Lloyd iterations over the full
dataset then only need to refine the best result.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells are a quarter of a standard deviation wide at the mean and widen outward. There are at most
# 41 per dimension; out-of-range points go into the outermost cells, whose means are not clipped.
_CELLS_PER_UNIT = 4
_MAX_CELL_INDEX = 20

_RESTARTS = 24
_MAX_ITERATIONS = 1000
_CONVERGENCE_FRACTION = 0.005
_ZERO_DISTANCE_TOLERANCE = 1e-18


def with_clusters(
    df: DataFrame, feature_cols: Sequence[str], k: int, name: str
) -> DataFrame:
    """Add a zero-based cluster ID, fitted on features scaled to zero mean and unit variance.

    Clusters are numbered from the lowest feature values to the highest. All ``k`` IDs occur if
    there are at least ``k`` distinct points. ``df`` is scanned once per iteration.
    """
    features = _standardize_columns(df, feature_cols)
    if not features:
        return df.withColumn(name, F.lit(0))
    centroids = _refine_centroids(
        df, features, _initialize_centroids(df, features, k), k
    )
    return df.withColumn(name, _nearest_centroid(features, centroids)["cluster"])


def _standardize_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return the standardized columns (0 for constant ones), or an empty list for empty input."""
    stats = [
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in columns
    ]
    return [
        (F.col(name) - mean) * (1 / stddev if has_variance else 0.0)
        for name, (mean, stddev, has_variance) in zip(columns, df.agg(*stats).first())
        if mean is not None
    ]


def _initialize_centroids(df: DataFrame, features: list[Column], k: int) -> np.ndarray:
    def to_cell_index(feature: Column) -> Column:
        index = F.floor(F.asinh(feature) * _CELLS_PER_UNIT)
        return F.greatest(
            F.lit(-_MAX_CELL_INDEX), F.least(index, F.lit(_MAX_CELL_INDEX))
        )

    grid = df.groupBy(F.array(*map(to_cell_index, features))).agg(
        F.count("*"), *map(F.avg, features)
    )
    cells = np.array([row[1:] for row in sorted(grid.collect())])
    rng = np.random.default_rng(0)
    trials = [
        _cluster_cells(cells[:, 1:], cells[:, 0], k, rng) for _ in range(_RESTARTS)
    ]
    return min(trials, key=lambda trial: trial[0])[1]


def _cluster_cells(
    means: np.ndarray, sizes: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once over the grid and return its cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((means[:, None] - centroids) ** 2).sum(axis=2)

    centroids, weights = means[:0], sizes
    while len(centroids) < k and weights.any():
        centroids = np.vstack(
            [centroids, means[rng.choice(len(means), p=weights / weights.sum())]]
        )
        weights = sizes * squared_distances(centroids).min(axis=1)
    for _ in range(_MAX_ITERATIONS):
        labels = squared_distances(centroids).argmin(axis=1)
        membership = sizes * (labels == np.unique(labels)[:, None])
        prev_centroids, centroids = centroids, membership @ means / membership.sum(
            axis=1, keepdims=True
        )
        if np.array_equal(prev_centroids, centroids):
            return sizes @ squared_distances(centroids).min(axis=1), centroids
    raise ArithmeticError(
        f"The clusters of the grid did not settle in {_MAX_ITERATIONS} steps"
    )


def _refine_centroids(
    df: DataFrame, features: list[Column], centroids: np.ndarray, k: int
) -> np.ndarray:
    """Run Lloyd iterations until another one would reassign almost no points."""
    prev_centroids = None
    for _ in range(_MAX_ITERATIONS):
        centroids = centroids[np.argsort(centroids.sum(axis=1), kind="stable")]
        prev_cluster = (
            F.lit(-1)
            if prev_centroids is None
            else _nearest_centroid(features, prev_centroids)["cluster"]
        )
        clusters = (
            df.withColumn("nearest", _nearest_centroid(features, centroids))
            .groupBy("nearest.cluster")
            .agg(
                F.count("*").alias("size"),
                F.count_if(F.col("nearest.cluster") != prev_cluster).alias("moved"),
                F.array(*map(F.avg, features)).alias("mean"),
            )
            .collect()
        )
        means = [cluster.mean for cluster in sorted(clusters)]
        new_seeds = (
            _farthest_point(df, features, np.array(means)) if len(means) < k else []
        )
        num_reassigned = sum(cluster.moved for cluster in clusters)
        if not new_seeds and num_reassigned <= _CONVERGENCE_FRACTION * sum(
            cluster.size for cluster in clusters
        ):
            return prev_centroids
        prev_centroids = None if new_seeds else centroids
        centroids = np.array(means + new_seeds)
    raise ArithmeticError(f"The clusters did not settle in {_MAX_ITERATIONS} steps")


def _farthest_point(
    df: DataFrame, features: list[Column], centroids: np.ndarray
) -> list[list]:
    """Return the farthest point to reseed an empty cluster, or ``[]`` if all lie on a centroid."""
    distance = _nearest_centroid(features, centroids)["distance"]
    distances = df.select(distance.alias("distance"), F.array(*features).alias("point"))
    farthest = distances.filter(F.col("distance") > _ZERO_DISTANCE_TOLERANCE).orderBy(
        F.desc("distance"), "point"
    )
    return [row.point for row in farthest.take(1)]


def _nearest_centroid(features: list[Column], centroids: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster`` ID."""

    def build_candidate(cluster_id: int, centroid: list[float]) -> Column:
        diffs = [feature - value for feature, value in zip(features, centroid)]
        distance = sum(diff * diff for diff in diffs)
        return F.struct(distance.alias("distance"), F.lit(cluster_id).alias("cluster"))

    return F.array_min(
        F.array(*[build_candidate(*entry) for entry in enumerate(centroids.tolist())])
    )
