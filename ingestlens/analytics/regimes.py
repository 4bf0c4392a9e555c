"""K-means clustering of batches into operating regimes, such as idle, loaded and catching up.

K-means is sensitive to initialization, and each restart on the full dataset costs several passes.
Spark therefore aggregates the points into a bounded grid of weighted cells first. Multiple
initializations run on the grid, and the best result is refined on all points until convergence.
"""

import sys

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    floor,
    get,
    greatest,
    lit,
    log1p,
    struct,
)

from ingestlens.operators.reuse import materialize

_FEATURE_COLUMNS = ("log_count", "log_latency")

_FEWEST_CELLS, _MOST_CELLS = 256, 8192
_FIRST_CELL_WIDTH = 2.0**-4
_LEAST_CELL_WIDTH = 2.0**-50
_NUM_INITIALIZATIONS = 32
_MAX_ITERATIONS = 300
_CONVERGENCE_TOLERANCE = 0.001


def cluster_batches(batches: DataFrame, k: int = 3, seed: int = 0) -> DataFrame:
    """Assign each batch a `regime` by clustering on log-transformed size and mean latency.

    Regimes are numbered from 0 in centroid order, smallest batches first. There are fewer than `k`
    only if there are fewer distinct points. Batches with negative or infinite values are excluded.
    """
    is_valid = (col("record_count") >= 0) & col("avg_latency").between(
        0, sys.float_info.max
    )
    points = materialize(
        batches.filter(is_valid).select(
            "batch_id",
            log1p("record_count").alias("log_count"),
            log1p("avg_latency").alias("log_latency"),
        )
    )
    cells = _aggregate_to_grid(points)
    if len(cells):
        centroids = _refine_centroids(
            points, _initialize_centroids(cells[:, :2], cells[:, 2], k, seed)
        )
    else:
        centroids = np.zeros((1, 2))
    regime = col("regime")
    return points.withColumn(
        "regime", _nearest_centroid(centroids)["regime"]
    ).withColumns(
        {
            "centre_count": get(lit(centroids[:, 0].tolist()), regime),
            "centre_latency": get(lit(centroids[:, 1].tolist()), regime),
        }
    )


def _aggregate_to_grid(points: DataFrame) -> np.ndarray:
    """Return (mean x, mean y, count) per grid cell, adapting the width to bound the cell count."""
    width = _FIRST_CELL_WIDTH
    while True:
        rows = (
            points.groupBy(*(floor(col(axis) / width) for axis in _FEATURE_COLUMNS))
            .agg(
                array(*map(avg, _FEATURE_COLUMNS), count("*")).alias("cell"),
                greatest(
                    *(F.max(axis) - F.min(axis) for axis in _FEATURE_COLUMNS)
                ).alias("extent"),
            )
            .take(_MOST_CELLS + 1)
        )
        # Scaling by 4 changes the cell count at most 16-fold, so it cannot skip the target range.
        can_split = width > _LEAST_CELL_WIDTH and any(row.extent for row in rows)
        if len(rows) > _MOST_CELLS:
            width *= 4
        elif len(rows) < _FEWEST_CELLS and can_split:
            width /= 4
        else:
            return np.array(sorted(row.cell for row in rows))


def _initialize_centroids(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the best centroids from several weighted k-means runs with k-means++ seeding."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return sum(
            (cells[:, axis] - centroids[:, [axis]]) ** 2
            for axis in range(len(_FEATURE_COLUMNS))
        )

    def run_kmeans() -> np.ndarray:
        centroids, seed_weights = cells[:0], weights
        while len(centroids) < k and seed_weights.any():
            centroids = np.vstack(
                [centroids, rng.choice(cells, p=seed_weights / seed_weights.sum())]
            )
            seed_weights = weights * squared_distances(centroids).min(axis=0)
        for _ in range(_MAX_ITERATIONS):
            membership = (
                np.eye(len(centroids))[:, squared_distances(centroids).argmin(axis=0)]
                * weights
            )
            sizes = membership.sum(axis=1, keepdims=True)
            means = np.divide(
                membership @ cells, sizes, out=centroids.copy(), where=sizes > 0
            )
            if np.array_equal(means, centroids):
                break
            centroids = means
        return centroids

    runs = (run_kmeans() for _ in range(_NUM_INITIALIZATIONS))
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=0)
    )


def _refine_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on all points until the centroids converge."""
    for _ in range(_MAX_ITERATIONS):
        centroids = np.array(sorted(centroids.tolist()))
        nearest = _nearest_centroid(centroids)
        clusters = (
            points.groupBy(nearest["regime"]).agg(*map(avg, _FEATURE_COLUMNS)).collect()
        )
        means = np.array(sorted(clusters))[:, 1:]
        if len(means) < len(centroids):
            # Reinitialize empty clusters at the points farthest from their nearest centroid.
            num_empty = len(centroids) - len(means)
            farthest = (
                points.select(*_FEATURE_COLUMNS)
                .distinct()
                .orderBy(nearest["distance"].desc())
            )
            means = np.vstack([means, farthest.take(num_empty)])
        elif np.abs(means - centroids).max() <= _CONVERGENCE_TOLERANCE:
            return centroids
        centroids = means
    raise ArithmeticError(f"the regimes did not settle in {_MAX_ITERATIONS} steps")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the nearest centroid's squared `distance` and its index (`regime`)."""
    candidates = []
    for regime, centroid in enumerate(centroids.tolist()):
        dx, dy = (col(axis) - value for axis, value in zip(_FEATURE_COLUMNS, centroid))
        distance = dx * dx + dy * dy
        candidates.append(
            struct(distance.alias("distance"), lit(regime).alias("regime"))
        )
    return array_min(array(*candidates))
