"""K-means clustering of `features` arrays, with cluster assignment and distances to centers."""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, col, lit, struct

from shelfwise.functions.arrays import squared_distance
from shelfwise.ml.training import as_vectors, fit_with_restarts
from shelfwise.workspace import Scratch


def fit_kmeans(
    points: DataFrame,
    k: int,
    tolerance: float = 1e-3,
    seed: int = 1,
    n_init: int = 3,
    max_iterations: int = 200,
) -> np.ndarray:
    """Return the `k` centers, as rows, from the best of `n_init` runs. `tolerance` is the convergence threshold."""
    vectors = points.select("features")
    # MLlib fails on fewer than k distinct vectors. Checking the first rows nearly always avoids a full scan.
    for candidates in (vectors.limit(100 * k), vectors):
        distinct_vectors = [row.features for row in candidates.distinct().take(k)]
        if len(distinct_vectors) == k:
            estimator = KMeans(k=k, tol=tolerance, maxIter=max_iterations)
            with Scratch(points.sparkSession, "vectors") as scratch:
                train_df = as_vectors(scratch.store(vectors))
                best_model = fit_with_restarts(
                    estimator,
                    train_df,
                    lambda model: model.summary.trainingCost,
                    seed,
                    n_init,
                )
            if best_model.summary.numIter >= max_iterations:
                warnings.warn(
                    f"k-means had not settled after {max_iterations} iterations",
                    stacklevel=2,
                )
            return np.array(best_model.clusterCenters())
    return np.array([distinct_vectors[i % len(distinct_vectors)] for i in range(k)])


def nearest_center(features_col: str, centers: np.ndarray) -> Column:
    """Return the zero-based index of the nearest of a small set of centers. Ties go to the lowest index."""
    candidates = [
        struct(
            squared_distance(features_col, lit(center)).alias("distance"),
            lit(i).alias("number"),
        )
        for i, center in enumerate(centers)
    ]
    return array_min(array(*candidates))["number"]


def with_centers(assignments: DataFrame, centers: np.ndarray) -> DataFrame:
    """Replace `features` with the `center` of the row's `cluster` and the `squared_distance` to it."""
    center = array(*map(lit, centers))[col("cluster")]
    center_cols = {
        "center": center,
        "squared_distance": squared_distance("features", center),
    }
    return assignments.withColumns(center_cols).drop("features")
