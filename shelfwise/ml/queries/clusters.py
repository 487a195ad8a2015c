"""Clustering jobs over the unscaled feature vectors."""

from __future__ import annotations

from pyspark.ml.clustering import BisectingKMeans, GaussianMixture
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfwise.ml.clustering import fit_kmeans, nearest_center, with_centers
from shelfwise.ml.training import (
    as_vectors,
    fit_with_restarts,
    empty_if_untrainable,
    require_rows,
)
from shelfwise.session import create_small_dataframe
from shelfwise.sources.tables import read_complete_points
from shelfwise.workspace import publishing, store

_ASSIGNMENTS_SCHEMA = (
    "point_id bigint, cluster int, center array<double>, squared_distance double"
)
_COMPONENTS_SCHEMA = (
    "component int, weight double, mean array<double>, covariance array<double>"
)


def _read_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_rows(
        read_complete_points(spark, data_dir).select("point_id", "features")
    )


@empty_if_untrainable(_ASSIGNMENTS_SCHEMA)
def kmeans_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 2,
    stop_distance: float = 0.001,
    seed: int = 1,
    starts: int = 3,
) -> DataFrame:
    """Fit k-means and return each point's cluster, centroid and squared distance to that centroid."""
    points = _read_feature_vectors(spark, data_dir)
    centers = fit_kmeans(points, k, stop_distance, seed, starts)
    with publishing(spark, output, "kmeans") as output_dir:
        store(
            create_small_dataframe(
                spark, enumerate(centers.tolist()), "cluster int, center array<double>"
            ),
            output_dir,
            "centers",
        )
    return with_centers(
        points.withColumn("cluster", nearest_center("features", centers)), centers
    )


@empty_if_untrainable(_ASSIGNMENTS_SCHEMA)
def bisecting_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Fit bisecting k-means with up to `k` clusters and return each point's cluster assignment."""
    points = _read_feature_vectors(spark, data_dir).withColumn(
        "vector", array_to_vector(col("features"))
    )
    model = BisectingKMeans(
        k=k, seed=seed, featuresCol="vector", predictionCol="cluster"
    ).fit(points)
    with publishing(spark, output, "bisecting-kmeans") as output_dir:
        model.save(f"{output_dir}/model")
    return with_centers(model.transform(points).drop("vector"), model.clusterCenters())


@empty_if_untrainable(_COMPONENTS_SCHEMA)
def gaussian_mixture(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 2,
    seed: int = 1,
) -> DataFrame:
    """Fit a Gaussian mixture on the first three features, save membership probabilities and return the components."""
    points = as_vectors(
        _read_feature_vectors(spark, data_dir).withColumn(
            "features", F.slice("features", 1, 3)
        )
    )
    model = fit_with_restarts(
        GaussianMixture(k=k),
        points,
        lambda candidate: -candidate.summary.logLikelihood,
        seed,
    )
    components = [
        (
            component_id,
            weight,
            gaussian.mean.tolist(),
            gaussian.cov.toArray().ravel().tolist(),
        )
        for component_id, (weight, gaussian) in enumerate(
            zip(model.weights, model.gaussians, strict=True)
        )
    ]
    with publishing(spark, output, "gaussian-mixture") as output_dir:
        memberships = vector_to_array(col("probability")).alias("memberships")
        store(
            model.transform(points).select("point_id", memberships),
            output_dir,
            "memberships",
        )
        return store(
            create_small_dataframe(spark, components, _COMPONENTS_SCHEMA),
            output_dir,
            "components",
        )
