"""Online learning models. Each batch is processed once, and the updated model is committed with the batch."""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, lit

from shelfwise.functions.arrays import dot
from shelfwise.ml.clustering import fit_kmeans, nearest_center
from shelfwise.ml.linalg import sigmoid, sum_batches, with_intercept
from shelfwise.session import create_small_dataframe
from shelfwise.streaming.jobs import BatchLog, JobPaths, StreamJob
from shelfwise.workspace import store

_CENTERS_SCHEMA = "cluster int, weight bigint, center array<double>"
_WEIGHTS_SCHEMA = "model string, weights array<double>, curvature array<double>"
_MAX_NEWTON_STEPS = 25


def online_kmeans(
    points: DataFrame, k: int, n_features: int, folders: JobPaths, seed: int = 1
) -> StreamJob:
    """Assign each incoming `features` vector to the nearest of `k` centres, and update the centres.

    A centre is the running mean of all points assigned to it. The centres are initialised, with weight 0, from a
    k-means fit of the first batch. Every batch writes its `assignments` and the updated `centers`.
    """
    spark = points.sparkSession
    log = BatchLog(spark, folders.output)

    def load_centers() -> tuple[np.ndarray, np.ndarray]:
        rows = sorted(log.read_last(_CENTERS_SCHEMA, "centers").collect())
        if not rows:
            return np.zeros(k, dtype=np.int64), np.zeros((k, n_features))
        return np.array([row.weight for row in rows]), np.array(
            [row.center for row in rows]
        )

    def to_dataframe(weights: np.ndarray, centers: np.ndarray) -> DataFrame:
        return create_small_dataframe(
            spark,
            zip(range(k), weights.tolist(), centers.tolist(), strict=True),
            _CENTERS_SCHEMA,
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if log.has(batch_id) or batch.isEmpty():
            return
        weights, centers = load_centers()
        if not weights.any():
            centers = fit_kmeans(batch, k, seed=seed, max_iterations=5)
        with log.commit(batch_id) as folder:
            assignments = store(
                batch.withColumn("cluster", nearest_center("features", centers)),
                folder,
                "assignments",
            )
            mean = array(*(avg(col("features")[i]) for i in range(n_features)))
            for cluster, n, batch_mean in (
                assignments.groupBy("cluster").agg(count("*"), mean).collect()
            ):
                weights[cluster] += n
                centers[cluster] += (
                    (np.array(batch_mean) - centers[cluster]) * n / weights[cluster]
                )
            store(to_dataframe(weights, centers), folder, "centers")

    return StreamJob(
        spark,
        folders,
        points.writeStream.foreachBatch(process_batch),
        lambda: to_dataframe(*load_centers()),
    )


@dataclass(frozen=True)
class RegressionTarget:
    """The target of an online model: a numeric value, or a 0/1 label if `logistic` is set; null where unknown."""

    value: Column
    logistic: bool = False

    def predict(self, weights: list[float]) -> Column:
        """Return the prediction for `features`. `weights` holds the intercept followed by the coefficients."""
        margin = weights[0] + dot("features", lit(weights[1:]))
        return (margin > 0).cast("double") if self.logistic else margin


def online_regression(
    points: DataFrame,
    targets: Mapping[str, RegressionTarget],
    n_features: int,
    folders: JobPaths,
) -> StreamJob:
    """Train one model per named target on a stream of feature vectors; the results are (model, weights).

    Weights start at zero. Earlier batches are summarised only by the curvature (Hessian) of their loss around the
    current weights, so features need no scaling and there is no learning rate to tune.
    """
    spark = points.sparkSession
    log = BatchLog(spark, folders.output)

    def load_models() -> dict[str, tuple[np.ndarray, np.ndarray]]:
        models = {
            name: (np.zeros(n_features + 1), np.eye(n_features + 1)) for name in targets
        }
        for name, weights, curvature in log.read_last(_WEIGHTS_SCHEMA).collect():
            models[name] = np.array(weights), np.reshape(
                curvature, (n_features + 1, n_features + 1)
            )
        return models

    def to_dataframe(models: Mapping[str, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
        rows = [
            (name, weights.tolist(), curvature.ravel().tolist())
            for name, (weights, curvature) in models.items()
        ]
        return create_small_dataframe(spark, rows, _WEIGHTS_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not log.has(batch_id):
            updated_models = {
                name: _fit_batch(batch, targets[name], *model)
                for name, model in load_models().items()
            }
            log.append(to_dataframe(updated_models), batch_id)

    def read_results() -> DataFrame:
        return to_dataframe(load_models()).drop("curvature")

    return StreamJob(
        spark, folders, points.writeStream.foreachBatch(process_batch), read_results
    )


def _fit_batch(
    batch: DataFrame,
    target: RegressionTarget,
    prior_weights: np.ndarray,
    curvature: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Newton steps on the batch loss plus the approximate loss of earlier batches; a linear model needs one."""
    examples = batch.select("features", target.value.cast("double")).dropna()
    weights = prior_weights
    for _ in range(_MAX_NEWTON_STEPS if target.logistic else 1):
        gradient, hessian = _compute_gradient_and_hessian(
            examples, weights, target.logistic
        )
        step = np.linalg.solve(
            curvature + hessian, gradient + curvature @ (weights - prior_weights)
        )
        weights = weights - step
        # A step of less than a standard error per weight isn't worth another pass.
        if step @ (curvature + hessian) @ step < len(step):
            break
    else:
        if target.logistic:
            warnings.warn(
                f"the model had not settled after {_MAX_NEWTON_STEPS} Newton steps",
                stacklevel=2,
            )
    return weights, curvature + hessian


def _compute_gradient_and_hessian(
    examples: DataFrame, weights: np.ndarray, logistic: bool
) -> tuple[np.ndarray, np.ndarray]:
    def compute_batch_derivatives(
        features: np.ndarray, actual: np.ndarray
    ) -> np.ndarray:
        design_matrix = with_intercept(features)
        predicted = (
            sigmoid(design_matrix @ weights) if logistic else design_matrix @ weights
        )
        hessian_weights = predicted * (1 - predicted) if logistic else 1.0
        return np.vstack(
            [
                (predicted - actual) @ design_matrix,
                (design_matrix.T * hessian_weights) @ design_matrix,
            ]
        )

    derivatives = sum_batches(
        examples, compute_batch_derivatives, (len(weights) + 1, len(weights))
    )
    return derivatives[0], derivatives[1:]
