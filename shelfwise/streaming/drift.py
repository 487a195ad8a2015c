"""Streaming k-means that tracks drift by exponentially decaying the weight of older batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from shelfwise.functions.arrays import is_finite_vector
from shelfwise.ml.clustering import nearest_center
from shelfwise.session import create_small_dataframe
from shelfwise.streaming.jobs import BatchLog, JobPaths, StreamJob

HISTORY_SCHEMA = (
    "batch int, cluster int, n_points bigint, weight double, center array<double>"
)
# The fraction of the largest weight below which a cluster is dying, and the offset applied to centers on a split.
DYING_SHARE, SPLIT_OFFSET = 1e-8, 0.001


@dataclass(frozen=True)
class HalfLife:
    """The number of batches or points after which the weight of earlier points halves. Infinity disables decay."""

    length: float = 1.0
    unit: str = "batches"

    def __post_init__(self):
        if not self.length > 0 or self.unit not in ("batches", "points"):
            raise ValueError(
                'a half-life is a positive number of "batches" or "points"'
            )

    def decay(self, n_points: int) -> float:
        """Return the decay factor that a batch of `n_points` applies to the existing weights."""
        return 0.5 ** ((n_points if self.unit == "points" else 1) / self.length)


@dataclass(frozen=True)
class ClusterState:
    """Cluster centers (one per matrix row) and their weights (decayed point counts)."""

    centers: np.ndarray
    weights: np.ndarray

    def after(
        self, counts: np.ndarray, sums: np.ndarray, half_life: HalfLife
    ) -> ClusterState:
        """Return the state updated with a batch's per-cluster point counts and vector sums.

        If the lowest-weight cluster is then dying, the highest-weight cluster is split and one half replaces it.
        """
        decayed_weights = self.weights * half_life.decay(counts.sum())
        centers = self.centers.copy()
        weights = decayed_weights + counts
        nonempty = counts > 0
        centers[nonempty] = (
            decayed_weights[nonempty, None] * centers[nonempty] + sums[nonempty]
        ) / weights[nonempty, None]
        largest = weights.argmax()
        smallest = weights.argmin()
        if weights[smallest] < DYING_SHARE * weights[largest]:
            weights[largest] = weights[smallest] = (
                weights[largest] + weights[smallest]
            ) / 2
            centers[largest], centers[smallest] = (
                centers[largest] + SPLIT_OFFSET,
                centers[largest] - SPLIT_OFFSET,
            )
        return ClusterState(centers, weights)


def track_drifting_clusters(
    points: DataFrame,
    initial_centers: Sequence[Sequence[float]],
    half_life: HalfLife,
    paths: JobPaths,
    batch_no: Column | None = None,
) -> StreamJob:
    """Assign each incoming `features` vector to its nearest center (the first on ties) and update the centers.

    Clusters start at `initial_centers` with zero weight. Non-finite vectors and vectors of the wrong length are
    skipped, as are batches with no valid vectors. Each batch runs one aggregation and collects at most one row per
    cluster to the driver. The results hold the clusters after every batch, labeled with the batch ID or, if
    `batch_no` is given, its minimum over the batch's rows.
    """
    spark = points.sparkSession
    initial_matrix = np.array(initial_centers, float)
    if (
        initial_matrix.ndim != 2
        or not initial_matrix.size
        or not np.isfinite(initial_matrix).all()
    ):
        raise ValueError("the starting centres must be finite vectors of one length")
    log, (k, n_features) = BatchLog(spark, paths.output), initial_matrix.shape

    def load_state() -> ClusterState:
        if not (rows := sorted(log.read_last(HISTORY_SCHEMA).collect())):
            return ClusterState(initial_matrix, np.zeros(k))
        return ClusterState(
            np.array([row.center for row in rows]),
            np.array([row.weight for row in rows]),
        )

    def update_clusters(batch: DataFrame, batch_id: int) -> None:
        if log.has(batch_id):
            return
        clusters = load_state()
        batch_label = lit(batch_id) if batch_no is None else batch_no
        feature_sums = array(*(F.sum(col("features")[i]) for i in range(n_features)))
        grouped = batch.groupBy(nearest_center("features", clusters.centers))
        if not (
            cluster_stats := grouped.agg(
                F.count("*"), feature_sums, F.min(batch_label)
            ).collect()
        ):
            return
        counts = np.zeros(k, np.int64)
        sums = np.zeros((k, n_features))
        for cluster, count, vector_sum, _ in cluster_stats:
            counts[cluster], sums[cluster] = count, vector_sum
        clusters = clusters.after(counts, sums, half_life)
        batch_labels = [min(row[-1] for row in cluster_stats)] * k
        rows = zip(
            batch_labels,
            range(k),
            counts.tolist(),
            clusters.weights.tolist(),
            clusters.centers.tolist(),
        )
        log.append(create_small_dataframe(spark, rows, HISTORY_SCHEMA), batch_id)

    valid_points = points.filter(is_finite_vector("features", n_features))
    return StreamJob(
        spark,
        paths,
        valid_points.writeStream.foreachBatch(update_clusters),
        lambda: log.read(HISTORY_SCHEMA),
    )
