"""Approximate nearest neighbours with a forest of random projection trees (Dasgupta and Freund, 2008).

Each tree recursively splits the points at the median of a random projection, and only points in the same
leaf are compared. Unlike fixed-width hash buckets, leaves stay the same size regardless of data density.
The top levels of each tree are built from a sample and partition the points into cells, whose subtrees are
built within tasks. Cells that would be too large for one task are first bisected further in Spark.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
)

from shelfwise.ml.linalg import to_list_array, to_numpy
from shelfwise.operators.skew import salted_join
from shelfwise.operators.topk import top_per_group
from shelfwise.workspace import LoopState, materialize

LEAF_SIZE = 512
POINTS_PER_CELL = 100_000
# Caps the size of the sample and of the trees built on the driver, regardless of table size.
SAMPLED_DEPTH = 15
_SAMPLES_PER_CELL = 32


def nearest_neighbours(
    points: DataFrame, k: int, radius: float, n_trees: int = 12, seed: int = 1
) -> DataFrame:
    """Find up to `k` neighbours closer than `radius` for each (id, features) row, excluding the row itself.

    Returns (id, neighbour_id, distance, rank). Distances are exact and Euclidean; more trees improve recall.
    Identical vectors are deduplicated before the search into one location that retains their lowest ids.
    """
    lowest_ids = top_per_group(points, ["features"], ["id"], k + 1).groupBy("features")
    locations = materialize(
        lowest_ids.agg(
            F.min("id").alias("location"), collect_list("id").alias("residents")
        ),
        "locations",
    )
    nearest = top_per_group(
        _search_forest(locations, k, radius, n_trees, seed),
        ["location"],
        ["distance", "other"],
        k,
    )
    self_pairs = locations.select(
        "location", col("location").alias("other"), lit(0.0).alias("distance")
    )
    candidates = (
        self_pairs.unionByName(nearest.drop("rank"))
        .join(locations.select(col("location").alias("other"), "residents"), "other")
        .select("location", "distance", explode("residents").alias("neighbour_id"))
        .groupBy("location")
        .agg(
            sort_array(collect_list(struct("distance", "neighbour_id"))).alias("offers")
        )
    )
    neighbours = F.slice(
        F.filter("offers", lambda candidate: candidate["neighbour_id"] != col("id")),
        1,
        k,
    )
    return (
        salted_join(points, locations.join(candidates, "location"), ["features"])
        .select("id", posexplode(neighbours))
        .select(
            "id", "col.neighbour_id", "col.distance", (col("pos") + 1).alias("rank")
        )
    )


def _search_forest(
    locations: DataFrame, k: int, radius: float, n_trees: int, seed: int
) -> DataFrame:
    """Return deduplicated (location, other, distance) rows for each location's `k` nearest neighbours per leaf."""
    n = locations.count()
    required_depth = max(1, math.ceil(math.log2(max(n, 1) / POINTS_PER_CELL)))
    depth = min(SAMPLED_DEPTH, required_depth)
    fraction = min(1.0, 2**depth * _SAMPLES_PER_CELL / max(n, 1))
    sample = to_numpy(
        locations.select("features").sample(fraction, seed).toArrow()["features"]
    )
    rng = np.random.default_rng(seed)
    trees = [_ProjectionTree.grow(sample, depth, rng)[0] for _ in range(n_trees)]

    def assign_cells(features: pa.Array) -> pa.Array:
        vectors = to_numpy(features)
        return to_list_array(
            np.column_stack(
                [tree.leaves(vectors) + i * 2**depth for i, tree in enumerate(trees)]
            )
        )

    def search_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("location")
        ids = to_numpy(cell["location"])
        vectors = to_numpy(cell["features"])
        cell_rng = np.random.default_rng([seed, cell["cell"][0].as_py()])
        _, leaves = _ProjectionTree.grow(
            vectors, max(0, math.ceil(math.log2(len(ids) / LEAF_SIZE))), cell_rng
        )
        leaf_results = [
            _search_leaf(ids[leaf], vectors[leaf], k, radius)
            for leaf in map(np.sort, leaves)
        ]
        columns = [np.concatenate(chunks) for chunks in zip(*leaf_results, strict=True)]
        return pa.table(columns, ["location", "other", "distance"])

    state = LoopState(locations.sparkSession, "cells")
    cell_per_tree = arrow_udf(assign_cells, "array<bigint>")("features")
    assignments = locations.select(
        "location", "features", explode(cell_per_tree).alias("cell")
    )
    for _ in range(required_depth - depth):
        assignments = _bisect_cells(state.save(assignments), sample.shape[1])
    pairs = assignments.groupBy("cell").applyInArrow(
        search_cell, "location bigint, other bigint, distance double"
    )
    return pairs.groupBy("location", "other").agg(F.min("distance").alias("distance"))


def _bisect_cells(df: DataFrame, size: int) -> DataFrame:
    """Split each cell at the median of a pseudorandom projection derived by hashing the cell id."""
    projection = sum(col("features")[i] * F.hash("cell", lit(i)) for i in range(size))
    medians = materialize(
        df.groupBy("cell").agg(percentile_approx(projection, 0.5).alias("median")),
        "medians",
    )
    child_cell = 2 * col("cell") + (projection > col("median")).cast("int")
    return (
        salted_join(df, medians, ["cell"]).withColumn("cell", child_cell).drop("median")
    )


@dataclass(frozen=True)
class _ProjectionTree:
    """A complete binary tree of hyperplane splits, stored in heap order."""

    directions: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def grow(
        cls, vectors: np.ndarray, depth: int, rng: np.random.Generator
    ) -> tuple[_ProjectionTree, list[np.ndarray]]:
        """Build a tree and return it with the indices of the vectors in each leaf."""
        n_splits = 2**depth - 1
        directions = np.zeros((n_splits, vectors.shape[1]))
        thresholds = np.zeros(n_splits)
        nodes = [np.arange(len(vectors))]
        for node in range(n_splits):
            indices = nodes[node]
            if len(indices) > 1:
                # The line through two random points tends to align with the longer axes of their cell.
                point_a, point_b = vectors[rng.choice(indices, 2, replace=False)]
                directions[node] = point_a - point_b
                projections = vectors[indices] @ directions[node]
                indices, thresholds[node] = indices[np.argsort(projections)], np.median(
                    projections
                )
            nodes += np.array_split(indices, 2)
        return cls(directions, thresholds), nodes[n_splits:]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 0-based leaf index for each vector."""
        node = np.zeros(len(vectors), dtype=np.int64)
        for _ in range(len(self.thresholds).bit_length()):
            node = (
                2 * node
                + 1
                + (
                    np.einsum("ij,ij->i", vectors, self.directions[node])
                    > self.thresholds[node]
                )
            )
        return node - len(self.thresholds)


def _search_leaf(
    ids: np.ndarray, vectors: np.ndarray, k: int, radius: float
) -> tuple[np.ndarray, ...]:
    centred = vectors - vectors.mean(axis=0)
    # Omit the query vector's squared norm: it is constant across candidates, so it doesn't affect their ranking.
    scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
    rows = np.arange(len(ids))
    scores[rows, rows] = np.inf
    top_k = np.empty((min(k, len(ids) - 1), len(ids)), dtype=np.int64)
    for nearest_idx in top_k:
        nearest_idx[:] = scores.argmin(axis=1)
        scores[rows, nearest_idx] = np.inf
    query_idx = np.tile(rows, len(top_k))
    neighbour_idx = top_k.ravel()
    distances = np.linalg.norm(vectors[query_idx] - vectors[neighbour_idx], axis=1)
    within_radius = distances < radius
    return (
        ids[query_idx[within_radius]],
        ids[neighbour_idx[within_radius]],
        distances[within_radius],
    )
