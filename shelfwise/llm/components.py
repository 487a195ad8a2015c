"""Connected components of a similarity graph whose edges form many small stars and a few very large ones."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from shelfwise.operators.skew import salted_join
from shelfwise.workspace import Scratch


def merge_connected_labels(
    labelled_df: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Rewrite the `label` of materialized rows so that each connected component of the (a, b) `edges` has one label.

    Each batch of edges is first contracted to stars centred on its lowest-ranked labels. Every label is then mapped
    to its lowest-ranked neighbour, which collapses a star of any size in one step. Edges that still connect different
    labels go to the next iteration. Ranks are rehashed on each iteration, so chains also shrink by a constant factor.
    """
    for iteration in itertools.count():
        ranked = edges.select(
            "a",
            "b",
            *(xxhash64(col, lit(iteration)).alias(f"{col}_rank") for col in "ab"),
        )
        stars = scratch.store(
            ranked.mapInArrow(_contract_to_stars, "a bigint, b bigint, b_rank bigint")
        )
        if stars.isEmpty():
            return labelled_df
        label_map = scratch.store(stars.groupBy("a").agg(min_by("b", "b_rank")))
        labelled_df = scratch.store(_remap_labels(labelled_df, "label", label_map))
        edges = _remap_labels(
            _remap_labels(stars, "b", label_map), "a", label_map, stars
        ).filter("a != b")


def _remap_labels(
    df: DataFrame, column: str, label_map: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    joined = salted_join(
        df, label_map.toDF(column, "target"), [column], "left", keys_from=keys_from
    )
    return joined.withColumn(column, coalesce("target", column)).drop("target")


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each label to the lowest-ranked label in its connected component within the batch."""
    for batch in batches:
        nodes, node_ranks = (
            np.concatenate([batch[f"{col}{suffix}"].to_numpy() for col in "ab"])
            for suffix in ("", "_rank")
        )
        ranks, first_indices, inverse = np.unique(
            node_ranks, return_index=True, return_inverse=True
        )
        labels = nodes[first_indices]
        roots = np.arange(len(ranks))
        left, right = inverse.reshape(2, -1)
        while (left != right).any():
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            left, right = roots[left], roots[right]
        leaves = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {
                "a": labels[leaves],
                "b": labels[roots[leaves]],
                "b_rank": ranks[roots[leaves]],
            }
        )
