"""Iterative message passing along graph edges."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfwise.operators.skew import SALT, HotKeys
from shelfwise.session import estimate_num_partitions
from shelfwise.workspace import LoopState, materialize

# Iterations planned as one job between checkpoints: enough to amortise the write, few enough to recompute cheaply.
CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class Adjacency:
    """Edges partitioned by source, so that an iteration shuffles only vertex values and messages."""

    edges: DataFrame
    hubs: HotKeys

    def send(self, values: DataFrame) -> DataFrame:
        """Emit one message per outgoing edge of each `vertex` in `values`, with `vertex` set to the destination.

        Messages carry the columns of both tables. Any column present in both is also a join key.
        """
        senders = self.hubs.replicate(
            values.withColumnRenamed("vertex", "src"), ["src"]
        )
        join_keys = [name for name in self.edges.columns if name in senders.columns]
        return (
            self.edges.join(senders, join_keys)
            .drop("src", SALT)
            .withColumnRenamed("dst", "vertex")
        )


@contextmanager
def adjacency(
    edges: DataFrame,
    lanes: Sequence[str] = (),
    weigh: Callable[[DataFrame, HotKeys], DataFrame] | None = None,
) -> Iterator[Adjacency]:
    """Cache the edges within the context, partitioned by source and the `lanes` columns, with hot keys salted.

    The cache is built from a materialized table, so partitions lost with an executor are cheap to recompute.
    `weigh` optionally derives the edges to cache from the materialized edges and their hot keys.
    """
    stored_edges = materialize(edges, "edges")
    hot_keys = HotKeys.find(stored_edges, ["src"])
    partition_keys = ["src", *lanes, SALT]
    salted_edges = hot_keys.scatter(
        weigh(stored_edges, hot_keys) if weigh else stored_edges, ["src"]
    ).repartition(estimate_num_partitions(stored_edges), *partition_keys)
    cached_edges = salted_edges.sortWithinPartitions(*partition_keys).persist()
    try:
        yield Adjacency(cached_edges, hot_keys)
    finally:
        cached_edges.unpersist()


def run_iterations(
    step: Callable[[DataFrame], DataFrame], values: DataFrame, iterations: int
) -> DataFrame:
    """Apply `step` a fixed number of times, checkpointing periodically and after the last iteration."""
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    state = LoopState(values.sparkSession, "vertex-values")
    for iteration in range(1, iterations + 1):
        values = step(values)
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            values = state.save(values)
    return values
