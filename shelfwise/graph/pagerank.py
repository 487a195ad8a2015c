"""PageRank, run for a fixed number of iterations or until convergence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    inline,
    lit,
    struct,
    zeroifnull,
)

from shelfwise.graph.edges import vertices as vertices_of
from shelfwise.graph.messages import CHECKPOINT_INTERVAL, adjacency, run_iterations
from shelfwise.operators.skew import HotKeys
from shelfwise.workspace import LoopState, materialize

DAMPING = 0.85


def _transition_probabilities(links: DataFrame, hubs: HotKeys) -> DataFrame:
    """Convert (src, dst, copies) links to (src, dst, share), where `share` is the transition probability."""
    out_degrees = links.groupBy("src").agg(F.sum("copies").alias("total"))
    return hubs.join(links, out_degrees, ["src"]).select(
        "src", "dst", (col("copies") / col("total")).alias("share")
    )


def _distinct_links(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst", lit(1).alias("copies")).distinct()


def compute_pagerank(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Return (vertex, rank) after a fixed number of iterations over deduplicated edges, starting from rank 1.

    Vertices that receive no messages in an iteration are dropped, and ranks are not normalised.
    """
    rank_expr = 1 - DAMPING + DAMPING * F.sum(col("rank") * col("share"))
    with adjacency(_distinct_links(edges), weigh=_transition_probabilities) as graph:
        initial_ranks = graph.edges.select(
            col("src").alias("vertex"), lit(1.0).alias("rank")
        ).distinct()
        return run_iterations(
            lambda ranks: graph.send(ranks)
            .groupBy("vertex")
            .agg(rank_expr.alias("rank")),
            initial_ranks,
            iterations,
        )


def compute_personalized_pagerank(
    edges: DataFrame, sources: Sequence[int], iterations: int = 10
) -> DataFrame:
    """Return (source, vertex, rank) for every vertex and each source in the graph. Ranks sum to 1 per source.

    All sources iterate together over the same cached edges, tracking only the vertices each source has reached.
    """
    vertex = col("vertex")
    with adjacency(_distinct_links(edges), weigh=_transition_probabilities) as graph:
        all_vertices = materialize(vertices_of(graph.edges), "vertices")
        seeds = all_vertices.select(
            vertex.alias("source"), "vertex", lit(1.0).alias("value")
        )
        seeds = materialize(seeds.filter(vertex.isin(*sources)), "sources")

        def update_ranks(values: DataFrame) -> DataFrame:
            contributions = graph.send(values).select(
                "source", "vertex", DAMPING * col("value") * col("share")
            )
            restarts = seeds.withColumn("value", lit(1 - DAMPING))
            return (
                restarts.union(contributions)
                .groupBy("source", "vertex")
                .agg(F.sum("value").alias("value"))
            )

        values = run_iterations(update_ranks, seeds, iterations)
    totals = (
        values.groupBy("source")
        .agg(F.sum("value").alias("total"))
        .agg(collect_list(struct("*")))
        .scalar()
    )
    pairs = all_vertices.withColumn("totals", totals).select("vertex", inline("totals"))
    raw_ranks = pairs.join(values, ["source", "vertex"], "left")
    return raw_ranks.select(
        "source", "vertex", (zeroifnull("value") / col("total")).alias("rank")
    )


def compute_converged_pagerank(
    vertices: DataFrame, links: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return (vertex, rank) for all `vertices`, within a relative `tolerance` and scaled to a mean rank of 1.

    `links` is (src, dst, copies). Ranks increase monotonically from 0 toward the solution. Iteration stops when no
    rank grows between checkpoints by more than `tolerance` times its value at the first checkpoint, which bounds
    the relative error by `tolerance`.
    """
    zero_contributions = materialize(
        vertices.select("vertex", lit(0.0).alias("received")), "vertices"
    )
    state = LoopState(links.sparkSession, "ranks")
    with adjacency(links, weigh=_transition_probabilities) as graph:

        def update_ranks(ranks: DataFrame, iterations: int) -> DataFrame:
            for _ in range(iterations):
                contributions = graph.send(ranks).select(
                    "vertex", (col("rank") * col("share")).alias("received")
                )
                by_vertex = contributions.union(zero_contributions).groupBy("vertex")
                ranks = by_vertex.agg(
                    (1 - DAMPING + DAMPING * F.sum("received")).alias("rank")
                )
            return ranks

        initial_ranks = update_ranks(
            zero_contributions.select("vertex", lit(1 - DAMPING).alias("rank")),
            CHECKPOINT_INTERVAL - 1,
        )
        ranks, n_unconverged = (
            state.save(initial_ranks.withColumn("allowance", tolerance * col("rank"))),
            None,
        )
        while n_unconverged != 0:
            previous_ranks = ranks.select(
                "vertex", "allowance", col("rank").alias("before")
            )
            updated_ranks = update_ranks(
                ranks.select("vertex", "rank"), CHECKPOINT_INTERVAL
            ).join(previous_ranks, "vertex")
            ranks, n_unconverged = state.save_counting(
                updated_ranks, col("rank") - col("before") > col("allowance")
            )
    return ranks.select(
        "vertex", (col("rank") / ranks.agg(avg("rank")).scalar()).alias("rank")
    )
