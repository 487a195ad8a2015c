"""Shortest paths and reachability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfwise.functions.numeric import is_measurement
from shelfwise.graph.edges import vertices
from shelfwise.graph.relaxation import propagate_minimum
from shelfwise.operators.skew import salted_join
from shelfwise.workspace import LoopState


def hops_to_landmarks(edges: DataFrame, landmarks: Sequence[int]) -> DataFrame:
    """Return (vertex, landmark, hops) with the minimum hop count from each vertex to each reachable landmark."""
    landmark_vertices = vertices(edges).filter(col("vertex").isin(*landmarks))
    seeds = landmark_vertices.withColumns({"landmark": col("vertex"), "value": lit(0)})
    reversed_edges = (
        edges.select("dst", "src", lit(1)).toDF("src", "dst", "weight").distinct()
    )
    return propagate_minimum(reversed_edges, seeds).withColumnRenamed("value", "hops")


def distances_from(edges: DataFrame, source: int) -> DataFrame:
    """Return (vertex, distance) with the shortest weighted distance from `source`, or null if unreachable.

    Edges with a negative or non-finite `weight` are not traversed.
    """
    all_vertices = vertices(edges)
    seeds = all_vertices.filter(col("vertex") == source).withColumn("value", lit(0.0))
    min_weight_edges = (
        edges.filter(is_measurement("weight"))
        .groupBy("src", "dst")
        .agg(F.min("weight").alias("weight"))
    )
    distances = propagate_minimum(min_weight_edges, seeds)
    return all_vertices.join(
        distances.withColumnRenamed("value", "distance"), "vertex", "left"
    )


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return (src, dst, hops) with the minimum hop count for each pair connected by a path of one or more edges.

    Uses path doubling: each iteration prepends the longest known shortest paths to all known paths,
    so a graph of depth d takes log2(d) iterations.
    """
    state = LoopState(edges.sparkSession, "closure")
    max_hops = 1
    direct_paths = edges.select("src", "dst", lit(1).alias("hops")).distinct()
    paths, frontier_size = state.save_counting(direct_paths, col("hops") == max_hops)
    while frontier_size:
        frontier = paths.filter(col("hops") == max_hops).select(
            col("src").alias("origin"), col("dst").alias("src")
        )
        extended_paths = salted_join(paths, frontier, ["src"]).select(
            "origin", "dst", col("hops") + max_hops
        )
        max_hops *= 2
        shortest_paths = (
            paths.union(extended_paths)
            .groupBy("src", "dst")
            .agg(F.min("hops").alias("hops"))
        )
        paths, frontier_size = state.save_counting(
            shortest_paths, col("hops") == max_hops
        )
    return paths
