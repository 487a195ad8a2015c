"""Community detection: triangle counting, label propagation and power iteration clustering."""

from __future__ import annotations

from pyspark.ml.clustering import PowerIterationClustering
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from shelfwise.functions.numeric import is_positive
from shelfwise.graph.edges import (
    add_reverse_edges,
    orient_by_id,
    simple_undirected,
    triplets,
    vertices,
)
from shelfwise.graph.messages import adjacency, run_iterations
from shelfwise.workspace import materialize


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return (vertex, triangles), ignoring edge direction, self-loops and duplicate edges.

    Each edge is oriented toward its higher-degree endpoint. No vertex then has more than sqrt(2 * edges)
    successors, hubs have very few, and every triangle is found once as a common successor of an edge's endpoints.
    """
    simple_edges = materialize(simple_undirected(edges), "simple-edges")
    degrees = (
        add_reverse_edges(simple_edges)
        .groupBy(col("src").alias("vertex"))
        .agg(count("*").alias("degree"))
    )
    keep_direction = col("src_degree") <= col("dst_degree")
    oriented_edges = triplets(simple_edges, degrees).select(
        when(keep_direction, col("src")).otherwise(col("dst")).alias("src"),
        when(keep_direction, col("dst")).otherwise(col("src")).alias("dst"),
    )
    oriented_edges = materialize(oriented_edges, "rising-edges")
    successors = oriented_edges.groupBy(col("src").alias("vertex")).agg(
        collect_list("dst").alias("successors")
    )
    third_vertex = explode(array_intersect("src_successors", "dst_successors")).alias(
        "third"
    )
    counts = (
        triplets(oriented_edges, successors)
        .select("src", "dst", third_vertex)
        .select(explode(array("src", "dst", "third")).alias("vertex"))
        .groupBy("vertex")
        .agg(count("*").alias("triangles"))
    )
    return vertices(edges).join(counts, "vertex", "left").fillna(0, ["triangles"])


def propagate_labels(edges: DataFrame, iterations: int = 5) -> DataFrame:
    """Return (vertex, community) by iteratively assigning each vertex its neighbours' most frequent label.

    Every edge, including duplicates, counts as one vote in each direction. Ties are broken by lowest label.
    """
    weighted_edges = (
        add_reverse_edges(edges).groupBy("src", "dst").agg(count("*").alias("votes"))
    )
    most_frequent_label = min_by("community", struct(-col("votes"), "community")).alias(
        "community"
    )
    with adjacency(weighted_edges) as graph:

        def update_labels(labels: DataFrame) -> DataFrame:
            label_counts = (
                graph.send(labels)
                .groupBy("vertex", "community")
                .agg(F.sum("votes").alias("votes"))
            )
            return label_counts.groupBy("vertex").agg(most_frequent_label)

        return run_iterations(
            update_labels,
            vertices(edges).withColumn("community", col("vertex")),
            iterations,
        )


def power_iteration_clusters(
    edges: DataFrame, k: int = 2, iterations: int = 20
) -> DataFrame:
    """Return (vertex, cluster) using power iteration clustering with degree initialization (Lin and Cohen, 2010).

    The affinity of two vertices is the sum of the positive `weight` values of the edges between them. Vertices
    with no such edges are excluded.
    """
    positive_edges = orient_by_id(
        edges.filter(is_positive("weight") & (col("src") != col("dst")))
    )
    affinities = materialize(
        positive_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")),
        "affinities",
    )
    if affinities.isEmpty():
        return vertices(affinities).withColumn("cluster", lit(0))
    clustering = PowerIterationClustering(
        k=k, maxIter=iterations, initMode="degree", weightCol="weight"
    )
    return materialize(
        clustering.assignClusters(affinities).withColumnRenamed("id", "vertex"),
        "clusters",
    )
