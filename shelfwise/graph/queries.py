"""Graph jobs over the follower edges and the invitations between readers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_list, desc

from shelfwise.graph import communities, components, pagerank, paths
from shelfwise.graph.edges import (
    degrees,
    count_duplicate_edges,
    neighbour_counts,
    triplets,
    vertices,
)
from shelfwise.sources.tables import read_follows, read_table
from shelfwise.workspace import materialize, publishing, store


def publish_neighbours(edges: DataFrame, output: str | None = None) -> DataFrame:
    """Write one row per (vertex, neighbour), keeping high-degree vertices splittable, and return vertex degrees."""
    with publishing(edges.sparkSession, output, "neighbours") as output_dir:
        return degrees(store(neighbour_counts(edges), output_dir, "neighbours"))


def graph_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Run PageRank on the follower graph for a fixed number of iterations."""
    return pagerank.compute_pagerank(read_follows(spark, data_dir), iterations)


def graph_personalized_pagerank(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[int] = (1, 4, 42),
    iterations: int = 10,
) -> DataFrame:
    """Run personalized PageRank on the follower graph for each source vertex."""
    return pagerank.compute_personalized_pagerank(
        read_follows(spark, data_dir), sources, iterations
    )


def graph_top_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank to convergence on readers with a handle and a full name, and flag the top five."""
    follows = materialize(
        count_duplicate_edges(read_follows(spark, data_dir)), "follows"
    )
    readers = read_table(spark, data_dir, "readers").select(
        col("user_id").alias("vertex"), "handle", "full_name"
    )
    named_readers = materialize(
        readers.dropna().join(vertices(follows), "vertex"), "named-readers"
    )
    ranks = pagerank.compute_converged_pagerank(
        named_readers, triplets(follows, named_readers.select("vertex"))
    )
    ranked_readers = materialize(
        named_readers.join(ranks, "vertex").withColumnRenamed("vertex", "user_id"),
        "ranked-readers",
    )
    top_five_ids = (
        ranked_readers.orderBy(desc("rank"), "user_id")
        .limit(5)
        .agg(collect_list("user_id"))
        .scalar()
    )
    return ranked_readers.withColumn(
        "top_five", array_contains(top_five_ids, col("user_id"))
    )


def graph_older_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean age of older followers for each reader who has any."""
    readers = read_table(spark, data_dir, "readers").filter(col("age").between(0, 120))
    ages = readers.select(col("user_id").alias("vertex"), "age")
    mean_age = F.sum(col("src_age") * col("copies")) / F.sum("copies")
    return (
        triplets(count_duplicate_edges(read_follows(spark, data_dir)), ages)
        .filter(col("src_age") > col("dst_age"))
        .groupBy(col("dst").alias("user_id"), col("dst_age").alias("age"))
        .agg(
            F.sum("copies").alias("older_followers"),
            mean_age.alias("mean_follower_age"),
        )
    )


def graph_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the follower graph."""
    return components.connected_components(read_follows(spark, data_dir))


def graph_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the follower graph."""
    return components.strong_components(read_follows(spark, data_dir))


def graph_label_propagation(
    spark: SparkSession, data_dir: str, iterations: int = 5
) -> DataFrame:
    """Detect communities in the follower graph using label propagation."""
    return communities.propagate_labels(read_follows(spark, data_dir), iterations)


def graph_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles containing each vertex of the follower graph."""
    return communities.count_triangles(read_follows(spark, data_dir))


def graph_power_iteration_clusters(
    spark: SparkSession, data_dir: str, k: int = 2
) -> DataFrame:
    """Split the follower graph into `k` clusters by power iteration, using edge weights as affinities."""
    return communities.power_iteration_clusters(read_follows(spark, data_dir), k)


def graph_landmark_hops(
    spark: SparkSession, data_dir: str, landmarks: Sequence[int] = (1, 4)
) -> DataFrame:
    """Compute the minimum hop count from each vertex of the follower graph to each reachable landmark."""
    return paths.hops_to_landmarks(read_follows(spark, data_dir), landmarks)


def graph_weighted_distances(
    spark: SparkSession, data_dir: str, source: int = 42
) -> DataFrame:
    """Compute the shortest weighted distance from the `source` reader to every vertex."""
    return paths.distances_from(read_follows(spark, data_dir), source)


def graph_transitive_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reader's direct and indirect invitees."""
    invitations = (
        read_table(spark, data_dir, "readers")
        .select("invited_by", "user_id")
        .dropna()
        .toDF("src", "dst")
    )
    return paths.transitive_closure(invitations).toDF("ancestor", "descendant", "hops")
