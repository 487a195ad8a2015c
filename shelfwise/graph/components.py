"""Connected and strongly connected components. Both return (vertex, component, component_size)."""

from __future__ import annotations

import functools
import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    when,
)

from shelfwise.graph.edges import (
    add_reverse_edges,
    orient_by_id,
    priority,
    simple_undirected,
    triplets,
    vertices,
)
from shelfwise.graph.relaxation import propagate_minimum
from shelfwise.operators.skew import salted_join
from shelfwise.workspace import LoopState, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components, ignoring edge direction, and label each with its lowest vertex id.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each iteration groups vertices by the minimum random
    priority among themselves and their neighbours. The graph shrinks by a constant factor regardless of its diameter.
    """
    state = LoopState(edges.sparkSession, "contracted-edges")
    remaining_edges = state.save(orient_by_id(edges.select("src", "dst")).distinct())
    merges = []
    for iteration in itertools.count():
        src_priority = priority("src", iteration)
        dst_priority = priority("dst", iteration)
        # The minimum priority is unique, so it serves as the id of the contracted vertex.
        grouped = add_reverse_edges(remaining_edges).groupBy(col("src").alias("vertex"))
        merges.append(
            materialize(
                grouped.agg(F.min(least(src_priority, dst_priority)).alias("group")),
                "merged-vertices",
            )
        )
        contracted = (
            triplets(remaining_edges, merges[-1])
            .select("src_group", "dst_group")
            .toDF("src", "dst")
        )
        remaining_edges, n_edges = state.save_counting(
            simple_undirected(contracted), lit(True)
        )
        if not n_edges:
            break
    return _label_components(functools.reduce(_compose_merges, reversed(merges)))


def _compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Remap one iteration's group ids to the final ids assigned by later iterations."""
    joined = salted_join(earlier, later.toDF("group", "final"), ["group"], "left")
    return joined.select("vertex", coalesce("final", "group").alias("group"))


def strong_components(edges: DataFrame) -> DataFrame:
    """Compute strongly connected components and label each with its lowest vertex id.

    Using random priorities, find each vertex's minimum-priority ancestor and descendant. If they are the same
    vertex, it belongs to that vertex's component. An edge whose endpoints have different labels cannot be on a
    cycle and is removed. This repeats on the remaining graph for about log(vertices) iterations.
    """
    state = LoopState(edges.sparkSession, "undecided-edges")
    remaining_edges = state.save(
        edges.filter(col("src") != col("dst")).select("src", "dst").distinct()
    )
    assignments = []
    for iteration in itertools.count():
        remaining_edges, n_edges = state.save_counting(
            _trim_sources_and_sinks(remaining_edges), lit(True)
        )
        if assignments and not n_edges:
            break
        labels = _min_reachable_priorities(remaining_edges, iteration)
        is_assigned = col("upstream") == col("downstream")
        group = struct(
            lit(iteration).alias("iteration"), col("upstream").alias("first")
        )
        assignments.append(
            labels.filter(is_assigned).select("vertex", group.alias("group"))
        )
        unassigned = labels.filter(~is_assigned).select(
            "vertex", struct("upstream", "downstream").alias("labels")
        )
        same_label_edges = triplets(remaining_edges, unassigned).filter(
            col("src_labels") == col("dst_labels")
        )
        remaining_edges = state.save(same_label_edges.select("src", "dst"))
    components = _label_components(functools.reduce(DataFrame.union, assignments))
    singleton_defaults = {
        "component": coalesce("component", "vertex"),
        "component_size": coalesce("component_size", lit(1)),
    }
    return (
        vertices(edges)
        .join(components, "vertex", "left")
        .withColumns(singleton_defaults)
    )


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop the vertices that lack incoming or outgoing edges, since no cycle passes through them."""
    grouped = add_reverse_edges(edges).groupBy(col("src").alias("vertex"))
    internal_vertices = grouped.agg(
        (F.min("forward") != F.max("forward")).alias("passable")
    ).filter("passable")
    return triplets(edges, internal_vertices.select("vertex")).select("src", "dst")


def _min_reachable_priorities(edges: DataFrame, iteration: int) -> DataFrame:
    """Return the minimum priority `upstream` and `downstream` of each vertex, including its own."""
    seeds = vertices(edges).select(
        "vertex",
        explode(lit([True, False])).alias("forward"),
        priority("vertex", iteration).alias("value"),
    )
    min_priorities = propagate_minimum(
        edges.withColumn("weight", lit(0)), seeds, both_ways=True
    )
    return min_priorities.groupBy("vertex").agg(
        F.min(when(col("forward"), col("value"))).alias("upstream"),
        F.min(when(~col("forward"), col("value"))).alias("downstream"),
    )


def _label_components(groups: DataFrame) -> DataFrame:
    """Convert (vertex, group) to (vertex, component, component_size).

    The join is salted because the giant component is a hot key.
    """
    groups = materialize(groups, "groups")
    components = groups.groupBy("group").agg(
        F.min("vertex").alias("component"), count("*").alias("component_size")
    )
    return salted_join(groups, components, ["group"]).drop("group")
