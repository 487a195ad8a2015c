"""Iterative edge relaxation, used to compute shortest paths and reachability."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit

from shelfwise.graph.edges import add_reverse_edges, priority
from shelfwise.graph.messages import adjacency
from shelfwise.operators.skew import salted_join
from shelfwise.workspace import LoopState, materialize

# Values propagate one hop per iteration. If they have not converged after this many, assume a long chain.
ITERATIONS_BEFORE_SHORTCUTS = 25
# Each level shortens a chain by a third, so this many levels reduce its length by a factor of ten million.
_MAX_SHORTCUT_LEVELS = 40


def propagate_minimum(
    edges: DataFrame,
    seeds: DataFrame,
    both_ways: bool = False,
    patience: int = ITERATIONS_BEFORE_SHORTCUTS,
) -> DataFrame:
    """Relax each vertex's `value` to the minimum `value` + `weight` over its incoming edges, until convergence.

    `edges` is (src, dst, weight). `seeds` has `vertex`, `value` and optional key columns that identify independent
    runs. With `both_ways`, the keys must include `forward`; where it is false, values follow reversed edges.
    """
    state = LoopState(seeds.sparkSession, "least-values")

    def relax(
        values: DataFrame, input_edges: DataFrame, iterations: Iterable[int]
    ) -> tuple[DataFrame, bool]:
        directed_edges, extra_keys = (
            (add_reverse_edges(input_edges), ["forward"])
            if both_ways
            else (input_edges, [])
        )
        with adjacency(directed_edges, extra_keys) as graph:
            for _ in iterations:
                messages = graph.send(values.filter("changed").drop("changed"))
                values, n_changed = state.save_counting(
                    _relax_values(values, messages), col("changed")
                )
                if not n_changed:
                    return values, True
        return values, False

    values, converged = relax(
        seeds.withColumn("changed", lit(True)), edges, range(patience)
    )
    if not converged:
        values, _ = relax(values, _with_shortcuts(edges), itertools.count())
    return values.drop("changed")


def _relax_values(values: DataFrame, messages: DataFrame) -> DataFrame:
    keys = [name for name in values.columns if name not in ("value", "changed")]
    messages = messages.select(*keys, (col("value") + col("weight")).alias("offer"))
    current = F.min("value")
    candidate = F.min("offer")
    return (
        values.unionByName(messages, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            least(current, candidate).alias("value"),
            coalesce(candidate < current, current.isNull()).alias("changed"),
        )
    )


def _with_shortcuts(edges: DataFrame) -> DataFrame:
    """Add shortcut edges so that a chain of n vertices can be traversed in about log(n) hops.

    As in contraction hierarchies (Geisberger et al., 2008), each level contracts an independent set of vertices.
    A vertex is contracted only if that adds no more edges than it removes. Each shortcut has the total weight
    of the path it replaces, so distances are preserved.
    """
    state = LoopState(edges.sparkSession, "unbridged-edges")
    remaining = state.save(edges.filter(col("src") != col("dst")))
    edges_by_level = [edges]
    out_degree = count_if("forward")
    in_degree = count_if(~col("forward"))
    for level in range(_MAX_SHORTCUT_LEVELS):
        is_local_minimum = priority("src", level) < F.min(priority("dst", level))
        should_contract = (
            (in_degree * out_degree.cast("double") <= in_degree + out_degree)
            & is_local_minimum
        ).alias("chosen")
        contracted = (
            add_reverse_edges(remaining)
            .groupBy("src")
            .agg(should_contract)
            .filter("chosen")
            .select("src")
        )
        contracted = materialize(contracted, "bridged-vertices")
        if contracted.isEmpty():
            break
        in_edges = remaining.toDF("origin", "src", "first_weight").join(
            contracted, "src"
        )
        shortcuts = in_edges.join(remaining, "src").select(
            "origin", "dst", col("first_weight") + col("weight")
        )
        edges_by_level.append(
            materialize(
                shortcuts.filter(col("origin") != col("dst")).toDF(*edges.columns),
                "shortcuts",
            )
        )
        for endpoint in ("src", "dst"):
            remaining = salted_join(
                remaining, contracted.toDF(endpoint), [endpoint], "left_anti"
            )
        min_weight_edges = (
            remaining.unionByName(edges_by_level[-1])
            .groupBy("src", "dst")
            .agg(F.min("weight").alias("weight"))
        )
        remaining = state.save(min_weight_edges)
    return functools.reduce(DataFrame.union, edges_by_level)
