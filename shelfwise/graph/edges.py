"""Edge table readers and single-hop graph operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    raise_error,
    regexp_replace,
    split,
    struct,
    xxhash64,
)

from shelfwise.operators.skew import HotKeys


def read_edge_list(
    spark: SparkSession, path: str, from_lower_id: bool = False
) -> DataFrame:
    """Read an edge list with two whitespace-separated ids per line, skipping blank lines and `#` comments.

    Malformed lines fail the job. With `from_lower_id`, each edge is oriented from its lower id to its higher id.
    """
    line = regexp_replace("value", r"^\s+", "")
    lines = spark.read.text(path).filter((line != "") & ~line.startswith("#"))
    parse_error = raise_error(concat(lit("an edge needs two ids: "), col("value")))
    endpoints = [
        coalesce(get(split(line, r"\s+"), index).try_cast("bigint"), parse_error)
        for index in (0, 1)
    ]
    edges = lines.select(*endpoints).toDF("src", "dst")
    return orient_by_id(edges) if from_lower_id else edges


def orient_by_id(edges: DataFrame) -> DataFrame:
    """Orient each edge from its lower vertex id to its higher vertex id."""
    return edges.withColumns(
        {"src": least("src", "dst"), "dst": greatest("src", "dst")}
    )


def simple_undirected(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges as (src, dst), lower id first, excluding self-loops."""
    return (
        orient_by_id(edges.select("src", "dst"))
        .filter(col("src") != col("dst"))
        .distinct()
    )


def count_duplicate_edges(edges: DataFrame) -> DataFrame:
    """Return one row per distinct (src, dst), with its occurrence count in `copies`."""
    return edges.groupBy("src", "dst").agg(count("*").alias("copies"))


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with `forward` flagging the original direction."""

    def make_edge_struct(src: str, dst: str) -> Column:
        return struct(
            col(src).alias("src"),
            col(dst).alias("dst"),
            lit(src == "src").alias("forward"),
        )

    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(
        inline(array(make_edge_struct("src", "dst"), make_edge_struct("dst", "src"))),
        *attribute_cols,
    )


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints in a `vertex` column."""
    return edges.select(explode(array("src", "dst")).alias("vertex")).distinct()


def priority(vertex_col: str, iteration: int) -> Column:
    """Return a pseudorandom vertex priority per iteration. Hashing one bigint is injective, so there are no ties."""
    return xxhash64(lit(iteration), col(vertex_col).cast("bigint"))


def neighbour_counts(edges: DataFrame) -> DataFrame:
    """Count outgoing (`leaving`) and incoming (`entering`) edges per (vertex, neighbour), including self-loops."""
    return (
        add_reverse_edges(edges)
        .groupBy(col("src").alias("vertex"), col("dst").alias("neighbour"))
        .agg(
            count_if("forward").alias("leaving"),
            count_if(~col("forward")).alias("entering"),
        )
    )


def degrees(neighbours: DataFrame) -> DataFrame:
    """Aggregate `neighbour_counts` into out-, in- and total degree and distinct neighbour count (excluding self)."""
    return neighbours.groupBy("vertex").agg(
        F.sum("leaving").alias("out_degree"),
        F.sum("entering").alias("in_degree"),
        F.sum(col("leaving") + col("entering")).alias("degree"),
        count_if(col("neighbour") != col("vertex")).alias("neighbours"),
    )


def triplets(edges: DataFrame, attributes: DataFrame) -> DataFrame:
    """Inner-join vertex `attributes` to both endpoints of each edge, as src_NAME and dst_NAME columns.

    `attributes` has one row per `vertex`. Hot keys are salted across tasks, provided their edge rows are distinct.
    """
    hot_keys = HotKeys.for_join(add_reverse_edges(edges), ["src"], attributes)
    for endpoint in ("src", "dst"):
        column_names = [
            endpoint if name == "vertex" else f"{endpoint}_{name}"
            for name in attributes.columns
        ]
        edges = hot_keys.join(edges, attributes.toDF(*column_names), [endpoint])
    return edges
