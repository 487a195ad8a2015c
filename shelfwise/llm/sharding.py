"""Assign documents to shards that are balanced by bytes, tokens and rows simultaneously.

Identical texts form a group, represented as a vector of those three loads. Each group, largest first, is assigned to
the shard whose remaining capacity has the highest dot product with it (Panigrahy et al., 2011, "Heuristics for vector
bin packing").

This heuristic is sequential, so the few heavy groups are packed first, in one task. The rest are hash-partitioned into
*lanes*, and each lane independently packs its groups into its share of the remaining capacity.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from shelfwise.llm.rows import (
    number_rows,
    restore_columns,
    stash_columns,
    unique_column_name,
    text_or_empty,
    word_count,
)
from shelfwise.operators.ordered import row_number, scan
from shelfwise.operators.skew import salted_join
from shelfwise.workspace import Scratch

# Storage overhead per row in bytes, in addition to its text.
ROW_OVERHEAD = 8
_LOAD_COLUMNS = ("bytes", "tokens", "rows")
_GROUP = ["text_hash", "part"]
_CHUNK = ["text_hash", "chunk"]
# A group is heavy if it fills at least this fraction of a shard, giving at most 3 * 256 heavy groups per shard.
_HEAVY_SHARE = 1 / 256
_HEAVY_LANE = -1


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    load_weights: Sequence[float] = (500, 1, 1),
    chunk_rows: int = 100_000,
    lane_groups: int = 50_000,
) -> DataFrame:
    """Add each row's `size` in bytes, its `shard`, and its `slot`, a contiguous zero-based index within the shard.

    `load_weights` weights bytes, tokens (words) and rows in the dot product; by default bytes take priority when not
    all three can be balanced. Identical texts share a shard regardless of count, unless their bytes alone exceed its
    capacity, in which case they are split evenly across as few shards as possible. Slots are ordered by a hash of the
    text and copy index, so duplicates are not read consecutively. Null texts are treated as empty, and each duplicate
    row gets its own slot.

    The result is deterministic regardless of how `docs` is partitioned. `chunk_rows` limits the copies of a text
    handled by one task and does not affect the result.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    size = (octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD).alias("size")
    text_hash = xxhash64(text_or_empty()).alias("text_hash")
    load_aggs = [
        F.sum("size").alias("bytes"),
        F.sum("words").alias("tokens"),
        count("*").alias("rows"),
    ]

    with Scratch(docs.sparkSession, "shards") as scratch:
        doc_sizes = docs.select(text_hash, size, word_count().alias("words"))
        text_loads = scratch.store(doc_sizes.groupBy("text_hash").agg(*load_aggs))
        capacity = np.array(
            [
                max(total or 0, 1) / n_shards
                for total in text_loads.groupBy().sum(*_LOAD_COLUMNS).first()
            ]
        )
        share = greatest(
            *(col(name) / float(limit) for name, limit in zip(_LOAD_COLUMNS, capacity))
        )

        groups = _split_text_loads(text_loads, float(capacity[0]))
        scale = np.sqrt(load_weights) / capacity
        heavy_groups = groups.filter(share >= _HEAVY_SHARE).withColumn(
            "lane", lit(_HEAVY_LANE)
        )
        heavy_groups = scratch.store(
            _pack_lanes(heavy_groups, np.tile(capacity, (n_shards, 1)), scale)
        )
        free_capacity = np.tile(capacity, (n_shards, 1))
        for shard, *used in heavy_groups.groupBy("shard").sum(*_LOAD_COLUMNS).collect():
            free_capacity[shard] -= used
        lane = pmod(xxhash64(*_GROUP), lit(text_loads.count() // lane_groups + 1)).cast(
            "int"
        )
        light_groups = scratch.store(
            _pack_lanes(
                groups.filter(share < _HEAVY_SHARE).withColumn("lane", lane),
                free_capacity,
                scale,
            )
        )
        assignments = scratch.keep(
            _assign_slots(heavy_groups.unionByName(light_groups), chunk_rows, scratch)
        )
        hot_keys = scratch.keep(
            text_loads.filter(col("rows") > chunk_rows).select("text_hash")
        )

    chunked = _with_chunk(
        stash_columns(docs, "doc_id", text_hash, size), hot_keys, chunk_rows
    )
    index_in_chunk = (
        F.row_number().over(Window.partitionBy(*_CHUNK).orderBy("doc_id")) - 1
    )
    assignment = col("seats")[col("turn")]
    joined = chunked.withColumn("turn", index_in_chunk).join(assignments, _CHUNK)
    return restore_columns(
        docs,
        joined.withColumns({"shard": assignment["shard"], "slot": assignment["slot"]}),
        "size",
        "shard",
        "slot",
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 250_000) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned as shard=S/file=F and sorted by slot.

    If the input already has a `file` column, it is preserved and the partition directories are named file_=F.
    """
    file_col = unique_column_name(sharded, "file")
    partitioned = sharded.withColumn(
        file_col, floor(col("slot") / rows_per_file)
    ).repartition("shard", file_col)
    partitioned.sortWithinPartitions("shard", file_col, "slot").write.partitionBy(
        "shard", file_col
    ).parquet(path)


def pack_vectors(vectors: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Return each vector's bin, packing by decreasing norm. Ties go to the earlier vector and the lower bin index."""
    residual = capacity.astype(float)
    bins = np.empty(len(vectors), np.int32)
    # Clamp the residual so that a bin far over capacity in one dimension can still be filled in the others.
    min_residual = -capacity.mean(axis=0) / 4
    for i in np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable"):
        bins[i] = best_bin = (residual @ vectors[i]).argmax()
        residual[best_bin] = np.maximum(residual[best_bin] - vectors[i], min_residual)
    return bins


def _split_text_loads(text_loads: DataFrame, shard_bytes: float) -> DataFrame:
    """Split each text's copies round-robin into the fewest parts that fit a shard, and return the loads per `part`."""
    copies_per_shard = greatest(floor(shard_bytes / expr("bytes DIV rows")), lit(1))
    parts = text_loads.withColumn("n_parts", ceil(col("rows") / copies_per_shard))
    parts = parts.withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
    parts = parts.withColumn("dealt", expr("(rows - part - 1) DIV n_parts + 1"))
    return parts.select(
        *_GROUP,
        *(expr(f"({name} DIV rows) * dealt").alias(name) for name in _LOAD_COLUMNS),
    )


def _with_chunk(df: DataFrame, hot_keys: DataFrame, chunk_rows: int) -> DataFrame:
    """Add `chunk`, splitting the copies of texts in `hot_keys` in `doc_id` order. All other rows get chunk 0."""
    with_default_chunk = df.withColumn("chunk", lit(0).cast("bigint"))
    if hot_keys.isEmpty():
        return with_default_chunk
    regular = salted_join(
        with_default_chunk, hot_keys, ["text_hash"], "left_anti", spread_by=["doc_id"]
    )
    skewed = salted_join(
        with_default_chunk, hot_keys, ["text_hash"], "left_semi", spread_by=["doc_id"]
    )
    chunked = number_rows(skewed, ["text_hash"], ["doc_id"]).withColumn(
        "chunk", expr(f"number DIV {chunk_rows}")
    )
    return regular.unionByName(chunked.drop("number"))


def _pack_lanes(
    groups: DataFrame, free_capacity: np.ndarray, scale: np.ndarray
) -> DataFrame:
    """Assign each group a `shard`. Each lane fills the shards in proportion to their `free_capacity`."""
    free_capacity = np.maximum(free_capacity, 1e-9)
    proportions = free_capacity / free_capacity.sum(axis=0)

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by([(name, "ascending") for name in _GROUP])
        vectors = (
            np.column_stack([lane[name].to_numpy() for name in _LOAD_COLUMNS]) * scale
        )
        # Rotate the shard order per lane; otherwise every lane would put its largest group in the same shard.
        shard_order = np.roll(
            np.arange(len(free_capacity), dtype=np.int32),
            -max(lane["lane"][0].as_py(), 0),
        )
        return lane.append_column(
            "shard",
            [
                shard_order[
                    pack_vectors(
                        vectors, proportions[shard_order] * vectors.sum(axis=0)
                    )
                ]
            ],
        )

    input_ddl = ", ".join(f"{name} {dtype}" for name, dtype in groups.dtypes)
    return groups.groupBy("lane").applyInArrow(pack_lane, f"{input_ddl}, shard int")


def _assign_slots(
    packed_groups: DataFrame, chunk_rows: int, scratch: Scratch
) -> DataFrame:
    """Return (text_hash, chunk, seats), where `seats` lists the shard and slot assigned to each copy in the chunk."""
    shards = sort_array(collect_list(struct("part", "shard")))["shard"].alias("shards")
    text_shards = packed_groups.groupBy("text_hash").agg(
        shards, F.sum("rows").alias("rows")
    )
    chunks = text_shards.selectExpr(
        "*", f"posexplode(sequence(0L, rows - 1, {chunk_rows}L)) AS (chunk, first)"
    )
    copy_index = expr(
        f"explode(sequence(first, least(first + {chunk_rows}, rows) - 1))"
    )
    copies = chunks.repartition(*_CHUNK).withColumn("copy", copy_index)
    shard_and_sort_key = [
        "shards[int(copy % size(shards))] AS shard",
        "xxhash64(text_hash, copy) AS draw",
    ]
    copies = scratch.store(copies.selectExpr(*_CHUNK, "copy", *shard_and_sort_key))
    ranked = scan(copies, ["shard"], ["draw", "text_hash", "copy"], rank=row_number())
    assignment = struct("copy", "shard", (col("rank") - 1).cast("bigint").alias("slot"))
    return ranked.groupBy(*_CHUNK).agg(
        sort_array(collect_list(assignment)).alias("seats")
    )
