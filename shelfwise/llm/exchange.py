"""Shuffle billions of small keys as packed arrays.

A corpus has about one shingle or n-gram per word, so one Spark row per key would be several times the corpus size.
Instead, each sender packs all its keys for a shard into one row, and Spark shuffles and groups those rows. With very
many shards each row would again hold only a key or two, so keys are then routed in hops, from coarse to fine shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.llm import ragged
from shelfwise.llm.rows import total_text_bytes
from shelfwise.workspace import Scratch

# A task holds one block of texts, or one shard of keys, at a time. These sizes bound its memory usage.
BLOCK_BYTES = 4 << 20
SHARD_KEYS = 1 << 20
# Bytes of text per core needed to justify the job overhead of an additional pass.
PASS_BYTES = 1 << 20
# Maximum number of shards that a sender writes to in one hop.
FAN_OUT = 2048
# Per-row overhead in a block, in addition to the row's text.
_KEY_BYTES = 16


def choose_num_partitions(spark: SparkSession, amount: float, per_part: int) -> int:
    """Return a partition count that splits `amount` into at most `per_part` each, with at least one per core."""
    return max(math.ceil(amount / per_part), spark.sparkContext.defaultParallelism)


def choose_num_passes(spark: SparkSession, n_bytes: int, wanted: int) -> int:
    """Return the `wanted` number of passes, or fewer if the input is too small to justify that many."""
    return min(
        wanted, n_bytes // (PASS_BYTES * spark.sparkContext.defaultParallelism) + 1
    )


@dataclass(frozen=True)
class Shards:
    """A range partitioning of 64-bit routing hashes (routes). `hops` holds the number of shards at each hop."""

    hops: tuple[int, ...]

    @classmethod
    def for_keys(cls, spark: SparkSession, n_keys: float) -> Shards:
        """Create enough shards for `n_keys` keys, using as few hops as `FAN_OUT` allows."""
        n_shards = choose_num_partitions(spark, n_keys, SHARD_KEYS)
        n_hops = max(math.ceil(math.log(n_shards, FAN_OUT)), 1)
        return cls(
            tuple(
                math.ceil(n_shards ** (1 / n_hops)) ** hop
                for hop in range(1, n_hops + 1)
            )
        )

    @property
    def finer(self) -> Shards | None:
        """The partitioning for the remaining hops, or None if this is the last hop."""
        return Shards(self.hops[1:]) if self.hops[1:] else None

    def schema(self, *columns: str) -> str:
        """Return the DDL schema of the rows that `deal` produces for these columns."""
        return ", ".join(
            [
                "shard bigint",
                *(
                    f"{name} binary"
                    for name in columns + ("routes",) * bool(self.finer)
                ),
            ]
        )

    def of(self, routes: np.ndarray, hop: int = 0) -> np.ndarray:
        """Return the shard id of each routing hash at the given hop."""
        return ((routes >> 32) * np.uint64(self.hops[hop]) >> 32).astype(
            np.min_scalar_type(self.hops[hop])
        )

    def deal(self, routes: np.ndarray, **columns: np.ndarray) -> pa.Table:
        """Partition the columns into one packed row per first-hop shard, preserving input order within each shard."""
        shard_ids = self.of(routes)
        order = np.argsort(shard_ids, kind="stable")
        offsets = ragged.run_offsets(shard_ids[order])
        payload = columns | {"routes": routes} if self.finer else columns
        packed = {
            name: ragged.to_binary_array(values[order], offsets)
            for name, values in payload.items()
        }
        return pa.table(
            {"shard": shard_ids[order[offsets[:-1]]].astype(np.int64), **packed}
        )

    def receivers(self, partitioned_df: DataFrame, sender: Column) -> GroupedData:
        """Group packed rows by receiving `node`. Each coarse shard is salted by sender across several nodes."""
        n_salts = self.hops[-1] // self.hops[0]
        salt = pmod(xxhash64(sender), lit(n_salts)) if self.finer else 0
        return partitioned_df.withColumn("node", col("shard") * n_salts + salt).groupBy(
            "node"
        )

    def gather(self, partitioned_df: DataFrame) -> GroupedData:
        """Shuffle the rows produced by `deal` through all remaining hops and group them by final shard."""
        by_node = self.receivers(partitioned_df, spark_partition_id())
        next_hops = self.finer
        if not next_hops:
            return by_node
        payload_columns = partitioned_df.drop("shard", "routes").columns

        def forward_rows(rows: pa.Table) -> pa.Table:
            routes = ragged.unpack(rows["routes"], np.uint64)[0]
            return next_hops.deal(
                routes,
                **{
                    name: ragged.unpack(rows[name])[0].reshape(len(routes), -1)
                    for name in payload_columns
                },
            )

        return next_hops.gather(
            by_node.applyInArrow(forward_rows, next_hops.schema(*payload_columns))
        )


class Keys(NamedTuple):
    """Keys to count. `routes` determine the shard, and `tags` identify keys within a shard."""

    routes: np.ndarray
    tags: np.ndarray
    weights: np.ndarray | None = None


class Counts(NamedTuple):
    """Each key's total weight in the corpus, and whether this occurrence is the key's single representative."""

    totals: np.ndarray
    chosen: np.ndarray


class Block(Protocol):
    """A batch of corpus rows, analysed up to the point where corpus-wide counts are needed."""

    keys: Keys

    def finish(self, counts: Counts) -> pa.Table:
        """Compute the result for these rows from the corpus-wide counts."""


def cap_duplicates(texts: DataFrame, copies: int = 1) -> DataFrame:
    """Return (row, text) with at most `copies` of each row, or `texts` unchanged if no row's duplicates exceed a block.

    Duplicate rows have the same hash, so no block size can spread them out. They are aggregated before the shuffle
    instead. Use this for operators whose decision is the same for `copies` or more occurrences of a row.
    """
    with Scratch(texts.sparkSession, "repeated-rows") as scratch:
        if not _duplicates_exceed_block(texts, scratch):
            return texts
        capped_texts = array_repeat("text", least("count", lit(copies)).cast("int"))
        return scratch.keep(
            texts.groupBy("row", "text")
            .count()
            .select("row", explode(capped_texts).alias("text"))
        )


def collapse_duplicates(texts: DataFrame) -> DataFrame:
    """Return (row, text, copies), where a row's `copies` values sum to its number of occurrences.

    This is the counterpart of `cap_duplicates` for operators that count every duplicate.
    """
    with Scratch(texts.sparkSession, "repeated-rows") as scratch:
        if not _duplicates_exceed_block(texts, scratch):
            return texts.withColumn("copies", lit(1).cast("bigint"))
        return scratch.keep(
            texts.groupBy("row", "text").agg(count("*").alias("copies"))
        )


def _duplicates_exceed_block(texts: DataFrame, scratch: Scratch) -> bool:
    row_bytes = octet_length("text") + _KEY_BYTES
    duplicate_sizes = texts.groupBy(xxhash64("row").alias("key")).agg(
        (F.sum(row_bytes) - F.max(row_bytes)).alias("bytes")
    )
    return not scratch.store(
        duplicate_sizes.where(col("bytes") > BLOCK_BYTES)
    ).isEmpty()


def with_corpus_counts(
    texts: DataFrame,
    analyse: Callable[[pa.Table], Block],
    schema: str,
    tag_type: type,
    bytes_per_key: float,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute corpus-wide key counts for each block of (row, text, ...) rows and return the blocks' results.

    Rows with the same `row` share a block; see `cap_duplicates`. Each block pre-aggregates its keys, so even a key
    found in every document reaches its shard only once per sender. Responses omit keys whose total is one, and totals
    saturate at 2^32 - 1. `analyse` runs twice on each block, which is cheaper than materializing its keys.
    """
    spark = texts.sparkSession
    total_bytes = total_text_bytes(texts)
    block_id = pmod(
        xxhash64("row"), lit(choose_num_partitions(spark, total_bytes, block_bytes))
    )
    result_schema = to_arrow_schema(StructType.fromDDL(schema))

    def group_by_block() -> GroupedData:
        return texts.withColumn("node", block_id).groupBy("node")

    def finish_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = analyse(rows)
        return block.finish(_decode_responses(block.keys, responses)).cast(
            result_schema
        )

    responses = _request_counts(
        group_by_block,
        lambda rows: analyse(rows).keys,
        Shards.for_keys(spark, total_bytes / bytes_per_key),
        tag_type,
    )
    return group_by_block().cogroup(responses).applyInArrow(finish_block, schema)


def _request_counts(
    get_requesters: Callable[[], GroupedData],
    extract_keys: Callable[[pa.Table], Keys],
    shards: Shards,
    tag_type: type,
) -> GroupedData:
    """Request key counts from the shards and return the responses grouped by requesting node.

    Coarse-shard nodes forward requests to finer shards and relay the responses.
    """

    def build_requests(rows: pa.Table) -> pa.Table:
        keys = extract_keys(rows)
        order, offsets = _group_equal(keys.routes)
        unique_indices = order[offsets[:-1]]
        subtotals = _totals(keys, order, offsets)
        requests = shards.deal(
            keys.routes[unique_indices],
            tags=keys.tags[unique_indices].astype(tag_type),
            subtotals=subtotals,
        )
        starts = ragged.unpack(requests["tags"], tag_type)[1][:-1]
        return requests.append_column("first", [starts]).append_column(
            "asker", pa.repeat(rows["node"][0], len(requests))
        )

    def decode_requests(requests: pa.Table) -> Keys:
        requests = requests.sort_by("asker")
        tags = ragged.unpack(requests["tags"], tag_type)[0]
        routes = (
            ragged.unpack(requests["routes"], np.uint64)[0] if shards.finer else tags
        )
        return Keys(routes, tags, ragged.unpack(requests["subtotals"], np.uint32)[0])

    def handle_requests(requests: pa.Table) -> pa.Table:
        keys = decode_requests(requests)
        order, offsets = _group_equal(keys.tags)
        totals = _totals(keys, order, offsets)
        return _encode_responses(
            requests,
            _expand_group_counts(
                Counts(totals, np.ones(len(totals), bool)), order, offsets
            ),
        )

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _encode_responses(
            requests, _decode_responses(decode_requests(requests), responses)
        )

    def group_requests() -> GroupedData:
        return shards.receivers(requests_df, col("asker"))

    requests_df = get_requesters().applyInArrow(
        build_requests,
        f"{shards.schema('tags', 'subtotals')}, first bigint, asker bigint",
    )
    schema = "node bigint, places binary, totals binary, chosen binary"
    if not shards.finer:
        return group_requests().applyInArrow(handle_requests, schema).groupBy("node")
    next_hop_responses = _request_counts(
        group_requests, decode_requests, shards.finer, tag_type
    )
    return (
        group_requests()
        .cogroup(next_hop_responses)
        .applyInArrow(relay_responses, schema)
        .groupBy("node")
    )


def _encode_responses(requests: pa.Table, counts: Counts) -> pa.Table:
    """Encode each request's counts other than one, indexed by position in the requester's sorted distinct keys."""
    requests = requests.select(["asker", "first", "subtotals"]).sort_by("asker")
    request_offsets = ragged.unpack(requests["subtotals"], np.uint32)[1]
    selected = np.flatnonzero(counts.totals != 1)
    response_offsets = np.searchsorted(selected, request_offsets)
    indices = selected + np.repeat(
        requests["first"].to_numpy() - request_offsets[:-1], np.diff(response_offsets)
    )
    columns = {
        "places": indices.astype(np.uint32),
        "totals": counts.totals[selected],
        "chosen": counts.chosen[selected],
    }
    return pa.table(
        {"node": requests["asker"]}
        | {
            name: ragged.to_binary_array(v, response_offsets)
            for name, v in columns.items()
        }
    )


def _decode_responses(keys: Keys, responses: pa.Table) -> Counts:
    """Decode the counts for a requester's keys. Keys omitted from the responses have a total of one."""
    order, offsets = _group_equal(keys.routes)
    counts = Counts(
        np.ones(len(offsets) - 1, np.uint32), np.ones(len(offsets) - 1, bool)
    )
    indices = ragged.unpack(responses["places"], np.uint32)[0]
    counts.totals[indices] = ragged.unpack(responses["totals"], np.uint32)[0]
    counts.chosen[indices] = ragged.unpack(responses["chosen"], bool)[0]
    return _expand_group_counts(counts, order, offsets)


def _group_equal(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `values` and the offsets of each run of equal values in sorted order."""
    order = np.argsort(values)
    return order, ragged.run_offsets(values[order])


def _totals(keys: Keys, order: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    totals = (
        np.diff(offsets)
        if keys.weights is None
        else ragged.segment_sums(keys.weights[order], offsets)
    )
    return np.minimum(totals, 2**32 - 1).astype(np.uint32)


def _expand_group_counts(
    group_counts: Counts, order: np.ndarray, offsets: np.ndarray
) -> Counts:
    """Copy each group's total to its members, and mark the first member of each `chosen` group as representative."""
    member_counts = Counts(np.empty(len(order), np.uint32), np.zeros(len(order), bool))
    member_counts.totals[order] = np.repeat(group_counts.totals, np.diff(offsets))
    member_counts.chosen[np.minimum.reduceat(order, offsets[:-1])] = group_counts.chosen
    return member_counts
