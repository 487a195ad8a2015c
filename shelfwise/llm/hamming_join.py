"""Hamming-distance similarity join using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

A signature is a vector of b-bit symbols, split into chunks. If two signatures differ in fewer than
`n_chunks * (errors + 1)` symbols, then by the pigeonhole principle some chunk differs in at most `errors` symbols.
Each chunk is therefore indexed once per combination of `errors` masked positions, which guarantees that any two
signatures within that radius share a key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelfwise.llm import ragged
from shelfwise.llm.exchange import (
    Counts,
    Keys,
    choose_num_partitions,
    with_corpus_counts,
)
from shelfwise.llm.hashing import GOLDEN_GAMMA, mix
from shelfwise.operators.skew import HotKeys, salted_join
from shelfwise.operators.topk import top_per_group
from shelfwise.workspace import Scratch

# Target number of signatures per bucket part. Each task compares pairs of parts (tiles).
PART_ROWS = 1000
# Pairs are batched and encoded as indices into the batch's `sets`. BATCH_WEIGHT is the target weight per batch side.
BATCH = "batch bigint, sets array<bigint>, pairs binary, weight bigint"
BATCH_WEIGHT = 1 << 19
_KEYS_PER_BLOCK = 1 << 20
_ROWS_PER_NODE = 20_000
_PAIRS_AT_ONCE = 1 << 13
_PAIRS_HELD = 1 << 19
# Buckets dominated by one group are merged if each holds at least this fraction of it. Merged rows use _ANY_CHUNK.
_GROUP_SHARE, _ANY_CHUNK = 1 / 8, -1


@dataclass(frozen=True)
class MultiIndex:
    """Index layout: `n_chunks` chunks of `chunk_length` `bits`-bit symbols, allowing `errors` mismatches per chunk."""

    n_chunks: int
    chunk_length: int
    errors: int = 1
    bits: int = 8

    def __post_init__(self):
        if (
            self.n_chunks < 1
            or not 0 <= self.errors < self.chunk_length
            or not 1 <= self.bits <= 32
        ):
            raise ValueError(
                "a chunk must be longer than its errors, and a symbol have 1 to 32 bits"
            )

    @property
    def length(self) -> int:
        return self.n_chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """Maximum Hamming distance at which a pair of signatures is guaranteed to be found."""
        return self.n_chunks * (self.errors + 1) - 1

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type((1 << self.bits) - 1)

    def unpack(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode packed signatures into a matrix with one row per signature."""
        return ragged.unpack(column, self.dtype)[0].reshape(-1, self.length)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return 64-bit keys indexed by signature, chunk and combination of masked positions."""
        symbol_hashes = mix(
            signatures + np.arange(1, self.length + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        chunks = symbol_hashes.reshape(-1, self.n_chunks, self.chunk_length)
        chunk_hashes = chunks.sum(axis=2)
        masks = combinations(range(self.chunk_length), self.errors)
        return np.stack(
            [chunk_hashes - chunks[:, :, list(masked)].sum(axis=2) for masked in masks],
            axis=2,
        )


class HammingJoin:
    """Similarity self-join over a materialized (set, signature, weight) table with unique `set` values.

    `weight` is the amount of data a downstream step loads for a set, and determines how many sets fit in a `BATCH`.
    """

    def __init__(self, signatures: DataFrame, index: MultiIndex, scratch: Scratch):
        self.signatures = signatures.select("set", "signature", "weight")
        self.index = index
        self.scratch = scratch
        # Nearly all keys occur in only one signature. Count them as packed arrays to avoid exploding them into rows.
        key_bytes = (
            index.chunk_length
            * index.dtype.itemsize
            / math.comb(index.chunk_length, index.errors)
        )
        postings = with_corpus_counts(
            self.signatures.drop("weight").toDF("row", "text"),
            partial(_SharedKeys, index=index),
            "key bigint, chunk int, set bigint, typicality bigint",
            np.uint32,
            key_bytes,
            block_bytes=math.ceil(_KEYS_PER_BLOCK * key_bytes),
        )
        self.postings = scratch.store(postings)
        self.hot = HotKeys.find(self.postings, ["key"])

    def likeliest_batches(self, pairs_per_set: int = 2) -> DataFrame:
        """Pair each set with up to `pairs_per_set` pivots within the radius. A pivot is a bucket's most typical set.

        Verifying these pairs first connects nearly all of a large group, so `batches_across` can skip its pairs.
        """
        pivot = max_by(
            "set", col("typicality") + pmod(xxhash64("set"), lit(1 << 20)) / (1 << 20)
        )
        pivots = self.scratch.store(self.postings.groupBy("key").agg(pivot.alias("b")))
        candidates = self.hot.join(
            self.postings.select("key", "set"), pivots, ["key"]
        ).filter("set != b")
        pair_counts = candidates.groupBy(col("set").alias("a"), "b").count()
        pairs = enriched = self.scratch.store(
            top_per_group(pair_counts, ["a"], [desc("count"), "b"], pairs_per_set)
        )
        for side in "ab":
            side_signatures = self.signatures.toDF(
                side, f"{side}_signature", f"{side}_weight"
            )
            enriched = salted_join(enriched, side_signatures, [side], keys_from=pairs)
        return self.scratch.store(
            enriched.mapInArrow(partial(_within_radius, self.index), BATCH)
        )

    def pairs_across(self, labels: DataFrame) -> DataFrame:
        """Return the distinct pairs (a, b), a < b, within the radius whose labels in (set, label) differ."""
        pairs = self.batches_across(labels).mapInArrow(
            lambda batches: map(unpack_pairs, batches), "a bigint, b bigint"
        )
        return (
            pairs.select(least("a", "b"), greatest("a", "b")).toDF("a", "b").distinct()
        )

    def batches_across(self, labels: DataFrame) -> DataFrame:
        """Return the same pairs as `pairs_across`, packed into `BATCH` rows and possibly with a few duplicates.

        Signatures in a bucket are compared locally within tasks. Large buckets are split across tasks, skipping
        comparisons within their largest group. Such a group dominates a bucket for nearly every key, with mostly the
        same non-members in each, so those buckets are merged before comparison.
        """
        store = self.scratch.store
        index = self.index
        labels = labels.select("set", "label")
        postings = store(self.postings.drop("typicality").join(labels, "set"))
        bucket_stats = salted_join(
            store(_multi_label_buckets(postings)),
            labels.groupBy(col("label").alias("main")).count(),
            ["main"],
        )
        should_merge = (2 * col("n_main") > col("n")) & (
            col("n_main") >= _GROUP_SHARE * col("count")
        )
        key = when(should_merge, xxhash64("main")).otherwise(col("key")).alias("key")
        chunk = when(should_merge, _ANY_CHUNK).otherwise(col("chunk")).alias("chunk")
        postings = self.hot.join(
            postings, bucket_stats, ["key"], spread_by=["set"]
        ).select(key, chunk, "set", "label")
        postings = store(postings.distinct())

        buckets = store(_multi_label_buckets(postings))
        n_copies = F.sum(
            col("n") * (1 + 2 * floor((col("n") - col("n_main")) / PART_ROWS))
        )
        n_partitions = choose_num_partitions(
            labels.sparkSession, buckets.agg(n_copies).first()[0] or 0, _ROWS_PER_NODE
        )
        members = salted_join(postings, buckets, ["key"], spread_by=["set"]).join(
            self.signatures, "set"
        )
        partitions = _assign_tiles(members).groupBy(pmod("tile", lit(n_partitions)))
        return store(
            partitions.applyInArrow(
                lambda rows: pa.Table.from_batches(_close_pairs(rows, index)), BATCH
            )
        )


def unpack_pairs(batches: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
    """Expand `BATCH` rows into one (a, b) row per pair."""
    local_indices, offsets = ragged.unpack(batches["pairs"], np.uint16)
    batch_starts = ragged.offsets_of(pc.list_value_length(batches["sets"]).to_numpy())[
        :-1
    ]
    set_ids = pc.list_flatten(batches["sets"]).to_numpy()[
        local_indices + np.repeat(batch_starts, np.diff(offsets))
    ]
    return pa.record_batch({"a": set_ids[0::2], "b": set_ids[1::2]})


def _batch_pairs(
    batch_ids: np.ndarray, pairs: np.ndarray, sets: np.ndarray, weights: np.ndarray
) -> pa.RecordBatch:
    """Build one `BATCH` row per distinct batch ID. Each pair holds two indices into `sets` and `weights`."""
    order = np.argsort(batch_ids, kind="stable")
    pair_offsets = ragged.run_offsets(batch_ids[order])
    batch_idx = ragged.segment_ids(pair_offsets)[:, None]
    members, inverse = np.unique(
        batch_idx * len(sets) + pairs[order], return_inverse=True
    )
    set_offsets = np.searchsorted(members, np.arange(len(pair_offsets)) * len(sets))
    rows = members % len(sets)
    columns = {
        "batch": batch_ids[order[pair_offsets[:-1]]],
        "sets": ragged.to_list_array(sets[rows], set_offsets),
        "pairs": ragged.to_binary_array(
            (inverse.reshape(-1, 2) - set_offsets[batch_idx]).astype(np.uint16),
            pair_offsets,
        ),
        "weight": ragged.segment_sums(weights[rows], set_offsets),
    }
    return pa.record_batch(columns)


def _multi_label_buckets(postings: DataFrame) -> DataFrame:
    """Return buckets with multiple labels: `key`, size `n`, most frequent label `main` and its count `n_main`."""
    label_counts = postings.groupBy("key", "label").count().groupBy("key")
    buckets = label_counts.agg(max_by("label", "count"), F.max("count"), F.sum("count"))
    return buckets.toDF("key", "main", "n_main", "n").filter("n > n_main")


class _SharedKeys:
    """Builds postings for a signature block's non-unique keys. A set's typicality is the sum of its bucket sizes."""

    def __init__(self, rows: pa.Table, index: MultiIndex):
        self.sets = rows["row"].to_numpy()
        self.matrix = index.keys(index.unpack(rows["text"]))
        self.keys = Keys(self.matrix.ravel(), self.matrix.ravel())

    def finish(self, counts: Counts) -> pa.Table:
        totals = counts.totals.reshape(self.matrix.shape)
        set_idx, chunks, _ = shared = np.nonzero(totals > 1)
        keys = self.matrix[shared].view(np.int64)
        typicality = totals.sum(axis=(1, 2), dtype=np.int64)
        return pa.table(
            {
                "key": keys,
                "chunk": chunks,
                "set": self.sets[set_idx],
                "typicality": typicality[set_idx],
            }
        )


def _within_radius(
    index: MultiIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in batches:
        distances = (
            index.unpack(pairs["a_signature"]) != index.unpack(pairs["b_signature"])
        ).sum(axis=1)
        sets, weights = (
            np.concatenate([pairs[side + suffix].to_numpy() for side in "ab"])
            for suffix in ("", "_weight")
        )
        matches = np.flatnonzero(distances <= index.radius)
        yield _batch_pairs(
            sets[matches],
            np.column_stack((matches, matches + len(pairs))),
            sets,
            weights,
        )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each bucket member to every `tile` (pair of parts) that needs it. Same-`side` rows are not compared.

    A small bucket has a single part. In a large bucket, the main group's parts are numbered after all other parts.
    """
    is_large = col("n") > PART_ROWS
    in_main = col("label") == col("main")
    other_parts = when(
        is_large, ceil((col("n") - col("n_main")) / PART_ROWS)
    ).otherwise(1)
    main_parts = when(is_large, ceil(col("n_main") / PART_ROWS)).otherwise(0)
    set_hash = xxhash64("set")
    part = when(is_large & in_main, other_parts + pmod(set_hash, main_parts)).otherwise(
        pmod(set_hash, other_parts)
    )
    n_partners = other_parts + when(in_main, 0).otherwise(main_parts)
    replicas = members.withColumn("part", part).withColumn(
        "partner", explode(sequence(lit(0), n_partners - 1))
    )
    tile = xxhash64("key", least("part", "partner"), greatest("part", "partner")).alias(
        "tile"
    )
    side = (
        when(col("part") == col("partner"), col("label"))
        .otherwise(col("part"))
        .alias("side")
    )
    return replicas.select(tile, side, "chunk", "set", "label", "signature", "weight")


def _close_pairs(rows: pa.Table, index: MultiIndex) -> Iterator[pa.RecordBatch]:
    """Yield each tile's cross-label pairs within the radius. A pair is emitted only for its first matching chunk."""
    rows = rows.sort_by([("tile", "ascending"), ("side", "ascending")])
    tiles, sides, chunks, sets, labels = (
        rows[name].to_numpy() for name in ("tile", "side", "chunk", "set", "label")
    )
    signatures = index.unpack(rows["signature"])
    tile_offsets = ragged.run_offsets(tiles)
    side_offsets = np.union1d(tile_offsets, ragged.run_offsets(sides))
    first_partner = np.repeat(side_offsets[1:], np.diff(side_offsets))
    n_partners = np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - first_partner
    weights = rows["weight"].to_numpy()
    weight_bins = np.cumsum(weights) // BATCH_WEIGHT
    buffer = []
    for start, end in pairwise(
        ragged.run_offsets(np.cumsum(n_partners) // _PAIRS_AT_ONCE)
    ):
        left = np.repeat(np.arange(start, end), n_partners[start:end])
        right = ragged.concat_ranges(first_partner[start:end], n_partners[start:end])
        diff = signatures.take(left, axis=0) != signatures.take(right, axis=0)
        distances = np.bitwise_count(np.packbits(diff, axis=1)).sum(axis=1)
        matches = np.flatnonzero(
            (distances <= index.radius) & (labels[left] != labels[right])
        )
        errors = (
            diff[matches].reshape(-1, index.n_chunks, index.chunk_length).sum(axis=2)
        )
        chunk = chunks[left[matches]]
        matches = matches[
            (chunk == _ANY_CHUNK) | (chunk == (errors <= index.errors).argmax(axis=1))
        ]
        buffer.append(np.column_stack((left[matches], right[matches])))
        if end == len(rows) or sum(map(len, buffer)) >= _PAIRS_HELD:
            pairs, buffer = np.concatenate(buffer), []
            batch_ids = (
                tiles[pairs[:, 0]]
                + (weight_bins[pairs[:, 0]] << 32)
                + weight_bins[pairs[:, 1]]
            )
            yield _batch_pairs(batch_ids, pairs, sets, weights)
