"""Hashed context vectors (sketches) for words, built from exact co-occurrence counts.

Word pairs are by far the largest intermediate result, so they are never materialized as rows. Each document block
counts its pairs locally and compresses them, at a few bytes each, into one payload per vocabulary shard. Spark then
shuffles the payloads by shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    transform,
    when,
    xxhash64,
)

from shelfwise.ml.linalg import to_list_array, to_numpy
from shelfwise.operators.blocks import (
    hash_to_block,
    choose_num_blocks,
    look_up_in_blocks,
)
from shelfwise.session import get_shuffle_partitions
from shelfwise.workspace import Scratch

PAIRS_PER_BLOCK = 6_000_000
PAIRS_PER_SHARD = 3_000_000
_WORDS_PER_SHARD = 10_000
_PACKED_PAIRS_SCHEMA = pa.schema(
    {"shard": pa.int32(), "n_pairs": pa.int64(), "pairs": pa.binary()}
)


def sketch_contexts(
    documents: DataFrame,
    vocabulary: DataFrame,
    window: int,
    width: int,
    scratch: Scratch,
) -> DataFrame:
    """Return (number, sketch) per word: its positive pointwise mutual information (PPMI) scores as a unit vector.

    `vocabulary` holds the term hash `word`, its `occurrences`, and a zero-based index `number` in descending frequency
    order. Contexts are mapped to `width` columns by signed feature hashing. Out-of-vocabulary `terms` form no pairs
    but still take up a position in the window.
    """
    spark = documents.sparkSession
    # Run-length encode the frequencies: equally frequent words have consecutive indices, and n occurrences
    # produce at most sqrt(2n) runs.
    runs = (
        vocabulary.groupBy("occurrences")
        .count()
        .toArrow()
        .sort_by([("occurrences", "descending")])
    )
    occurrences, run_lengths = map(to_numpy, runs.columns)
    n_words = int(run_lengths.sum())
    n_occurrences = int(occurrences @ run_lengths)
    run_ends = run_lengths.cumsum()
    n_blocks = choose_num_blocks(spark, 2 * window * n_occurrences, PAIRS_PER_BLOCK)
    n_shards = max(
        choose_num_blocks(spark, 2 * window * n_occurrences, PAIRS_PER_SHARD),
        n_words // _WORDS_PER_SHARD,
    )

    def count_pairs(block: pa.Table, vocab: pa.Table) -> pa.Table:
        vocab = vocab.sort_by("number")
        word_ids = to_numpy(vocab["number"])
        buckets = to_numpy(vocab["cell"])
        by_shard = np.argsort(word_ids % n_shards, kind="stable")
        pairs = _cooccurring_pairs(
            block["words"].combine_chunks(),
            vocab["word"].combine_chunks(),
            by_shard,
            window,
        )
        shards, starts = np.unique(word_ids[by_shard] % n_shards, return_index=True)
        rows = []
        for shard, shard_pairs in zip(
            shards,
            np.split(pairs, pairs.searchsorted(starts * len(vocab)))[1:],
            strict=True,
        ):
            unique_pairs, counts = np.unique(shard_pairs, return_counts=True)
            word = by_shard[unique_pairs // len(vocab)]
            context = unique_pairs % len(vocab)
            deltas = np.diff(
                word_ids[word] // n_shards * n_words + word_ids[context], prepend=0
            )
            rows.append(
                {
                    "shard": shard,
                    "n_pairs": len(counts),
                    "pairs": _pack_pairs(deltas, counts, buckets[context]),
                }
            )
        return pa.Table.from_pylist(rows, _PACKED_PAIRS_SCHEMA)

    def sketch_shard(
        shard_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts, buckets = _merge_pair_counts(batches)
        rows, context_ids = np.divmod(keys, n_words)
        word_ids = np.arange(shard_key[0].as_py(), n_words, n_shards)
        is_self = word_ids[rows] == context_ids
        word_freq, context_freq = (
            occurrences[run_ends.searchsorted(ids, "right")]
            for ids in (word_ids, context_ids)
        )
        expected_counts = word_freq[rows] * (
            context_freq * (2 * window / n_occurrences)
        )
        ppmi = np.log(
            np.maximum(
                np.where(is_self, (counts - context_freq) / 2, counts)
                / expected_counts,
                1,
            )
        )
        # Each word counts as its own context, so a word with no co-occurrences still gets a non-zero vector.
        signed_weights = np.where(is_self, 1 + 2 * ppmi, ppmi) * np.where(
            buckets < width, 1, -1
        )
        sums = np.bincount(
            rows * width + buckets % width, signed_weights, len(word_ids) * width
        ).reshape(-1, width)
        unit_vectors = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), np.finfo(float).tiny
        )
        yield pa.record_batch(
            {"number": word_ids, "sketch": to_list_array(unit_vectors)}
        )

    block = hash_to_block(monotonically_increasing_id(), n_blocks).alias("block")
    blocked = scratch.store(
        documents.select(
            block, transform("terms", lambda term: xxhash64(term)).alias("words")
        )
    )
    lookup_keys = blocked.select("block", explode("words").alias("word")).distinct()
    word_hash = xxhash64("word")
    bucket = pmod(word_hash, lit(width)) + when(word_hash < 0, width).otherwise(0)
    lookup = vocabulary.select(
        "word", col("number").cast("bigint"), bucket.alias("cell")
    )
    schema = "shard int, n_pairs bigint, pairs binary"
    pair_counts = look_up_in_blocks(
        blocked, n_blocks, lookup_keys, lookup, count_pairs, schema
    )
    shards = pair_counts.repartition(
        max(n_blocks, get_shuffle_partitions(spark)), "shard"
    ).groupBy("shard")
    return scratch.store(
        shards.applyInArrow(sketch_shard, "number bigint, sketch array<double>")
    )


def _cooccurring_pairs(
    documents: pa.ListArray, vocab: pa.Array, order: np.ndarray, window: int
) -> np.ndarray:
    """Return sorted codes for all ordered pairs of in-vocabulary words within `window`.

    Each occurrence also pairs with itself. A pair is encoded as `i * len(vocab) + j`, where `i` is the first word's
    position in `order` and `j` is the second word's index in `vocab`.
    """
    indices = to_numpy(pc.index_in(documents.flatten(), vocab).fill_null(-1))
    positions = np.arange(len(indices)) + window * to_numpy(
        documents.value_parent_indices()
    )
    positions = positions[indices >= 0]
    indices = indices[indices >= 0]
    row_offsets = np.argsort(order)[indices] * len(vocab)
    pairs = [row_offsets + indices]
    for lag in range(1, window + 1):
        in_window = np.flatnonzero(positions[lag:] - positions[:-lag] <= window)
        pairs += [
            row_offsets[in_window] + indices[in_window + lag],
            row_offsets[in_window + lag] + indices[in_window],
        ]
    codes = np.concatenate(pairs)
    codes.sort()
    return codes


def _pack_pairs(deltas: np.ndarray, counts: np.ndarray, buckets: np.ndarray) -> bytes:
    """Byte-shuffle and compress pairs. The values are small, so grouping bytes by significance compresses well."""
    raw_bytes = (
        np.stack([deltas, counts, buckets], dtype="<i8")
        .view(np.uint8)
        .reshape(3, -1, 8)
    )
    return pa.compress(raw_bytes.transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def _unpack_pairs(payload: pa.Buffer, n_pairs: int) -> np.ndarray:
    """Decode a payload into three rows: keys, counts and hash buckets."""
    raw_bytes = np.frombuffer(
        pa.decompress(payload, 24 * n_pairs, "zstd"), np.uint8
    ).reshape(3, 8, -1)
    pairs = raw_bytes.transpose(0, 2, 1).copy().view("<i8").reshape(3, -1)
    pairs[0] = pairs[0].cumsum()
    return pairs


def _merge_pair_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Sum pair counts across payloads, merging incrementally so duplicate keys of frequent words don't accumulate."""
    parts, n_unmerged = [], 0
    for batch in batches:
        for payload, n_pairs in zip(
            batch["pairs"], batch["n_pairs"].to_pylist(), strict=True
        ):
            if n_unmerged > PAIRS_PER_SHARD:
                parts, n_unmerged = [_merged(parts)], 0
            parts.append(_unpack_pairs(payload.as_buffer(), n_pairs))
            n_unmerged += n_pairs
    return _merged(parts)


def _merged(parts: list[np.ndarray]) -> np.ndarray:
    keys, counts, buckets = np.hstack(parts)
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return np.stack(
        [
            keys[order[starts]],
            np.add.reduceat(counts[order], starts),
            buckets[order[starts]],
        ]
    )
