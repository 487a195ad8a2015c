"""Cluster near-duplicates using b-bit MinHash signatures (Li and König, 2010) and a multi-index Hamming join.

The fraction of matching symbols in two signatures approximates the Jaccard similarity of their sets. `hamming_join`
finds every pair of signatures within a radius, chosen so that a pair exactly at the threshold is missed once in a
million times, and a more similar pair almost never. Each candidate pair is verified against its full shingle sets.

Identical sets are deduplicated into one vertex and already connected pairs are skipped, so the work for a cluster of
duplicates is linear rather than quadratic in its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from shelfwise.llm import ragged
from shelfwise.llm.components import merge_connected_labels
from shelfwise.llm.exchange import choose_num_partitions
from shelfwise.llm.hamming_join import (
    BATCH_WEIGHT,
    HammingJoin,
    MultiIndex,
    unpack_pairs,
)
from shelfwise.llm.hashing import GOLDEN_GAMMA, hash_windows, mix, split_words
from shelfwise.llm.key_filter import BloomFilter
from shelfwise.llm.rows import ROW_KEY_DDL, attach_salted, keyed_texts
from shelfwise.operators.skew import salted_join
from shelfwise.workspace import Scratch

_FINGERPRINT_COLUMNS = ["print_high", "print_low"]
# Signature bits per join key, enough that unrelated texts rarely collide even among billions.
_KEY_BITS = 40
_MAX_CHUNK_LENGTH = 12


def choose_index(
    threshold: float, miss_rate: float = 1e-6, max_length: int = 256, errors: int = 1
) -> MultiIndex:
    """Choose an index layout that meets `miss_rate` at `threshold`, preferring longer chunks, then fewer chunks."""
    for chunk_length in range(_MAX_CHUNK_LENGTH, errors, -1):
        bits = min(max(math.ceil(_KEY_BITS / (chunk_length - errors)), 8), 32)
        for n_chunks in range(1, max_length // chunk_length + 1):
            index = MultiIndex(n_chunks, chunk_length, errors, bits)
            if miss_probability(index, threshold) <= miss_rate:
                return index
    raise ValueError(
        f"signatures of {max_length} symbols are too short for a threshold of {threshold}"
    )


def miss_probability(index: MultiIndex, similarity: float) -> float:
    """Return the probability that two sets with this similarity have signatures further apart than the radius."""
    n = index.length
    p_diff = (1 - similarity) * (1 - 0.5**index.bits)
    return sum(
        math.comb(n, k) * p_diff**k * (1 - p_diff) ** (n - k)
        for k in range(index.radius + 1, n + 1)
    )


def group_by_minhash(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    index: MultiIndex | None = None,
) -> DataFrame:
    """Cluster near-duplicate texts, adding `n_shingles`, `component_id` and `kept` to every row.

    Each text becomes a set of 64-bit hashes of its `shingle_words`-word shingles, with ASCII letters lowercased; a
    shorter text is a single shingle. Two texts are connected when the Jaccard similarity of their sets is at least
    `threshold`. `component_id` is the lowest id in the connected component, null only if all its ids are null, and
    `kept` flags that row and its exact duplicates. Null or blank text has no shingles, matches nothing and is kept.
    Each text is loaded in full, and processing it takes tens of times its size in memory.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must be in (0, 1], and shingle_words positive")
    index = index or choose_index(threshold)
    texts = keyed_texts(docs)
    ratio = Fraction(str(threshold)).limit_denominator(10**6)
    with Scratch(docs.sparkSession, "minhash") as scratch:
        schema = f"{ROW_KEY_DDL}, n_shingles bigint, print_high bigint, print_low bigint, signature binary"
        signature_df = scratch.store(
            texts.mapInArrow(partial(_compute_signatures, shingle_words, index), schema)
        )
        # Sort null ids last.
        first_row = F.min(
            struct(col("row.doc_id").isNull().alias("no_id"), "row")
        ).alias("first")
        signature = first("signature").alias("signature")
        weight = first("n_shingles").alias("weight")
        sets = (
            signature_df.filter("n_shingles > 0")
            .groupBy(*_FINGERPRINT_COLUMNS)
            .agg(first_row, signature, weight)
        )
        sets = scratch.store(sets.withColumn("set", monotonically_increasing_id()))

        join = HammingJoin(sets, index, scratch)
        candidates = sets.join(join.postings.select("set").distinct(), "set").select(
            "set", "first.row"
        )
        candidates = _fetch_candidate_texts(
            scratch.store(candidates), texts, signature_df, scratch
        )
        verify = partial(_verify_candidates, candidates, ratio, shingle_words, scratch)
        labels = sets.select("set", col("set").alias("label"))
        labels = merge_connected_labels(
            labels, verify(join.likeliest_batches()), scratch
        )
        cross_edges = verified_pairs = verify(join.batches_across(labels))
        for side in "ab":
            side_labels = labels.select("set", "label").toDF(side, f"{side}_label")
            cross_edges = salted_join(
                cross_edges, side_labels, [side], keys_from=verified_pairs
            )
        labels = merge_connected_labels(
            labels, cross_edges.select("a_label", "b_label").toDF("a", "b"), scratch
        )

        labelled = scratch.store(sets.drop("signature", "weight").join(labels, "set"))
        leaders = scratch.store(
            labelled.groupBy("label").agg(F.min("first")["row"].alias("leader"))
        )
        leader_lookup = scratch.store(
            salted_join(labelled, leaders, ["label"]).select(
                *_FINGERPRINT_COLUMNS, "leader"
            )
        )
        rows = signature_df.drop("signature").distinct()
        members = salted_join(
            rows,
            leader_lookup,
            _FINGERPRINT_COLUMNS,
            "left",
            keys_from=signature_df,
            spread_by=["row"],
        )
        leader = coalesce("leader", "row")
        result_cols = leader["doc_id"].alias("component_id"), (
            col("row") == leader
        ).alias("kept")
        return attach_salted(
            docs,
            scratch.keep(members.select("row", "n_shingles", *result_cols)),
            signature_df,
        )


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as a flat array with per-text offsets."""
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    # Zero-pad each text so that a short text's only shingle does not overlap the next text.
    windows = hash_windows(
        np.insert(words.hashes, np.repeat(words.offsets[1:], width - 1), 0), width
    )
    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    shingles = windows[
        ragged.concat_ranges(ragged.offsets_of(n_words + width - 1)[:-1], n_windows)
    ]
    offsets = ragged.offsets_of(n_windows)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.zeros(len(shingles) + 1, bool)
    is_new[ragged.run_offsets(shingles)] = is_new[offsets] = True
    return shingles[is_new[:-1]], ragged.offsets_of(is_new)[offsets]


def signatures(
    shingles: np.ndarray, offsets: np.ndarray, index: MultiIndex
) -> np.ndarray:
    """Compute each set's b-bit MinHash signature over `index.length` permutations. Empty sets get zeros."""
    non_empty = np.diff(offsets) > 0
    values = (shingles >> 32).astype(np.uint32) | 1
    starts = offsets[:-1][non_empty]
    permuted = np.empty_like(values)
    min_hashes = np.zeros((index.length, len(non_empty)), np.uint64)
    for i, multiplier in enumerate(
        mix(np.arange(1, index.length + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    ):
        np.multiply(values, multiplier.astype(np.uint32) | 1, out=permuted)
        min_hashes[i, non_empty] = np.minimum.reduceat(permuted, starts)
    return (mix(min_hashes.T) >> 64 - index.bits).astype(index.dtype)


def _compute_signatures(
    width: int, index: MultiIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the size, 128-bit fingerprint and MinHash signature of each row's shingle set."""
    for batch in ragged.slice_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], width)
        fingerprints = [
            ragged.segment_sums(hashes, offsets).view(np.int64)
            for hashes in (shingles, mix(shingles))
        ]
        packed = ragged.to_binary_array(
            signatures(shingles, offsets, index), np.arange(len(offsets))
        )
        columns = {
            "row": batch["row"],
            "n_shingles": np.diff(offsets),
            **dict(zip(_FINGERPRINT_COLUMNS, fingerprints)),
        }
        yield pa.record_batch(columns | {"signature": packed})


def _fetch_candidate_texts(
    candidates: DataFrame, texts: DataFrame, signature_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return one (set, text) row for each (set, row) in `candidates`, even if the source row is duplicated.

    A Bloom filter of bounded size removes nearly all non-candidate texts before the join.
    """
    key = xxhash64("row").alias("key")
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(
        BloomFilter.of(candidates.select(key), scratch).words
    )

    def apply_bloom_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bloom_filter = BloomFilter(bloom_broadcast.value)
        return (
            batch.filter(bloom_filter.may_hold(batch["key"].to_numpy().view(np.uint64)))
            for batch in batches
        )

    keyed = texts.select("*", key, spark_partition_id().alias("origin"))
    prefiltered = keyed.mapInArrow(apply_bloom_filter, keyed.schema)
    matched = salted_join(
        prefiltered, candidates, ["row"], keys_from=signature_df, spread_by=["origin"]
    )
    candidate_texts = scratch.store(matched.select("set", "text").distinct())
    bloom_broadcast.destroy()
    return candidate_texts


def _verify_candidates(
    texts: DataFrame, ratio: Fraction, width: int, scratch: Scratch, batches: DataFrame
) -> DataFrame:
    """Return pairs (a, b) in stored `BATCH` rows with Jaccard similarity >= `ratio`. Each text is sent once per task."""
    n_partitions = choose_num_partitions(
        batches.sparkSession, batches.agg(F.sum("weight")).first()[0] or 0, BATCH_WEIGHT
    )
    assigned, text_requests = (
        batches.withColumn("node", pmod(xxhash64("batch"), lit(n_partitions)))
        for _ in range(2)
    )
    partition_texts = (
        text_requests.select("node", explode("sets").alias("set"))
        .distinct()
        .join(texts, "set")
    )
    cogrouped = assigned.groupBy("node").cogroup(partition_texts.groupBy("node"))
    return scratch.store(
        cogrouped.applyInArrow(
            lambda left, right: _filter_similar_pairs(left, right, ratio, width),
            "a bigint, b bigint",
        )
    )


def _filter_similar_pairs(
    batches: pa.Table, texts: pa.Table, ratio: Fraction, width: int
) -> pa.Table:
    pairs, texts = pa.table(unpack_pairs(batches)).sort_by("a"), texts.sort_by("set")
    shingles, offsets = shingle_sets(texts["text"], width)
    (unique_shingles, shingle_ids), sizes = np.unique(
        shingles, return_inverse=True
    ), np.diff(offsets)
    left, right = (
        np.searchsorted(texts["set"].to_numpy(), pairs[side].to_numpy())
        for side in "ab"
    )
    last_seen_in = np.full(len(unique_shingles), -1, np.int32)
    overlap = np.empty(len(pairs), np.int64)
    for start, end in pairwise(ragged.run_offsets(left)):
        left_set = left[start]
        right_sets = right[start:end]
        last_seen_in[shingle_ids[offsets[left_set] : offsets[left_set + 1]]] = left_set
        is_shared = (
            last_seen_in[
                shingle_ids[
                    ragged.concat_ranges(offsets[right_sets], sizes[right_sets])
                ]
            ]
            == left_set
        )
        overlap[start:end] = ragged.segment_sums(
            is_shared, ragged.offsets_of(sizes[right_sets])
        )
    return pairs.filter(
        overlap * ratio.denominator
        >= (sizes[left] + sizes[right] - overlap) * ratio.numerator
    )
