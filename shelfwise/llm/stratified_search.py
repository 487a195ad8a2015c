"""Exact top-k BM25 search over an inverted index stratified by document length.

Documents with the same length norm m form a stratum, which is stored as segments of bounded size. Within a segment,
each term's postings are grouped by term frequency (tf). A posting's impact (its unweighted score contribution) then
depends only on tf and is computed once per distinct tf. A term's maximum tf gives an upper bound on its contribution
in the segment, so a query visits segments by descending upper bound and stops at the first that cannot reach its top k.

Text is tokenized on ASCII punctuation, whitespace and control characters, and A to Z are lowercased. Terms are
compared by 64-bit hash. Scores use integer arithmetic, so they do not depend on summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_count,
    spark_partition_id,
    xxhash64,
)

from shelfwise.llm import ragged
from shelfwise.llm.hashing import hash_ranges
from shelfwise.llm.rows import text_or_empty
from shelfwise.operators.topk import top_per_group
from shelfwise.sources import snapshots
from shelfwise.workspace import Scratch

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# BM25 parameters b (in hundredths) and k1 (in tenths), then the fixed-point scales of weights and impacts.
LENGTH_SHARE, SATURATION = 90, 8
_WEIGHT_UNITS, _IMPACT_UNITS = 1000, 1_000_000
# A posting is a 16-bit document index within its segment. Charging 64 extra bytes per document prevents overflow.
MAX_SEGMENT_BYTES, _DOCUMENT_BYTES = 4 << 20, 64
# Number of segments that a task loads and ranks by upper bound at a time.
_SEGMENTS_PER_BATCH = 64
_HITS_SCHEMA = "query bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class StratifiedIndex:
    """An inverted index. Each row of `segments` holds m, sorted `doc_ids` and the packed `_Postings` arrays."""

    segments: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, segment_bytes: int = MAX_SEGMENT_BYTES
    ) -> StratifiedIndex:
        """Index every row with at least one term. Duplicate rows and null ids are kept; null ids sort last.

        A segment holds about `segment_bytes` of text, so a skewed stratum is built and searched by many tasks.
        A longer text gets its own segment and needs tens of times its size in memory.
        """
        if not 0 < segment_bytes <= MAX_SEGMENT_BYTES:
            raise ValueError(f"segment_bytes must be from 1 to {MAX_SEGMENT_BYTES}")
        n_terms = (
            regexp_count(text_or_empty(), lit(TERM_PATTERN)).cast("bigint").alias("n")
        )
        texts = docs.select(
            col("doc_id").cast("bigint"), text_or_empty().alias("text"), n_terms
        )
        texts = texts.filter(col("text").rlike(TERM_PATTERN))
        with Scratch(docs.sparkSession, "stratified-index") as scratch:
            total_bytes = F.sum(octet_length("text") + _DOCUMENT_BYTES).alias("bytes")
            length_stats = scratch.store(
                texts.groupBy("n").agg(count("*").alias("docs"), total_bytes)
            )
            m = _length_norm(
                *length_stats.agg(F.sum("docs"), F.sum(col("n") * col("docs")))
                .fillna(1)
                .first()
            )
            strata = length_stats.groupBy(m.alias("m")).agg(
                ceil(1.25 * F.sum("bytes") / segment_bytes).alias("parts")
            )
            # Safe to broadcast: the norms of N documents sum to at most 100 N, so there are under 15 sqrt(N) strata.
            stratified = texts.withColumn("m", m).join(broadcast(strata), "m", "left")
            salt = pmod(
                xxhash64("doc_id", "text", spark_partition_id()), "parts"
            ).alias("part")
            ordered = (
                stratified.select("m", salt, "doc_id", "text")
                .repartition("m", "part")
                .sortWithinPartitions("m")
            )
            return cls(
                scratch.keep(
                    ordered.mapInArrow(
                        partial(_segments, segment_bytes), _SEGMENT_SCHEMA
                    )
                )
            )

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> StratifiedIndex:
        """Load the latest index published at `location`."""
        return cls(snapshots.read_published(spark, location))

    def publish(self, location: str) -> StratifiedIndex:
        """Publish the index as a new version at `location`."""
        return StratifiedIndex(snapshots.publish(self.segments, location))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        key: str = "item_id",
        block_bytes: int = 4 << 20,
    ) -> DataFrame:
        """Return the top `k` documents with a positive score for each query's `text`, as (`key`, rank, doc_id, score).

        Query terms are deduplicated, and ties go to the lower id. A null text or one with no indexed terms returns
        no hits. Each row is searched independently, even if its key is null or duplicated. Queries are broadcast
        in blocks of about `block_bytes`, and each block costs one scan of the index.
        """
        if k < 1:
            raise ValueError("k must be positive")
        with Scratch(queries.sparkSession, "stratified-search") as scratch:
            query_df = queries.select(
                key, text_or_empty(), monotonically_increasing_id()
            ).toDF("key", "text", "query")
            query_df = scratch.store(query_df)
            total_bytes = (
                query_df.agg(
                    F.sum(octet_length("text") + 8 * (k + _SEGMENTS_PER_BATCH))
                ).first()[0]
                or 1
            )
            n_blocks = math.ceil(total_bytes / block_bytes)
            blocks = (
                query_df.filter(pmod(xxhash64("query"), lit(n_blocks)) == i)
                for i in range(n_blocks)
            )
            top_hits = reduce(
                DataFrame.union,
                [self._search_block(block, k, scratch) for block in blocks],
            )
            ranked = top_hits.join(query_df, "query").select(
                col("key").alias(key), "rank", "doc_id", "score"
            )
            return scratch.keep(ranked)

    def _search_block(self, block: DataFrame, k: int, scratch: Scratch) -> DataFrame:
        """Search a query block, first probing the highest-bound segments to set per-query pruning thresholds."""
        sc = block.sparkSession.sparkContext
        rows = block.select("query", "text").toArrow().sort_by("query")
        hashes, offsets = _hash_terms(rows["text"])
        vocabulary, term_ids = np.unique(hashes, return_inverse=True)
        query_indices, term_ids = np.unique(
            [ragged.segment_ids(offsets), term_ids], axis=1
        )

        vocabulary_bc = sc.broadcast(vocabulary)
        pruned = scratch.store(
            self.segments.mapInArrow(
                partial(_prune_segments, vocabulary_bc), _SEGMENT_SCHEMA
            )
        )
        weights = _idf_weights(pruned, vocabulary_bc)[term_ids]
        offsets = np.searchsorted(query_indices, np.arange(len(rows) + 1))
        queries_bc = sc.broadcast(
            tuple(
                _QueryBatch(
                    rows["query"].to_numpy(), vocabulary[term_ids], weights, offsets
                )
            )
        )

        def search_top_k(floors: np.ndarray, max_visits: int | None) -> DataFrame:
            hits = pruned.mapInArrow(
                partial(_search_segments, queries_bc, floors, k, max_visits),
                _HITS_SCHEMA,
            )
            return top_per_group(
                hits, ["query"], [desc("score"), asc_nulls_last("doc_id")], k
            )

        floors = np.ones(len(rows), np.int64)
        kth_hits = search_top_k(floors, 1).filter(col("rank") == k).toArrow()
        floors[
            np.searchsorted(rows["query"].to_numpy(), kth_hits["query"].to_numpy())
        ] = kth_hits["score"].to_numpy()
        top_hits = scratch.store(search_top_k(floors, None))
        scratch.release(pruned)
        vocabulary_bc.destroy()
        queries_bc.destroy()
        return top_hits


def _length_norm(n_docs: int, n_terms: int) -> Column:
    """Return the length norm m of a document with `n` terms, scaled to 100 at the mean length."""
    return expr(
        f"{100 - LENGTH_SHARE} + CAST(n AS decimal(19, 0)) * {LENGTH_SHARE * n_docs} DIV {n_terms}"
    )


def _hash_terms(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the ASCII-lowercased `TERM_PATTERN` matches and their per-text offsets."""
    byte_map = np.array(
        [
            byte if byte > 0x7F or chr(byte).isalnum() else 0
            for byte in bytes(range(256)).lower()
        ],
        "u1",
    )
    data, offsets = ragged.unpack(texts)
    data = np.frombuffer(data.tobytes().translate(byte_map.tobytes()), np.uint8)
    starts, ends = ragged.true_runs(data != 0, offsets)
    return hash_ranges(data, starts, ends), np.searchsorted(starts, offsets)


class _Postings(NamedTuple):
    """A segment's posting lists. Each of the sorted `terms` has `n_runs` runs of documents, by descending tf.

    tfs:         the segment's distinct term frequencies, in descending order.
    run_tfs:     each run's index into `tfs`.
    run_lengths: each run's number of entries in `documents`, which holds segment-local document indices.
    """

    terms: np.ndarray
    n_runs: np.ndarray
    tfs: np.ndarray
    run_tfs: np.ndarray
    run_lengths: np.ndarray
    documents: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray) -> _Postings:
        hashes, offsets = _hash_terms(texts)
        terms, term_ids = np.unique(hashes, return_inverse=True)
        occurrences = np.sort(term_ids << 32 | ragged.segment_ids(offsets))
        posting_offsets = ragged.run_offsets(occurrences)
        # A text under 2 GB has fewer than 2^16 distinct term frequencies.
        negated_tfs, tf_indices = np.unique(
            -np.diff(posting_offsets), return_inverse=True
        )
        postings = np.sort(occurrences[posting_offsets[:-1]] | tf_indices << 16)
        run_offsets = ragged.run_offsets(postings >> 16)
        runs = postings[run_offsets[:-1]] >> 16
        return cls(
            terms,
            np.bincount(runs >> 16),
            -negated_tfs,
            runs & 0xFFFF,
            np.diff(run_offsets),
            postings & 0xFFFF,
        )

    def as_row(self, m: int, doc_ids: pa.Array) -> pa.RecordBatch:
        packed = [
            [values.astype(dtype).tobytes()]
            for values, dtype in zip(self, _POSTINGS_DTYPES.values())
        ]
        ids = ragged.to_list_array(doc_ids, np.array([0, len(doc_ids)]))
        return pa.record_batch(
            {"m": [m], "doc_ids": ids, **dict(zip(self._fields, packed))}
        )


_POSTINGS_DTYPES = dict(
    zip(
        _Postings._fields,
        (np.uint64, np.uint16, np.int64, np.uint16, np.int32, np.uint16),
    )
)
_SEGMENT_SCHEMA = f"m bigint, doc_ids array<bigint>, {', '.join(f'{name} binary' for name in _Postings._fields)}"


class _Segment:
    """A searchable segment, deserialized from one row of the index."""

    def __init__(self, row: pa.RecordBatch):
        self.m = row["m"][0].as_py()
        self.doc_ids = row["doc_ids"].flatten()
        self.postings = _Postings(
            *(
                ragged.unpack(row[name], dtype)[0]
                for name, dtype in _POSTINGS_DTYPES.items()
            )
        )
        self.by_term, self.by_run = map(
            ragged.offsets_of, (self.postings.n_runs, self.postings.run_lengths)
        )
        self.impacts = (
            1000
            * _IMPACT_UNITS
            * self.postings.tfs
            // (1000 * self.postings.tfs + SATURATION * self.m)
        )

    @classmethod
    def each(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[_Segment]:
        return (cls(batch.slice(i, 1)) for batch in batches for i in range(len(batch)))

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the `terms` present in the segment, and their indices in its term dictionary."""
        term_indices = np.searchsorted(self.postings.terms, terms)
        found = np.searchsorted(self.postings.terms, terms, "right") > term_indices
        return found, term_indices[found]

    def only(self, indices: np.ndarray) -> _Postings:
        """Return the postings of the terms at `indices`."""
        terms, n_runs, tfs, run_tfs, run_lengths, documents = self.postings
        starts = self.by_term[indices]
        ends = self.by_term[indices + 1]
        runs = ragged.concat_ranges(starts, ends - starts)
        positions = ragged.concat_ranges(
            self.by_run[starts], self.by_run[ends] - self.by_run[starts]
        )
        return _Postings(
            terms[indices],
            n_runs[indices],
            tfs,
            run_tfs[runs],
            run_lengths[runs],
            documents[positions],
        )

    def bounds(self, queries: _QueryBatch) -> np.ndarray:
        """Return an upper bound on each query's score, using each term's maximum tf in this segment."""
        found, term_indices = self.find(queries.terms)
        term_bounds = np.zeros(len(found), np.int64)
        term_bounds[found] = (
            queries.weights[found]
            * self.impacts[self.postings.run_tfs[self.by_term[term_indices]]]
        )
        return ragged.segment_sums(term_bounds, queries.offsets)

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        found, term_indices = self.find(terms)
        matched = self.only(term_indices)
        scores = np.zeros(len(self.doc_ids), np.int64)
        run_scores = (
            np.repeat(weights[found], matched.n_runs) * self.impacts[matched.run_tfs]
        )
        np.add.at(scores, matched.documents, np.repeat(run_scores, matched.run_lengths))
        return scores


def _segments(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index documents sorted by m, starting a new segment when m changes or the current one is full."""

    def build_segment(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(chunks).sort_by("doc_id")
        return _Postings.of(rows["text"]).as_row(
            rows["m"][0].as_py(), rows["doc_id"].combine_chunks()
        )

    chunks, bytes_left = [], segment_bytes
    for batch in batches:
        strata = batch["m"].to_numpy()
        offsets = ragged.unpack(batch["text"])[1] + _DOCUMENT_BYTES * np.arange(
            len(batch) + 1
        )
        for start, end in pairwise(ragged.run_offsets(strata)):
            while start < end:
                if chunks and (
                    chunks[0]["m"][0].as_py() != strata[start]
                    or offsets[start + 1] - offsets[start] > bytes_left
                ):
                    yield build_segment(chunks)
                    chunks, bytes_left = [], segment_bytes
                stop = np.clip(
                    np.searchsorted(offsets, offsets[start] + bytes_left, "right") - 1,
                    start + 1,
                    end,
                )
                chunks.append(batch.slice(start, stop - start))
                start, bytes_left = stop, bytes_left - (offsets[stop] - offsets[start])
    if chunks:
        yield build_segment(chunks)


def _prune_segments(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each segment with its postings filtered to the query terms."""
    for segment in _Segment.each(batches):
        yield segment.only(segment.find(vocabulary.value)[1]).as_row(
            segment.m, segment.doc_ids
        )


def _idf_weights(pruned_segments: DataFrame, vocabulary: Broadcast) -> np.ndarray:
    """Compute the IDF of each vocabulary term. The total document count is aggregated as an extra, final term."""

    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(vocabulary.value) + 1, np.int64)
        for segment in _Segment.each(batches):
            term_ids = np.searchsorted(vocabulary.value, segment.postings.terms)
            doc_freqs[term_ids] += np.diff(segment.by_run[segment.by_term])
            doc_freqs[-1] += len(segment.doc_ids)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )

    totals = (
        pruned_segments.mapInArrow(count_docs, "term bigint, n bigint")
        .groupBy("term")
        .sum("n")
        .toArrow()
    )
    doc_freqs = np.zeros(len(vocabulary.value) + 1, np.int64)
    doc_freqs[totals[0].to_numpy()] = totals[1].to_numpy()
    return np.floor(
        _WEIGHT_UNITS * np.log((2 * doc_freqs[-1] + 2) / (2 * doc_freqs[:-1] + 1))
    ).astype(np.int64)


class _QueryBatch(NamedTuple):
    """A batch of queries: sorted query ids, each query's distinct terms and weights, and per-query offsets."""

    numbers: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def _search_segments(
    shared: Broadcast,
    floors: np.ndarray,
    k: int,
    max_visits: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield candidate hits that meet their query's threshold in `floors` and reach the task's running top k."""
    queries = _QueryBatch(*shared.value)
    segments = _Segment.each(batches)
    top_scores = np.repeat(floors[:, None], k, axis=1)
    while loaded := list(islice(segments, _SEGMENTS_PER_BATCH)):
        hits = []
        for query, bounds in enumerate(
            np.column_stack([segment.bounds(queries) for segment in loaded])
        ):
            term_slice = slice(queries.offsets[query], queries.offsets[query + 1])
            for i in np.argsort(-bounds)[:max_visits]:
                if bounds[i] < top_scores[query, 0]:
                    break
                scores = loaded[i].scores(
                    queries.terms[term_slice], queries.weights[term_slice]
                )
                if len(indices := np.flatnonzero(scores >= top_scores[query, 0])):
                    indices = indices[np.argsort(-scores[indices], kind="stable")[:k]]
                    top_scores[query] = np.sort(
                        np.concatenate((top_scores[query], scores[indices]))
                    )[-k:]
                    columns = (
                        np.full(len(indices), queries.numbers[query]),
                        loaded[i].doc_ids.take(indices),
                        scores[indices],
                    )
                    hits.append(
                        pa.record_batch(list(columns), ["query", "doc_id", "score"])
                    )
        if hits:
            yield from pa.Table.from_batches(hits).combine_chunks().to_batches()
