"""Exact substring deduplication: remove all substrings of a minimum length that occur more than once in a corpus.

A Burrows-Wheeler transform (BWT) of a whole corpus does not fit on one machine, so sliding windows of that length are
sharded by content. A window's *anchor* is its minimizer: the smallest hash among its substrings of a third of the
window length. Consecutive windows with the same anchor form a *piece*. Identical windows have the same anchor, so a
BWT over the pieces of a subset of anchors finds all duplicates of their windows (see `burrows_wheeler`).

An initial counting pass keeps the transforms small. Pieces whose anchor occurs once cannot contain duplicates and are
skipped, and identical pieces are collapsed into one weighted string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from shelfwise.llm import ragged
from shelfwise.llm.burrows_wheeler import repeated_windows
from shelfwise.llm.exchange import (
    BLOCK_BYTES,
    Counts,
    Keys,
    choose_num_partitions,
    cap_duplicates,
    with_corpus_counts,
)
from shelfwise.llm.hashing import GOLDEN_GAMMA, uint64_windows, mix
from shelfwise.llm.rows import (
    ROW_KEY_DDL,
    attach,
    keyed_texts,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from shelfwise.operators.skew import salted_join
from shelfwise.workspace import Scratch

# A mark is a range of window starts: candidate duplicates if `bytes` is null, otherwise a piece to verify.
_MARKS_SCHEMA = f"{ROW_KEY_DDL}, start int, end int, anchor bigint, weight int, frequent boolean, bytes binary"
# Chunk sizes that keep the working arrays in the CPU cache.
_SCAN_BYTES = 1 << 15
_TRANSFORM_BYTES = 1 << 17


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, max_anchor_pieces: int = 4096
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs elsewhere in the corpus.

    Adds `kept_bytes`, which may not be valid UTF-8, and `removed`, the maximal removed byte ranges as
    (start, end). All occurrences are removed, including overlapping ones, those within one text, and those in
    duplicate rows. Matches never span texts. Nothing is removed from null, empty or short texts.

    An anchor with more than `max_anchor_pieces` distinct pieces would overload one task. Its windows are instead spread
    over all tasks and compared by their own 128-bit hashes, so this threshold does not affect the result.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be 2 at least")
    with Scratch(docs.sparkSession, "repeats") as scratch:
        analyse = partial(
            _AnchorSpans, length=min_bytes, max_anchor_pieces=max_anchor_pieces
        )
        texts = cap_duplicates(keyed_texts(docs), copies=2)
        marks = scratch.store(
            with_corpus_counts(texts, analyse, _MARKS_SCHEMA, np.uint64, min_bytes / 6)
        )
        pieces = marks.filter(col("bytes").isNotNull())
        frequent = pieces.filter("frequent")
        hot_anchors = scratch.store(
            frequent.groupBy("anchor").count().filter(col("count") > max_anchor_pieces)
        )
        regular, skewed = (
            salted_join(frequent, hot_anchors, ["anchor"], how)
            for how in ("left_anti", "left_semi")
        )
        unique = _unique_windows_by_transform(
            pieces.filter("NOT frequent").unionByName(regular), min_bytes
        )
        unique = unique.unionByName(_unique_windows_by_hash(skewed, min_bytes))
        candidates = marks.filter(col("bytes").isNull()).select("row", "start", "end")
        ranges = candidates.withColumn("repeats", lit(True)).unionByName(
            unique.withColumn("repeats", lit(False))
        )
        marks_col = unique_column_name(docs, "_marks")
        marks_by_row = scratch.keep(
            ranges.groupBy("row").agg(
                collect_set(struct("start", "end", "repeats")).alias(marks_col)
            )
        )

    @arrow_udf("kept_bytes binary, removed array<struct<start int, end int>>")
    def remove_duplicates(texts: pa.Array, text_marks: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts, "marks": text_marks})
        return pa.concat_arrays(
            [
                _remove_duplicate_windows(chunk["text"], chunk["marks"], min_bytes)
                for chunk in ragged.slice_batches([batch])
            ]
        )

    return with_struct_fields(
        attach(docs, marks_by_row), remove_duplicates(text_or_empty(), marks_col)
    ).drop(marks_col)


class _AnchorSpans:
    """The pieces in a block of texts. `keys` holds the anchor occurrences, followed by the pieces' content hashes."""

    def __init__(self, rows: pa.Table, length: int, max_anchor_pieces: int):
        self.rows = rows["row"]
        self.length = length
        self.max_anchor_pieces = max_anchor_pieces
        self.data, self.offsets = ragged.unpack(rows["text"])
        self.starts, self.ends, self.anchors, occurrences = _split_by_anchor(
            self.data, self.offsets, length
        )
        view = memoryview(self.data)
        byte_ranges = zip(self.starts.tolist(), (self.ends + length - 1).tolist())
        digests = np.frombuffer(
            b"".join([xxhash.xxh3_128_digest(view[a:b]) for a, b in byte_ranges]),
            np.uint64,
        )
        self.anchor_keys, anchor_counts = np.unique(occurrences, return_counts=True)
        self.keys = Keys(
            routes=np.concatenate((self.anchor_keys, digests[0::2])),
            tags=np.concatenate((self.anchor_keys, digests[1::2])),
            weights=np.concatenate(
                (anchor_counts, np.ones(len(self.starts), np.int64))
            ),
        )

    def finish(self, counts: Counts) -> pa.Table:
        anchor_totals = counts.totals[np.searchsorted(self.anchor_keys, self.anchors)]
        piece_totals, is_representative = (
            values[len(self.anchor_keys) :] for values in counts
        )
        is_candidate = (anchor_totals > 1) | (piece_totals > 1)
        candidates = self._marks(
            *_merge_adjacent_ranges(self.starts[is_candidate], self.ends[is_candidate])
        )

        to_verify = is_representative & is_candidate
        sizes = (self.ends - self.starts)[to_verify] + self.length - 1
        pieces = self._marks(
            self.starts[to_verify],
            self.ends[to_verify],
            anchor=self.anchors[to_verify].view(np.int64),
            weight=np.minimum(piece_totals[to_verify], 2).astype(np.int32),
            frequent=anchor_totals[to_verify] > self.max_anchor_pieces,
            bytes=ragged.to_binary_array(
                self.data[ragged.concat_ranges(self.starts[to_verify], sizes)],
                ragged.offsets_of(sizes),
            ),
        )
        return pa.concat_tables([candidates, pieces], promote_options="default")

    def _marks(self, starts: np.ndarray, ends: np.ndarray, **extra_columns) -> pa.Table:
        text_indices = np.searchsorted(self.offsets, starts, "right") - 1
        start, end = (
            (positions - self.offsets[text_indices]).astype(np.int32)
            for positions in (starts, ends)
        )
        return pa.table(
            {
                "row": self.rows.take(text_indices),
                "start": start,
                "end": end,
                **extra_columns,
            }
        )


def _split_by_anchor(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the starts, ends and anchors of runs of windows sharing an anchor, plus the anchor occurrences to count.

    An anchor is counted once per piece, and a second time if it repeats within that piece, because the piece's
    windows may then be duplicates of each other.
    """
    ngram_size = max(length // 3, 1)
    ngrams_per_window = length - ngram_size + 1
    hashes, min_hashes = np.zeros((2, len(data)), np.uint64)
    for pos in range(0, len(data) - length + 1, _SCAN_BYTES):
        chunk = _ngram_hashes(data[pos : pos + _SCAN_BYTES + length - 1], ngram_size)
        hashes[pos : pos + len(chunk)] = chunk
        chunk = _sliding_reduce(chunk, ngrams_per_window, np.minimum)
        min_hashes[pos : pos + len(chunk)] = chunk

    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.union1d(
        ragged.run_offsets(min_hashes), np.concatenate((offsets, start_limits))
    )
    in_bounds = (
        boundaries[:-1]
        < start_limits[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
    )
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    # Periodic text has the same anchor throughout, so split long runs to cap each piece at two window lengths.
    n_parts = (ends - starts - 1) // ngrams_per_window + 1
    starts = np.repeat(starts, n_parts) + ngrams_per_window * ragged.concat_ranges(
        np.zeros_like(starts), n_parts
    )
    ends = np.minimum(np.repeat(ends, n_parts), starts + ngrams_per_window)

    anchors = min_hashes[starts]
    has_repeat = np.zeros(len(starts), bool)
    ngram_counts = ends - starts + ngrams_per_window - 1
    for first, last in pairwise(ragged.run_offsets(starts // _SCAN_BYTES)):
        chunk = slice(first, last)
        is_anchor = hashes[
            ragged.concat_ranges(starts[chunk], ngram_counts[chunk])
        ] == np.repeat(anchors[chunk], ngram_counts[chunk])
        has_repeat[chunk] = (
            np.diff(
                np.searchsorted(
                    np.flatnonzero(is_anchor), ragged.offsets_of(ngram_counts[chunk])
                )
            )
            > 1
        )
    anchors = mix(anchors)
    return starts, ends, anchors, np.concatenate((anchors, anchors[has_repeat]))


def _ngram_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every complete n-gram of `ngram_size` bytes."""

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ((left ^ left >> 29) * GOLDEN_GAMMA + right) * GOLDEN_GAMMA

    if ngram_size < 8:
        return _sliding_reduce(
            data.astype(np.uint64) * GOLDEN_GAMMA, ngram_size, combine
        )
    return _sliding_reduce(
        uint64_windows(data)[: len(data) - 7] * GOLDEN_GAMMA,
        ngram_size,
        combine,
        covered=8,
    )


def _sliding_reduce(
    values: np.ndarray, width: int, combine, covered: int = 1
) -> np.ndarray:
    """Reduce sliding windows of `width` positions by doubling. Each input value aggregates `covered` positions."""
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _merge_adjacent_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent ranges. The input must be sorted in ascending order."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _unique_windows_by_transform(pieces: DataFrame, length: int) -> DataFrame:
    """Return (row, start, end) ranges of the windows that occur once, using one BWT per small batch of anchors."""

    def iter_unique_windows(shard: pa.Table) -> Iterator[pa.Table]:
        anchor_offsets = ragged.run_offsets(shard["anchor"].to_numpy())
        byte_offsets = ragged.unpack(shard["bytes"])[1][anchor_offsets[:-1]]
        for first, last in pairwise(
            anchor_offsets[ragged.run_offsets(byte_offsets // _TRANSFORM_BYTES)]
        ):
            batch = shard.slice(first, last - first)
            data, offsets = ragged.unpack(batch["bytes"])
            is_unique = ~repeated_windows(
                data, offsets, batch["weight"].to_numpy(), length
            )
            starts, ends = ragged.true_runs(is_unique, offsets)
            piece_indices = np.searchsorted(offsets, starts, "right") - 1
            shift = batch["start"].to_numpy()[piece_indices] - offsets[piece_indices]
            starts = starts + shift
            ends = np.minimum(ends + shift, batch["end"].to_numpy()[piece_indices])
            ranges = {
                "row": batch["row"].take(piece_indices),
                "start": starts.astype(np.int32),
                "end": ends.astype(np.int32),
            }
            yield pa.table(ranges).filter(starts < ends)

    def find_unique_windows(shard: pa.Table) -> pa.Table:
        return pa.concat_tables(iter_unique_windows(shard.sort_by("anchor")))

    total_bytes = pieces.agg(F.sum(col("end") - col("start") + length)).first()[0] or 0
    shard = pmod(
        "anchor",
        lit(choose_num_partitions(pieces.sparkSession, total_bytes, BLOCK_BYTES // 4)),
    )
    return (
        pieces.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(find_unique_windows, f"{ROW_KEY_DDL}, start int, end int")
    )


def _unique_windows_by_hash(pieces: DataFrame, length: int) -> DataFrame:
    """Return (row, start, end) ranges of the windows that occur once, grouping by window hash. Used for hot anchors."""
    windows = pieces.withColumn("at", explode(sequence("start", col("end") - 1)))
    content = substring("bytes", col("at") - col("start") + 1, length)
    totals = windows.groupBy(xxhash64(content), xxhash64(lit(1), content)).agg(
        F.sum("weight").alias("weight"),
        F.min("row.doc_id").alias("doc_id"),
        F.min("row.text_hash").alias("text_hash"),
        F.min("at").alias("start"),
    )
    row = struct("doc_id", "text_hash").alias("row")
    return totals.filter("weight = 1").select(
        row, "start", (col("start") + 1).alias("end")
    )


def _remove_duplicate_windows(
    texts: pa.Array, marks: pa.ListArray, length: int
) -> pa.StructArray:
    """Remove the candidate windows that were not verified as unique."""
    data, offsets = ragged.unpack(texts)
    starts, ends, repeat_flags = (
        field.to_numpy(zero_copy_only=False) for field in marks.flatten().flatten()
    )
    text_starts = np.repeat(offsets[:-1], marks.value_lengths().fill_null(0).to_numpy())
    to_remove = np.zeros(len(data), bool)
    for flag in (True, False):
        mask = repeat_flags == flag
        to_remove[
            ragged.concat_ranges((text_starts + starts)[mask], (ends - starts)[mask])
        ] = flag
    _, run_ends = ragged.true_runs(to_remove, offsets)
    # Extend each run to cover its last window, stopping at the next run's end so that overlaps are marked once.
    to_remove[
        ragged.concat_ranges(
            run_ends, np.minimum(np.diff(run_ends, append=len(data)), length - 1)
        )
    ] = True

    starts, ends = ragged.true_runs(to_remove, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [(pos - text_starts).astype(np.int32) for pos in (starts, ends)],
        ["start", "end"],
    )
    kept_bytes = ragged.to_binary_array(
        data[~to_remove], offsets - ragged.offsets_of(ends - starts)[span_offsets]
    )
    return pa.StructArray.from_arrays(
        [kept_bytes, ragged.to_list_array(spans, span_offsets)],
        ["kept_bytes", "removed"],
    )
