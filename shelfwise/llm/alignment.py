"""Token alignment between two tokenizers, A and B, for uses such as cross-tokenizer distillation.

The cumulative sum of token lengths gives each token's end offset in bytes. A hash table from B's end offsets to its
token indexes is probed with A's end offsets. The shared offsets, which are already sorted, split both id lists into
groups that cover the same bytes. Within a group, every A token is linked to every B token.

    aligned = materialize(align_tokens(docs, a, b), "aligned")
    counts = count_links(aligned)        # which B tokens correspond to each A token
    scored = score_links(aligned, counts)

An `alignment` is a struct of two packed lists, `a` and `b`. Decode it with `get_token_groups` or `format_alignment`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    inline,
    length,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    try_validate_utf8,
)

from shelfwise.llm import ragged
from shelfwise.llm.rows import (
    restore_columns,
    stash_columns,
    text_or_empty,
    with_struct_fields,
)
from shelfwise.llm.vocabularies import BatchEncoder, EncodedBatch, Vocabulary
from shelfwise.workspace import Scratch

_SIZES = ("n_a", "n_b", "n_groups", "n_links")
# Bits per id when a pair is packed into one integer. The higher bits hold the text's index within its batch.
_ID_BITS = 22
_PAIR_MASK = (1 << 2 * _ID_BITS) - 1
# A group with more links than this is expanded over its distinct ids, since it may span an entire repetitive text.
_SMALL_GROUP = 1024
# Number of pairs a task buffers before emitting partial counts.
_PAIRS_PER_BATCH = 2_000_000


def align_tokens(docs: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Add the `alignment` of each text, tokenized with a leading space, and its token, group and link counts.

    The counts are `n_a`, `n_b`, `n_groups` and `n_links`. A text yields no tokens if it is null, empty or invalid
    UTF-8, or if either tokenization does not round-trip to the original bytes. No shuffle is required. Each text is
    aligned in one piece, with peak memory of about 100 times its size.
    """
    broadcast_vocabs = docs.sparkSession.sparkContext.broadcast([a.content, b.content])

    @arrow_udf(
        f"alignment struct<a binary, b binary>, {', '.join(f'{name} bigint' for name in _SIZES)}"
    )
    def align_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BatchEncoder(
            [Vocabulary(content) for content in broadcast_vocabs.value]
        )
        for texts in batches:
            yield _apply_in_slices(
                lambda chunk: _align(*encoder.encode(chunk)), texts, texts
            )
        # The worker is reused by later stages, and Arrow would otherwise retain the memory of the encoder's words.
        del encoder
        pa.default_memory_pool().release_unused()

    return with_struct_fields(docs, align_batches(try_validate_utf8(text_or_empty())))


def get_token_groups(alignment: Column | str) -> Column:
    """Return an alignment's token groups in order, as an array of (a_ids, b_ids)."""

    def decode_chunk(chunk: pa.Array) -> pa.Array:
        sides = _AlignmentSide.both(chunk)
        ids = [
            ragged.to_list_array(side.ids.astype(np.int32), side.by_group)
            for side in sides
        ]
        return ragged.to_list_array(
            pa.StructArray.from_arrays(ids, ["a_ids", "b_ids"]),
            sides[0].groups_by_text(),
        )

    @arrow_udf("array<struct<a_ids array<int>, b_ids array<int>>>")
    def decode_groups(alignments: pa.Array) -> pa.Array:
        return _apply_in_slices(decode_chunk, alignments, alignments.field("a"))

    return decode_groups(alignment)


def format_alignment(alignment: Column | str) -> Column:
    """Format an alignment's groups as a string such as `1,2|7;3|8,9`, or an empty string if it has no tokens."""
    formatter = _AlignmentFormatter()

    # Use the same UDF type as `score_links` so that both can run in one Python worker.
    @arrow_udf("string")
    def format_batch(alignments: pa.Array) -> pa.Array:
        return _apply_in_slices(formatter, alignments, alignments.field("a"))

    return format_batch(alignment)


def count_links(aligned: DataFrame) -> DataFrame:
    """Return (a_id, b_id, n_docs, is_best) for each linked id pair. Duplicate rows each count toward `n_docs`.

    `is_best` flags the pairs with the highest count for their A id, including ties. Counts are pre-aggregated
    map-side, so even a pair that occurs in every document is shuffled only a few times per task.
    """

    def count_pairs(pairs: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(_count_values(np.concatenate(pairs))), ["pair", "n"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in ragged.slice_batches(batches, "a"):
            buffer.append(_links(batch.to_struct_array()).pairs)
            if sum(map(len, buffer)) >= _PAIRS_PER_BATCH:
                yield count_pairs(buffer)
                buffer = []
        if buffer:
            yield count_pairs(buffer)

    counts = (
        aligned.select("alignment.*")
        .mapInArrow(count_partition, "pair bigint, n bigint")
        .groupBy("pair")
        .sum("n")
    )
    ids = shiftright("pair", _ID_BITS).cast("int"), (
        col("pair") % (1 << _ID_BITS)
    ).cast("int")
    counts = counts.select(*ids, "sum(n)").toDF("a_id", "b_id", "n_docs")
    # Window partitions are bounded: each A id has at most one row per B id.
    is_best = col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id"))
    with Scratch(aligned.sparkSession, "link-counts") as scratch:
        return scratch.keep(counts.withColumn("is_best", is_best))


def score_links(
    aligned: DataFrame, counts: DataFrame, max_broadcast_pairs: int = 4_000_000
) -> DataFrame:
    """Replace `alignment` with `n_best` (number of `is_best` links) and `count_sum` (sum of all links' pair counts).

    Pairs missing from `counts` contribute zero. The most frequent pairs are broadcast, at 16 bytes each, and the rest
    are joined, which keeps the join small and free of hot keys. `max_broadcast_pairs` does not affect the result.
    """
    spark = aligned.sparkSession
    pair = (shiftleft(col("a_id").cast("bigint"), _ID_BITS) + col("b_id")).alias("pair")
    ratings = counts.select(
        pair, (2 * col("n_docs") + col("is_best").cast("int")).alias("rating")
    )
    is_frequent = col("rating") >= _min_broadcast_rating(ratings, max_broadcast_pairs)
    frequent_pairs = ratings.filter(is_frequent).toArrow().sort_by("pair")
    broadcast_ratings = spark.sparkContext.broadcast(
        [
            np.append(column.to_numpy(), _PAIR_MASK + 1)
            for column in frequent_pairs.columns
        ]
    )

    @arrow_udf(
        "n_best bigint, count_sum bigint, rare array<struct<pair bigint, repeats bigint>>"
    )
    def score_frequent_pairs(alignments: pa.Array) -> pa.Array:
        return _apply_in_slices(
            lambda chunk: _score_known_pairs(_links(chunk), *broadcast_ratings.value),
            alignments,
            alignments.field("a"),
        )

    docs = aligned.withColumn("alignment", score_frequent_pairs("alignment"))
    with Scratch(spark, "link-scores") as scratch:
        partial_scores = scratch.store(
            stash_columns(
                docs, "alignment.*", monotonically_increasing_id().alias("place")
            )
        )
        broadcast_ratings.destroy()
        rare_links = partial_scores.select("place", inline("rare")).join(
            ratings.filter(~is_frequent), "pair"
        )
        rare_scores = rare_links.groupBy("place").agg(
            expr("sum(repeats * (rating % 2)) AS more_best"),
            expr("sum(repeats * (rating DIV 2)) AS more_count"),
        )
        totals = {
            "n_best": "n_best + zeroifnull(more_best)",
            "count_sum": "count_sum + zeroifnull(more_count)",
        }
        scored = partial_scores.join(rare_scores, "place", "left").withColumns(
            {name: expr(sql) for name, sql in totals.items()}
        )
        return scratch.keep(restore_columns(docs, scored, *totals).drop("alignment"))


def _min_broadcast_rating(ratings: DataFrame, max_pairs: int) -> int:
    """Return the smallest power of two with at most `max_pairs` ratings at or above it."""
    n_pairs = 0
    for n_bits, count in sorted(
        ratings.groupBy(length(F.bin("rating"))).count().collect(), reverse=True
    ):
        n_pairs += count
        if n_pairs > max_pairs:
            return 1 << n_bits
    return 1


def _apply_in_slices(
    func: Callable[[pa.Array], pa.Array], values: pa.Array, size_by: pa.Array
) -> pa.Array:
    chunks = ragged.slice_batches([pa.record_batch({"value": values, "text": size_by})])
    return pa.concat_arrays([func(chunk["value"]) for chunk in chunks])


def _align(a: EncodedBatch, b: EncodedBatch) -> pa.Array:
    """Align on batch-wide end offsets. Both sides cover each text's bytes, so groups never cross text boundaries."""
    index_in_b = pc.index_in(np.cumsum(a.lengths), pa.array(np.cumsum(b.lengths)))
    group_ends = (
        pc.indices_nonzero(index_in_b.is_valid()).to_numpy().view(np.int64),
        index_in_b.drop_null().to_numpy(),
    )
    packed = []
    for side, end_indices in zip((a, b), group_ends):
        flagged_ids = side.ids << 1
        flagged_ids[end_indices] += 1
        packed.append(ragged.to_binary_array(flagged_ids, side.offsets))
    text_offsets = np.searchsorted(group_ends[0], a.offsets)
    n_links = ragged.segment_sums(
        np.diff(group_ends[0], prepend=-1) * np.diff(group_ends[1], prepend=-1),
        text_offsets,
    )
    sizes = np.diff(a.offsets), np.diff(b.offsets), np.diff(text_offsets), n_links
    return pa.StructArray.from_arrays(
        [pa.StructArray.from_arrays(packed, ["a", "b"]), *sizes], ["alignment", *_SIZES]
    )


class _AlignmentSide(NamedTuple):
    """One side of a batch of alignments. Tokens are packed as `id << 1`, with the low bit marking a group's end."""

    ids: np.ndarray
    by_group: np.ndarray
    by_text: np.ndarray

    @classmethod
    def both(cls, alignments: pa.Array) -> list[_AlignmentSide]:
        sides = (ragged.unpack(alignments.field(name), np.int32) for name in "ab")
        return [
            cls(
                flagged_ids >> 1,
                np.flatnonzero(
                    np.concatenate(([True], (flagged_ids & 1).astype(bool)))
                ),
                text_offsets,
            )
            for flagged_ids, text_offsets in sides
        ]

    def groups_by_text(self) -> np.ndarray:
        return np.searchsorted(self.by_group, self.by_text)


class _Links(NamedTuple):
    """The distinct id pairs of each text, the link count of each pair, and the offsets of each text's pairs."""

    pairs: np.ndarray
    repeats: np.ndarray
    offsets: np.ndarray


def _links(alignments: pa.Array) -> _Links:
    a, b = _AlignmentSide.both(alignments)
    text_prefixes = np.arange(len(a.by_text)) << 2 * _ID_BITS
    a_keys = np.repeat(text_prefixes[:-1], np.diff(a.by_text)) + (
        a.ids.astype(np.int64) << _ID_BITS
    )
    a_sizes = np.diff(a.by_group)
    b_sizes = np.diff(b.by_group)
    is_small = a_sizes * b_sizes <= _SMALL_GROUP
    fanout = np.repeat(b_sizes * is_small, a_sizes)
    b_indices = ragged.concat_ranges(np.repeat(b.by_group[:-1], a_sizes), fanout)
    keys, counts = _count_values(np.repeat(a_keys, fanout) + b.ids[b_indices])
    if not is_small.all():
        partial_counts = [(keys, counts)]
        for group in np.flatnonzero(~is_small):
            a_unique, a_counts = _count_values(
                a_keys[a.by_group[group] : a.by_group[group + 1]]
            )
            b_unique, b_counts = _count_values(
                b.ids[b.by_group[group] : b.by_group[group + 1]]
            )
            partial_counts.append(
                (
                    np.add.outer(a_unique, b_unique).ravel(),
                    np.outer(a_counts, b_counts).ravel(),
                )
            )
        keys, counts = map(np.concatenate, zip(*partial_counts))
        order = np.argsort(keys)
        run_offsets = ragged.run_offsets(keys[order])
        keys = keys[order[run_offsets[:-1]]]
        counts = ragged.segment_sums(counts[order], run_offsets)
    return _Links(keys & _PAIR_MASK, counts, np.searchsorted(keys, text_prefixes))


def _count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sorted_values = np.sort(values)
    run_offsets = ragged.run_offsets(sorted_values)
    return sorted_values[run_offsets[:-1]], np.diff(run_offsets)


def _score_known_pairs(
    links: _Links, pairs: np.ndarray, ratings: np.ndarray
) -> pa.Array:
    """Return each text's scores and unmatched links. `pairs` must be sorted and end in a sentinel above any pair."""
    indices = np.searchsorted(pairs, links.pairs)
    is_rare = pairs[indices] != links.pairs
    ratings = np.where(is_rare, 0, ratings[indices])
    sums = [
        ragged.segment_sums(links.repeats * values, links.offsets)
        for values in (ratings & 1, ratings >> 1)
    ]
    rare_links = pa.StructArray.from_arrays(
        [links.pairs[is_rare], links.repeats[is_rare]], ["pair", "repeats"]
    )
    rare_links = ragged.to_list_array(
        rare_links, np.searchsorted(np.flatnonzero(is_rare), links.offsets)
    )
    return pa.StructArray.from_arrays(
        [*sums, rare_links], ["n_best", "count_sum", "rare"]
    )


class _AlignmentFormatter:
    """Formats alignments as strings using a lookup table of every id and delimiter combination."""

    MARKS = (",", "|", ";", "")

    def __init__(self):
        self._table = pa.array([], pa.string())

    def __call__(self, alignments: pa.Array) -> pa.Array:
        a, b = _AlignmentSide.both(alignments)
        a_entries = a.ids * len(self.MARKS)
        b_entries = b.ids * len(self.MARKS)
        a_entries[a.by_group[1:] - 1] += self.MARKS.index("|")
        b_entries[b.by_group[1:] - 1] += self.MARKS.index(";")
        b_entries[b.by_text[1:][np.diff(b.by_text) > 0] - 1] += 1

        sizes = np.column_stack((np.diff(a.by_group), np.diff(b.by_group)))
        from_a = np.repeat(np.tile([True, False], len(sizes)), sizes.ravel())
        entries = np.empty(len(from_a), np.int32)
        entries[np.flatnonzero(from_a)], entries[np.flatnonzero(~from_a)] = (
            a_entries,
            b_entries,
        )
        if (max_entry := int(entries.max(initial=0))) >= len(self._table):
            ids = range(1 << (max_entry // len(self.MARKS)).bit_length())
            self._table = pa.array(
                [
                    f"{token_id}{delimiter}"
                    for token_id in ids
                    for delimiter in self.MARKS
                ]
            )
        data, entry_offsets = ragged.unpack(self._table.take(entries))
        return ragged.to_binary_array(data, entry_offsets[a.by_text + b.by_text]).view(
            pa.string()
        )
