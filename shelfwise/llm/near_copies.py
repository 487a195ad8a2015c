"""Near-duplicate detection using an exact Jaccard similarity join on word shingles with multiple prefix filters.

Under any global token ordering, two sufficiently similar sets share a token in their prefixes. Candidate pairs
are generated from the rarest-first ordering and must also pass prefix filters under further, independent orderings
before verification (Rong et al., 2013, "Efficient and scalable processing of string similarity join").

Identical sets collapse into one vertex. `find_similar_pairs` returns every edge between distinct sets.
`find_near_duplicate_groups` needs only connected components, so it never enumerates all pairs in a group. It first
pairs each prefix token's sets with a single pivot set, which connects most of a group. The remaining candidates
are generated only across different components, so no edge that affects connectivity is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfwise.llm import ragged
from shelfwise.llm.components import merge_connected_labels
from shelfwise.llm.exchange import Counts, Keys, cap_duplicates, with_corpus_counts
from shelfwise.llm.hashing import GOLDEN_GAMMA, hash_windows, mix, split_words
from shelfwise.llm.rows import (
    ROW_KEY_DDL,
    attach_salted,
    keyed_texts,
    restore_columns,
    row_key,
    stash_columns,
    without,
)
from shelfwise.operators.skew import HotKeys, salted_join
from shelfwise.workspace import Scratch, materialize

_SETS_SCHEMA = (
    f"{ROW_KEY_DDL}, size int, print_high bigint, print_low bigint, shared binary"
)
_FINGERPRINT_COLUMNS = ["print_high", "print_low"]
_POSTING_COLUMNS = ("set", "size", "rest")


class SimilarityJoinResult(NamedTuple):
    """The result of a similarity join. Texts with identical shingle sets form a class, identified by its lowest id.

    pairs:   (class_id, other_class_id, similarity), one row per pair of similar classes, with the lower id first.
    members: (doc_id, n_shingles, class_id) for every input row.
    """

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5, n_orders: int = 3
) -> SimilarityJoinResult:
    """Return all pairs of distinct shingle sets with a Jaccard similarity of at least `threshold`.

    Shingling and the handling of null or blank texts match `find_near_duplicate_groups`.

    Exact duplicates add no pairs, but n mutually similar texts produce n * (n - 1) / 2. For deduplication,
    use `find_near_duplicate_groups`, which scales linearly on such a group.
    """
    ratio = _validated_threshold(threshold, shingle_words, n_orders)
    with Scratch(docs.sparkSession, "similar-pairs") as scratch:
        corpus = _Corpus(docs, ratio, shingle_words, scratch)
        pairs = edges = _SimilarityJoin(
            corpus.sets, ratio, n_orders, scratch
        ).all_links()
        for side in "ab":
            ids = corpus.sets.select("set", "first.row.doc_id").toDF(side, f"{side}_id")
            pairs = salted_join(pairs, ids, [side], keys_from=edges)
        lower_id, higher_id = (array_sort(array("a_id", "b_id"))[i] for i in (0, 1))
        members = corpus.members(corpus.sets.withColumn("leader", col("first.row")))
        return SimilarityJoinResult(
            scratch.keep(
                pairs.select(
                    lower_id.alias("class_id"),
                    higher_id.alias("other_class_id"),
                    "similarity",
                )
            ),
            scratch.keep(
                members.select(
                    "row.doc_id", "n_shingles", col("leader.doc_id").alias("class_id")
                )
            ),
        )


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5, n_orders: int = 3
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, is_first, row) for every row of `docs`.

    Each text becomes a set of 64-bit hashes of its `shingle_words`-word shingles, with ASCII letters lowercased;
    a shorter text is a single shingle. Two texts match when the Jaccard similarity of their sets is at least
    `threshold`. `component_id` is the lowest id in the connected component (null only if all ids are null), and
    `is_first` flags that row and its exact duplicates. A null or blank text has no shingles and matches nothing.
    """
    ratio = _validated_threshold(threshold, shingle_words, n_orders)
    with Scratch(docs.sparkSession, "near-copies") as scratch:
        corpus = _Corpus(docs, ratio, shingle_words, scratch)
        labels = _SimilarityJoin(corpus.sets, ratio, n_orders, scratch).components()
        labelled = scratch.store(
            corpus.sets.select("set", "first", *_FINGERPRINT_COLUMNS).join(
                labels, "set"
            )
        )
        representatives = scratch.store(
            labelled.groupBy("label").agg(F.min("first")["row"].alias("leader"))
        )
        return scratch.keep(
            corpus.members(salted_join(labelled, representatives, ["label"])).select(
                "row.doc_id",
                "n_shingles",
                col("leader.doc_id").alias("component_id"),
                (col("row") == col("leader")).alias("is_first"),
                "row",
            )
        )


def label_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Add the `n_shingles`, `component_id` and `is_first` columns from `find_near_duplicate_groups` to `docs`."""
    groups = find_near_duplicate_groups(docs, **options)
    return attach_salted(docs, groups.drop("doc_id").distinct(), rows_from=groups)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one row per near-duplicate group: the one with the lowest id."""
    key_counts = (
        find_near_duplicate_groups(docs, **options).groupBy("row", "is_first").count()
    )
    duplicate_keys = materialize(
        key_counts.filter("count > 1 OR NOT is_first"), "doubled-rows"
    )
    tied_keys = duplicate_keys.filter("is_first").select("row")
    if tied_keys.isEmpty():
        return without(docs, duplicate_keys)
    rows = stash_columns(
        docs, row_key().alias("row"), spark_partition_id().alias("origin")
    )
    doc_cols = rows.drop("row", "origin").columns
    # Rows with the same id and text may differ in other columns, so break ties on a hash of all columns.
    first = min_by(
        struct(*doc_cols), xxhash64(*(col(name).cast("string") for name in doc_cols))
    ).alias("first")
    deduplicated = (
        salted_join(rows, tied_keys, ["row"], "left_semi", spread_by=["origin"])
        .groupBy("row")
        .agg(first)
    )
    return without(docs, duplicate_keys).union(
        restore_columns(docs, deduplicated.select("first.*"))
    )


def _validated_threshold(
    threshold: float, shingle_words: int, n_orders: int
) -> Fraction:
    if not 0 < threshold <= 1 or shingle_words < 1 or n_orders < 1:
        raise ValueError(
            "the threshold must be in (0, 1], and shingle_words and n_orders positive"
        )
    return Fraction(str(threshold)).limit_denominator(10**6)


class _Corpus:
    """A corpus's shingled `rows` and the distinct `sets` that could have a match, each with its `first` row."""

    def __init__(
        self, docs: DataFrame, ratio: Fraction, shingle_words: int, scratch: Scratch
    ):
        self.texts = keyed_texts(docs)
        self.scratch = scratch
        self.thinned = cap_duplicates(self.texts)
        shingler = partial(_Shingles, width=shingle_words, ratio=ratio)
        self.rows = scratch.store(
            with_corpus_counts(
                self.thinned, shingler, _SETS_SCHEMA, np.uint32, bytes_per_key=6
            )
        )
        self.linkable = self.rows.filter(col("print_high").isNotNull())
        # Sort null ids last.
        first = F.min(struct(col("row.doc_id").isNull(), "row")).alias("first")
        distinct = self.linkable.groupBy(*_FINGERPRINT_COLUMNS, "size").agg(
            first, F.first("shared").alias("shared")
        )
        self.sets = scratch.store(
            distinct.withColumn("set", monotonically_increasing_id())
        )

    def members(self, sets_with_leaders: DataFrame) -> DataFrame:
        """Return (row, n_shingles, leader) for every document.

        `leader` is the representative row assigned to the document's set. An unmatched row represents itself.
        """
        leaders = self.scratch.store(
            sets_with_leaders.select(*_FINGERPRINT_COLUMNS, "leader")
        )
        matched = salted_join(
            self.linkable.drop("shared"),
            leaders,
            _FINGERPRINT_COLUMNS,
            spread_by=["row"],
        )
        unmatched = (
            self.rows.filter(col("print_high").isNull())
            .drop("shared")
            .withColumn("leader", col("row"))
        )
        members = matched.unionByName(unmatched).select(
            "row", col("size").cast("bigint").alias("n_shingles"), "leader"
        )
        if self.thinned is self.texts:
            return members
        all_rows = self.scratch.store(
            self.texts.select("row", monotonically_increasing_id().alias("place"))
        )
        return salted_join(
            all_rows, self.scratch.store(members), ["row"], spread_by=["place"]
        ).drop("place")


def _min_overlap(size: np.ndarray, ratio: Fraction) -> np.ndarray:
    """Return the minimum number of tokens a set of this size must share with any matching set."""
    return (size * ratio.numerator + ratio.denominator - 1) // ratio.denominator


class _Shingles:
    """The shingle sets of a block of texts.

    Shards count shingles by a truncated hash. A collision can only overestimate a shingle's frequency, and does
    so equally for all texts, so the ordering stays globally consistent.
    """

    def __init__(self, rows: pa.Table, width: int, ratio: Fraction):
        self.rows, self.ratio = rows["row"], ratio
        words = split_words(rows["text"])
        n_words = np.diff(words.offsets)
        # Zero-pad each text so that a short text's only shingle does not run into the next text.
        padded = np.insert(words.hashes, np.repeat(words.offsets[1:], width - 1), 0)
        n_windows = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
        starts = ragged.offsets_of(n_words + width - 1)[:-1]
        shingles = hash_windows(padded, width)[ragged.concat_ranges(starts, n_windows)]
        offsets = ragged.offsets_of(n_windows)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_distinct = np.ones(len(shingles) + 1, bool)
        is_distinct[1:-1] = shingles[1:] != shingles[:-1]
        is_distinct[offsets] = True
        self.shingles = shingles[is_distinct[:-1]]
        self.sizes = ragged.segment_sums(is_distinct, offsets)
        self.keys = Keys(self.shingles, self.shingles)

    def finish(self, counts: Counts) -> pa.Table:
        """Return each text's set size and, if it could match, its fingerprint and shared shingles, rarest first."""
        offsets = ragged.offsets_of(self.sizes)
        is_shared = counts.totals > 1
        n_shared = ragged.segment_sums(is_shared, offsets)
        can_match = (n_shared > 0) & (n_shared >= _min_overlap(self.sizes, self.ratio))
        shingle_mask = np.repeat(can_match, self.sizes)
        shingles, text_offsets = self.shingles[shingle_mask], ragged.offsets_of(
            self.sizes * can_match
        )
        fingerprints = {
            name: pa.array(
                ragged.segment_sums(hashes, text_offsets).view(np.int64),
                mask=~can_match,
            )
            for name, hashes in zip(_FINGERPRINT_COLUMNS, (shingles, mix(shingles)))
        }
        text_offsets, shingle_mask = (
            ragged.offsets_of(n_shared * can_match),
            shingle_mask & is_shared,
        )
        order = np.argsort(
            ragged.segment_ids(text_offsets) << 32 | counts.totals[shingle_mask],
            kind="stable",
        )
        shared = ragged.to_binary_array(
            self.shingles[shingle_mask][order], text_offsets
        )
        return pa.table(
            {
                "row": self.rows,
                "size": self.sizes.astype(np.int32),
                **fingerprints,
                "shared": shared,
            }
        )


class _SimilarityJoin:
    """A self-join of distinct sets (set, size, shared). Tokens unique to one set sort first in every ordering."""

    def __init__(
        self, sets: DataFrame, ratio: Fraction, n_orders: int, scratch: Scratch
    ):
        self.sets = sets.select("set", "size", "shared")
        self.ratio = ratio
        self.n_orders = n_orders
        self.scratch = scratch

    def components(self) -> DataFrame:
        """Return (set, label), where sets in the same connected component share a label."""
        store, (postings, hot_keys) = self.scratch.store, self._postings()
        pivot_edges = self._links(store(self._with_pivots(postings, hot_keys)))
        labels = merge_connected_labels(
            self.sets.select("set", col("set").alias("label")),
            pivot_edges,
            self.scratch,
        )
        cross_edges = self._links(
            store(self._across_groups(store(postings.join(labels, "set")), hot_keys))
        )
        return merge_connected_labels(
            labels,
            cross_edges.select("label", "other_label").toDF("a", "b"),
            self.scratch,
        )

    def all_links(self) -> DataFrame:
        """Return (a, b, similarity), one row per pair of matching sets."""
        postings, hot_keys = self._postings()
        pairs = self._across_groups(postings.withColumn("label", col("set")), hot_keys)
        return self._links(
            self.scratch.store(
                pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
            )
        )

    def _postings(self) -> tuple[DataFrame, HotKeys]:
        """Materialize the inverted index of rarest-first prefixes and return it with its hot keys."""
        schema = "token bigint, set bigint, size bigint, rest bigint"
        postings = self.scratch.store(
            self.sets.mapInArrow(partial(_prefix_postings, ratio=self.ratio), schema)
        )
        return postings, HotKeys.find(postings, ["token"])

    def _with_pivots(self, postings: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Pair each token's sets with its pivot: the set in which the token appears earliest relative to set size."""
        pivot = F.max(struct(col("rest") / col("size"), *_POSTING_COLUMNS)).alias(
            "pivot"
        )
        pivots = (
            postings.groupBy("token").agg(pivot, count("*").alias("n")).filter("n > 1")
        )
        pivots = pivots.select(
            "token",
            *(col("pivot")[name].alias(f"other_{name}") for name in _POSTING_COLUMNS),
        )
        return self._candidates(
            hot_keys.join(postings, pivots, ["token"]).filter("set != other_set")
        )

    def _across_groups(self, postings: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Return all candidate pairs with different labels. A token's largest group is never joined to itself.

        In a matching pair, the smaller set has an `early` posting for a shared token: enough tokens remain to
        match a set of its own size. Pairs of two late postings, such as those from texts that only share a long
        passage, can therefore be pruned.
        """
        postings = postings.withColumn(
            "early", self._suffices(col("rest"), 2 * col("size"))
        )
        min_early_size = F.min(when(col("early"), col("size"))).alias("smallest")
        groups = (
            postings.groupBy("token", "label")
            .agg(count("*").alias("n"), min_early_size)
            .groupBy("token")
        )
        largest_group = F.max(struct("n", "label"))["label"].alias("main")
        tokens = groups.agg(
            largest_group,
            F.min("smallest").alias("smallest"),
            count("*").alias("n_groups"),
        )
        cross_group = hot_keys.join(
            postings,
            self.scratch.store(tokens.filter("n_groups > 1").dropna()),
            ["token"],
        )
        eligible = self.scratch.store(
            cross_group.filter(
                self._suffices(col("rest"), col("size") + col("smallest"))
            )
        )

        partner_early = explode(array_distinct(array(lit(True), ~col("early")))).alias(
            "partner_early"
        )
        other_cols = (
            col(name).alias(f"other_{name}") for name in (*_POSTING_COLUMNS, "label")
        )
        joined = hot_keys.join(
            eligible,
            eligible.filter("label != main").select(
                "token", partner_early, *other_cols
            ),
            ["token"],
        )
        cross_group_pairs = joined.filter(
            "early = partner_early AND (label = main OR label < other_label)"
        )
        return self._candidates(cross_group_pairs, "label", "other_label")

    def _candidates(self, pairs: DataFrame, *extra_cols: str) -> DataFrame:
        """Apply the positional filter: return distinct pairs (a, b) with enough tokens from their shared token on."""
        can_match = self._suffices(
            least("rest", "other_rest"), col("size") + col("other_size")
        )
        return (
            pairs.filter(can_match)
            .select(col("set").alias("a"), col("other_set").alias("b"), *extra_cols)
            .distinct()
        )

    def _suffices(self, overlap: Column, size_sum: Column) -> Column:
        return (
            overlap * (self.ratio.numerator + self.ratio.denominator)
            >= size_sum * self.ratio.numerator
        )

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Return the candidates that pass the remaining prefix filters and verification, with their `similarity`."""
        joined = pairs
        for side in "ab":
            joined = salted_join(
                joined,
                self.sets.toDF(side, f"{side}_size", f"{side}_shared"),
                [side],
                keys_from=pairs,
            )
        verify = partial(_verify_candidates, pairs.columns, self.ratio, self.n_orders)
        # Materialize so that the next step does not start a second Python worker in each of these tasks.
        return self.scratch.store(
            joined.mapInArrow(
                verify, StructType([*pairs.schema]).add("similarity", "double")
            )
        )


def _prefix_postings(
    batches: Iterator[pa.RecordBatch], ratio: Fraction
) -> Iterator[pa.RecordBatch]:
    """Emit a posting per shared token in each set's rarest-first prefix. `rest` counts that token and all after it."""
    for batch in ragged.slice_batches(batches, "shared"):
        tokens, offsets = ragged.unpack(batch["shared"], np.int64)
        sizes = batch["size"].to_numpy().astype(np.int64)
        lengths = np.diff(offsets) - _min_overlap(sizes, ratio) + 1
        positions = ragged.concat_ranges(offsets[:-1], lengths)
        set_id, size, end = (
            np.repeat(values, lengths)
            for values in (batch["set"].to_numpy(), sizes, offsets[1:])
        )
        yield pa.record_batch(
            {
                "token": tokens[positions],
                "set": set_id,
                "size": size,
                "rest": end - positions,
            }
        )


def _verify_candidates(
    kept: list[str], ratio: Fraction, n_orders: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the `kept` columns and `similarity` of pairs that pass the remaining prefix filters and the threshold."""
    for pairs in ragged.slice_batches(batches, "a_shared"):
        for order in range(1, n_orders):
            pairs = pairs.filter(prefixes_overlap(pairs, ratio, order))
        overlaps = _overlaps(
            *(ragged.unpack(pairs[f"{side}_shared"], np.uint64) for side in "ab")
        )
        union_sizes = pairs["a_size"].to_numpy() - overlaps + pairs["b_size"].to_numpy()
        scored = pairs.select(kept).append_column(
            "similarity", pa.array(overlaps / union_sizes)
        )
        yield scored.filter(
            overlaps * ratio.denominator >= union_sizes * ratio.numerator
        )


def prefixes_overlap(pairs: pa.RecordBatch, ratio: Fraction, order: int) -> np.ndarray:
    """Return whether each pair's sets share a prefix token under the pseudo-random ordering seeded by `order`."""

    def get_prefixes(side: str) -> tuple[np.ndarray, np.ndarray]:
        tokens, offsets = ragged.unpack(pairs[f"{side}_shared"], np.uint64)
        ranks = ragged.segment_ids(offsets) << 32 | (
            mix(tokens + np.uint64(order)) >> 32
        ).view(np.int64)
        last_positions = offsets[1:] - _min_overlap(
            pairs[f"{side}_size"].to_numpy().astype(np.int64), ratio
        )
        in_prefix = ranks <= np.repeat(np.sort(ranks)[last_positions], np.diff(offsets))
        return tokens[in_prefix], ragged.offsets_of(
            ragged.segment_sums(in_prefix, offsets)
        )

    return _overlaps(get_prefixes("a"), get_prefixes("b")) > 0


def _overlaps(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return the intersection size of each pair of sets. Both arguments are (tokens, offsets)."""
    left_keys, right_keys = (
        tokens + ragged.segment_ids(offsets).view(np.uint64) * GOLDEN_GAMMA
        for tokens, offsets in (left, right)
    )
    return ragged.segment_sums(
        pc.is_in(left_keys, pa.array(right_keys)).to_numpy(zero_copy_only=False),
        left[1],
    )
