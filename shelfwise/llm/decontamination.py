"""Detect benchmark items in a corpus, either verbatim or with different numbers, names and units.

Items and documents are split into token windows, both verbatim and as templates (see `canonical`), and the windows
are joined on their hash. A template match counts only if its slots are consistent: where the item repeats a value,
the document must also repeat a value. A window that is mostly placeholders is weak evidence on its own, so it counts
only when aligned with a window that is not, or as part of a match on the item's full template.

Capitalisation in documents is unreliable, so each document produces two templates: one treats capitalised words as
names, and the other treats words that are not a literal in any item as names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    flatten,
    least,
    lit,
    make_valid_utf8,
    min_by,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfwise.llm import ragged
from shelfwise.llm.canonical import LITERAL, Template, canonicalise
from shelfwise.llm.hashing import GOLDEN_GAMMA, hash_windows, mix
from shelfwise.llm.key_filter import BloomFilter
from shelfwise.llm.rows import (
    ROW_KEY_DDL,
    attach_salted,
    keyed_texts,
    struct_of,
    text_or_empty,
    without,
)
from shelfwise.operators.skew import salted_join
from shelfwise.workspace import Scratch, materialize

_WINDOW_SCHEMA = "key bigint, reading int, position int, width int, slots array<bigint>"
_VERBATIM = 0
# An item family's verbatim windows are counted separately from its template windows.
_TARGET_COLUMNS = ["family", "verbatim"]


@dataclass(frozen=True)
class LeakRule:
    """Criteria for deciding whether a document contains a benchmark item.

    width:           tokens per window. A shorter item forms a single window of its own length.
    min_tokens:      shorter items are too generic to be leaks. They match only verbatim and are reported separately.
    min_windows:     distinct windows of an item that must match, or all of them if it has fewer. At the default
                     width, six consecutive windows span 13 tokens.
    min_consistency: minimum fraction of an item's repeated slots that the document must also repeat.
    ignore:          phrases, such as instructions, to strip from the items. All other text counts towards every
                     item that contains it, regardless of how many items share it.
    """

    width: int = 8
    min_tokens: int = 5
    min_windows: int = 6
    min_consistency: float = 0.6
    ignore: tuple[str, ...] = ()

    def __post_init__(self):
        if self.min_tokens > self.width:
            raise ValueError("min_tokens must not exceed the width of a window")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return (row, item_id, n_windows, coverage, reparameterised, short) for each document and item found in it.

    `benchmark` has the columns (item_id, text). Case, punctuation and line breaks are ignored. Items that differ only
    in their values form a family, which is reported once, under the id that best matches the document's words. Null
    and blank texts on either side never match.
    """
    with Scratch(docs.sparkSession, "leaks") as scratch:
        items = _prepare_benchmark(benchmark, rule)
        index = _index(items, rule, scratch)
        return scratch.keep(
            _verify_matches(
                _candidate_windows(docs, items, index, scratch), index, rule
            )
        )


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add a `contaminated` flag, the matched `item_ids`, and a flag for whether any match is `reparameterised`.

    `short_item_ids` lists matched items shorter than `min_tokens`; these do not mark the row as contaminated.
    """

    def collect_item_ids(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("item_id"))))

    is_short = col("short")
    empty_ids = array().cast("array<bigint>")
    columns = {
        "item_ids": (collect_item_ids(~is_short), empty_ids),
        "reparameterised": (F.max("reparameterised"), lit(False)),
        "contaminated": (F.max(~is_short), lit(False)),
        "short_item_ids": (collect_item_ids(is_short), empty_ids),
    }
    by_row = find_leaks(docs, benchmark, rule).groupBy("row")
    leaks = materialize(
        by_row.agg(*(agg_expr.alias(name) for name, (agg_expr, _) in columns.items())),
        "leaks",
    )
    filled_columns = {
        name: coalesce(name, default) for name, (_, default) in columns.items()
    }
    return attach_salted(docs, leaks).withColumns(filled_columns)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that `flag_leaks` would mark as contaminated.

    One matching item is enough to drop a row, so each verbatim window is first joined to just one of the families
    that contain it. This avoids join fan-out on passages shared by thousands of items. Only the remaining documents
    are joined against all families.
    """
    with Scratch(docs.sparkSession, "leaks") as scratch:
        items = _prepare_benchmark(benchmark, rule)
        index = _index(items, rule, scratch).filter(col("width") >= rule.min_tokens)
        windows = _candidate_windows(docs, items, index, scratch)
        first_per_key = (
            index.filter("verbatim")
            .groupBy("key")
            .agg(min_by(struct(*index.columns), "family").alias("first"))
        )
        verbatim_leaks = scratch.store(
            _verify_matches(windows, first_per_key.select("first.*"), rule)
            .select("row")
            .distinct()
        )
        remaining_leaks = (
            _verify_matches(
                windows.join(verbatim_leaks, "row", "left_anti"), index, rule
            )
            .select("row")
            .distinct()
        )
        return without(docs, scratch.keep(verbatim_leaks.unionByName(remaining_leaks)))


def _prepare_benchmark(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    text = make_valid_utf8(text_or_empty())
    for phrase in rule.ignore:
        text = replace(text, lit(phrase), lit("\n"))
    return benchmark.select(col("item_id").cast("bigint"), text.alias("text"))


def _extract_windows(
    template: Template,
    variant_id: int,
    widths: Sequence[int],
    key_filter: BloomFilter | None = None,
) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]]:
    """Yield the source text indices and window columns for each width, skipping windows with no literal token.

    Template windows have one `slots` entry per token. Verbatim windows have none and are deduplicated within each text.
    """
    literals_before = ragged.offsets_of(template.slots == 0)
    for width in widths:
        keys = hash_windows(template.symbols, width)
        starts = (
            np.flatnonzero(key_filter.may_hold(keys))
            if key_filter
            else np.arange(len(keys))
        )
        text_indices = np.searchsorted(template.offsets, starts, "right") - 1
        selected = np.flatnonzero(starts + width <= template.offsets[text_indices + 1])
        selected = selected[
            literals_before[starts[selected] + width]
            > literals_before[starts[selected]]
        ]
        if variant_id == _VERBATIM:
            selected = selected[
                np.unique(
                    keys[starts[selected]]
                    + mix(text_indices[selected].view(np.uint64)),
                    return_index=True,
                )[1]
            ]
        starts = starts[selected]
        text_indices = text_indices[selected]
        lengths = np.full(len(starts), width * (variant_id != _VERBATIM))
        slots = template.slots[ragged.concat_ranges(starts, lengths)].view(np.int64)
        columns = {
            "key": keys[starts].view(np.int64),
            "reading": np.full(len(starts), variant_id, np.int32),
            "position": (starts - template.offsets[text_indices]).astype(np.int32),
            "width": np.full(len(starts), width, np.int32),
            "slots": ragged.to_list_array(slots, ragged.offsets_of(lengths)),
        }
        yield text_indices, columns


def _family_hashes(template: Template) -> np.ndarray:
    """Hash each text's template together with its pattern of repeated slot values."""
    text_indices = ragged.segment_ids(template.offsets)
    lengths = np.diff(template.offsets)
    positions = ragged.concat_ranges(np.zeros_like(lengths), lengths).view(np.uint64)
    _, first_indices, inverse = np.unique(
        template.slots + mix(text_indices.view(np.uint64)),
        return_index=True,
        return_inverse=True,
    )
    token_hashes = (
        mix(template.symbols + positions * GOLDEN_GAMMA)
        + positions[first_indices[inverse]]
    )
    return ragged.segment_sums(mix(token_hashes), template.offsets).view(np.int64)


def _index(items: DataFrame, rule: LeakRule, scratch: Scratch) -> DataFrame:
    """Build an index of each family's distinct windows.

    `item_windows` is the window count of the family's shortest item, and `needed` is the number that must match.
    """

    def extract_item_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in ragged.slice_batches(batches):
            tokens = canonicalise(batch["text"])
            template = tokens.template()
            families = _family_hashes(template)
            has_slots = ragged.segment_sums(template.slots != 0, template.offsets) > 0
            eligible = [
                True,
                has_slots & (np.diff(template.offsets) >= rule.min_tokens),
            ]
            for variant_id, variant in enumerate((tokens.verbatim(), template)):
                widths = (
                    np.minimum(np.diff(variant.offsets), rule.width)
                    * eligible[variant_id]
                )
                for text_indices, windows in _extract_windows(
                    variant, variant_id, np.unique(widths[widths > 0]).tolist()
                ):
                    item_columns = {
                        name: batch[name].take(text_indices)
                        for name in ("item", "item_id")
                    }
                    columns = {
                        "family": families[text_indices],
                        **item_columns,
                        **windows,
                    }
                    yield pa.record_batch(columns).filter(
                        widths[text_indices] == windows["width"]
                    )

    schema = f"family bigint, item bigint, item_id bigint, {_WINDOW_SCHEMA}"
    windows = items.withColumn("item", xxhash64("text")).mapInArrow(
        extract_item_windows, schema
    )
    windows = scratch.store(windows.withColumn("verbatim", col("reading") == _VERBATIM))
    item_counts = windows.groupBy(*_TARGET_COLUMNS, "item").agg(
        count_distinct("key").alias("n")
    )
    min_counts = item_counts.groupBy(*_TARGET_COLUMNS).agg(
        F.min("n").alias("item_windows")
    )
    first_occurrence = F.min(struct("item_id", "position", "width", "slots")).alias(
        "first"
    )
    distinct_windows = (
        windows.groupBy(*_TARGET_COLUMNS, "key")
        .agg(first_occurrence)
        .select(*_TARGET_COLUMNS, "key", "first.*")
    )
    index = salted_join(
        distinct_windows,
        min_counts,
        _TARGET_COLUMNS,
        keys_from=windows,
        spread_by=["key"],
    )
    return scratch.store(
        index.withColumn("needed", least("item_windows", lit(rule.min_windows)))
    )


def _candidate_windows(
    docs: DataFrame, items: DataFrame, index: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the candidate windows of documents that have enough index hits to match some item.

    This prefilter keeps a common phrase that is too short to be a leak from joining to every item that contains it.
    """

    def extract_literals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.slice_batches(batches):
            tokens = canonicalise(batch["text"])
            yield pa.record_batch(
                {
                    "key": np.unique(tokens.values[tokens.kinds == LITERAL]).view(
                        np.int64
                    )
                }
            )

    def probe_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_filter, literal_filter = map(BloomFilter, broadcast_filters.value)
        for batch in ragged.slice_batches(batches):
            tokens = canonicalise(batch["text"])
            variants = (
                tokens.verbatim(),
                tokens.template(),
                tokens.template(~literal_filter.may_hold(tokens.values)),
            )
            for variant_id, variant in enumerate(variants):
                for text_indices, windows in _extract_windows(
                    variant, variant_id, widths, index_filter
                ):
                    yield pa.record_batch(
                        {"row": batch["row"].take(text_indices), **windows}
                    )

    widths = [row.width for row in index.select("width").distinct().collect()]
    vocabulary = scratch.store(items.mapInArrow(extract_literals, "key bigint"))
    sc = docs.sparkSession.sparkContext
    broadcast_filters = sc.broadcast(
        [BloomFilter.of(keys, scratch).words for keys in (index, vocabulary)]
    )
    texts = keyed_texts(docs).withColumn("text", make_valid_utf8("text"))
    candidates = scratch.store(
        texts.mapInArrow(probe_windows, f"{ROW_KEY_DDL}, {_WINDOW_SCHEMA}")
        .drop("width")
        .distinct()
    )
    broadcast_filters.destroy()

    min_required = F.min("needed").alias("needed")
    hits = salted_join(
        candidates,
        index.groupBy("key", "verbatim").agg(min_required),
        ["key"],
        spread_by=["row"],
    )
    hit_counts = hits.groupBy("row", "verbatim").agg(
        count_distinct("key").alias("n"), min_required
    )
    return scratch.store(
        candidates.join(hit_counts.filter("n >= needed"), "row", "left_semi")
    )


def _verify_matches(windows: DataFrame, index: DataFrame, rule: LeakRule) -> DataFrame:
    """Check slot consistency for each alignment of a family with a document, and count the valid windows."""
    items = index.withColumnsRenamed(
        {"position": "item_position", "slots": "item_slots"}
    )
    matches = salted_join(windows, items, ["key"], spread_by=["row"])
    is_verbatim = col("verbatim")
    item_position = col("item_position")

    def bind_slot(item_value: Column, offset: Column) -> Column:
        return struct_of(
            {
                "slot": item_position + offset,
                "was": item_value,
                "pair": xxhash64(item_value, col("slots")[offset]),
            }
        )

    bindings = F.filter(
        transform("item_slots", bind_slot), lambda binding: binding["was"] != 0
    )
    group_columns = ["row", *_TARGET_COLUMNS, "item_windows", "needed"]
    item_aggs = [F.max(name).alias(name) for name in ("item_id", "width")]
    alignments = matches.groupBy(
        *group_columns, "reading", when(~is_verbatim, col("position") - item_position)
    ).agg(
        *item_aggs,
        collect_set("key").alias("keys"),
        flatten(collect_set(bindings)).alias("bindings"),
        F.max(2 * size(bindings) <= col("width")).alias("anchored"),
        F.max(col("slots") != col("item_slots")).alias("changed"),
    )
    n_slots, n_values, n_pairs = (
        size(array_distinct(f"bindings.{name}")) for name in ("slot", "was", "pair")
    )
    is_consistent = n_slots - n_pairs >= rule.min_consistency * (n_slots - n_values)
    valid_alignments = alignments.filter(
        is_consistent & (col("anchored") | (size("keys") == col("item_windows")))
    )

    n_windows = size(array_distinct(flatten(collect_set("keys")))).alias("n_windows")
    window_counts = valid_alignments.groupBy(*group_columns).agg(
        *item_aggs, n_windows, F.max("changed").alias("changed")
    )
    meets_threshold = col("n_windows") >= col("needed")
    coverage = expr("least(n_windows / item_windows, 1D)")
    family_matches = window_counts.groupBy("row", "family").agg(
        F.max("item_id").alias("item_id"),
        F.max(when(meets_threshold, col("n_windows"))).alias("n_windows"),
        F.max(coverage).alias("coverage"),
        (
            F.max(meets_threshold & col("changed"))
            & ~F.max(is_verbatim & (coverage == 1))
        ).alias("reparameterised"),
        (F.max("width") < rule.min_tokens).alias("short"),
    )
    return family_matches.filter(col("n_windows").isNotNull()).drop("family")
