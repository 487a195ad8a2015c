"""Sequential pattern mining that extends patterns by one item per pass over the actors.

Following SPAM (Ayres, Flannick, Gehrke and Yiu, 2002), bitmaps encode the periods in which an actor has an item and
those in which a pattern can end. Extending a pattern takes a few bitwise operations per actor and item, however many
periods they cover. Each task counts support for its own actors and Spark sums the counts, so no sequence is copied.

A pattern is encoded as a list of `steps`, each 2 * item number, plus 1 if the item starts a new itemset.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from shelfwise.ml.linalg import to_list_array, to_numpy
from shelfwise.operators.ordered import row_number, scan
from shelfwise.operators.skew import salted_join
from shelfwise.session import repartition_to_cores
from shelfwise.workspace import Scratch

# Maximum number of prefix patterns sent to the tasks in one pass.
PATTERNS_PER_PASS = 100_000
_WORD_BITS, _ALL_BITS = 64, ~np.uint64(0)


def mine_sequential_patterns(
    sequences: DataFrame, min_count: int, max_items: int
) -> DataFrame:
    """Return (pattern, actors) for patterns of up to `max_items` items found in at least `min_count` sequences.

    Each pattern is a list of sorted itemsets, and `actors` is its support count.
    """
    with Scratch(sequences.sparkSession, "frequent-sequences") as scratch:
        exploded = sequences.select(
            explode(array_distinct(flatten("sequence"))).alias("item")
        )
        frequent = scratch.store(
            exploded.groupBy("item")
            .agg(count("*").alias("actors"))
            .filter(col("actors") >= min_count)
        )
        items = scratch.store(scan(frequent, [], ["item"], number=row_number()))
        bitmaps = scratch.store(
            _build_bitmaps(sequences, items.select("item", "number"), scratch)
        )
        levels = [
            items.select(
                array(2 * col("number").cast("bigint") + 1).alias("steps"), "actors"
            )
        ]
        while len(levels) < max_items:
            prefixes, extensions = (
                row.steps for row in levels[-1].toLocalIterator()
            ), []
            while batch := sorted(islice(prefixes, PATTERNS_PER_PASS)):
                extensions.append(
                    scratch.store(
                        _extend_prefixes(bitmaps, batch).filter(
                            col("actors") >= min_count
                        )
                    )
                )
            if not extensions:
                break
            levels.append(reduce(DataFrame.union, extensions))
        return scratch.keep(
            _decode_patterns(
                reduce(DataFrame.union, levels), items.select("item", "number")
            )
        )


def _build_bitmaps(
    sequences: DataFrame, items: DataFrame, scratch: Scratch
) -> DataFrame:
    """Build one row per actor with sorted bitmap `entries` (word, number, bits); each word covers 64 periods."""
    with_ids = scratch.store(
        sequences.select(monotonically_increasing_id().alias("actor"), "sequence")
    )
    periods = with_ids.select("actor", posexplode("sequence").alias("at", "items"))
    word = expr(f"at div {_WORD_BITS}").alias("word")
    bit = expr(f"shiftleft(1L, at % {_WORD_BITS})")
    entries = periods.withColumn("item", explode("items")).groupBy(
        "actor", word, "item"
    )
    by_actor = salted_join(
        entries.agg(bit_or(bit).alias("bits")), items, ["item"]
    ).groupBy("actor")
    return by_actor.agg(
        sort_array(collect_list(struct("word", "number", "bits"))).alias("entries")
    ).drop("actor")


def _extend_prefixes(bitmaps: DataFrame, prefixes: Sequence[list[int]]) -> DataFrame:
    """Return (steps, actors) for every one-item extension of the sorted `prefixes` that has nonzero support."""

    def count_support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            word, number, bits = map(to_numpy, batch["entries"].flatten().flatten())
            actor = to_numpy(batch["entries"].value_parent_indices())
            is_new_word = (np.diff(actor, prepend=-1) != 0) | (
                np.diff(word, prepend=-1) != 0
            )
            n_words = int(is_new_word.sum())
            entries = _BitmapEntries(
                actor[is_new_word],
                np.cumsum(is_new_word) - 1,
                number.astype(np.int64),
                bits.view(np.uint64),
            )
            masks = np.zeros(n_words, np.uint64), np.full(n_words, _ALL_BITS)
            yield from entries.take(np.argsort(number, kind="stable")).extensions(
                masks, prefixes, 0
            )

    partial_counts = repartition_to_cores(bitmaps).mapInArrow(
        count_support, "steps array<bigint>, actors bigint"
    )
    return partial_counts.groupBy("steps").agg(F.sum("actors").alias("actors"))


class _BitmapEntries(NamedTuple):
    """Bitmap entries (word, number, bits) sorted by item number and word; word indices are contiguous across actors."""

    actor_of_word: np.ndarray
    word: np.ndarray
    number: np.ndarray
    bits: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> _BitmapEntries:
        return self._replace(
            word=self.word[indexer],
            number=self.number[indexer],
            bits=self.bits[indexer],
        )

    def extensions(
        self,
        masks: tuple[np.ndarray, np.ndarray],
        prefixes: Sequence[list[int]],
        depth: int,
    ) -> Iterator[pa.RecordBatch]:
        """Yield support counts for the extensions of `prefixes`, which share their first `depth` steps.

        `masks` holds two bitmaps: the periods where the shared prefix can end, and those after its earliest end.
        """
        if depth == len(prefixes[0]):
            yield self._counted(masks, prefixes[0])
            return
        reachable = self.take((masks[0] | masks[1])[self.word] & self.bits != 0)
        for step, prefix_group in groupby(prefixes, lambda steps: steps[depth]):
            item_entries = reachable.take(
                slice(*reachable.number.searchsorted([step // 2, step // 2 + 1]))
            )
            end_mask = np.zeros_like(masks[0])
            end_mask[item_entries.word] = (
                item_entries.bits & masks[step % 2][item_entries.word]
            )
            if end_mask.any():
                yield from reachable.extensions(
                    (end_mask, self._after(end_mask)), list(prefix_group), depth + 1
                )

    def _after(self, end_mask: np.ndarray) -> np.ndarray:
        """Return a mask of all bits above each actor's lowest set bit in `end_mask`."""
        last_matched_actor = np.maximum.accumulate(
            np.where(end_mask != 0, self.actor_of_word, -1)
        )
        return np.where(
            np.append(-1, last_matched_actor[:-1]) == self.actor_of_word,
            _ALL_BITS,
            end_mask ^ -end_mask,
        )

    def _counted(
        self, masks: tuple[np.ndarray, np.ndarray], prefix: list[int]
    ) -> pa.RecordBatch:
        """Count the distinct actors that support each one-item extension of `prefix`.

        An item can extend the last itemset if it sorts after that itemset's items (I-step), or start a new one (S-step).
        """
        later_items = self.take(
            slice(self.number.searchsorted(prefix[-1] // 2, "right"), None)
        )
        steps = []
        counts = []
        for starts_itemset, entries in enumerate((later_items, self)):
            is_match = (entries.bits & masks[starts_itemset][entries.word]) != 0
            number = entries.number[is_match]
            actor = self.actor_of_word[entries.word[is_match]]
            is_new_item = np.diff(number, prepend=-1) != 0
            steps.append(2 * number[is_new_item] + starts_itemset)
            counts.append(
                np.add.reduceat(
                    is_new_item | (np.diff(actor, prepend=-1) != 0),
                    np.flatnonzero(is_new_item),
                )
            )
        last_steps = np.concatenate(steps)
        patterns = np.column_stack([np.tile(prefix, (len(last_steps), 1)), last_steps])
        return pa.record_batch(
            {"steps": to_list_array(patterns), "actors": np.concatenate(counts)}
        )


def _decode_patterns(patterns: DataFrame, items: DataFrame) -> DataFrame:
    """Decode `steps` into a `pattern` column holding a list of itemsets."""
    steps = patterns.select("*", posexplode("steps").alias("at", "step")).withColumn(
        "number", expr("step div 2")
    )
    itemset_index = size(
        F.filter(F.slice("steps", 1, col("at") + 1), lambda step: step % 2 == 1)
    ).alias("set_no")
    by_itemset = salted_join(steps, items, ["number"], spread_by=["steps"]).groupBy(
        "steps", "actors", itemset_index
    )
    by_pattern = by_itemset.agg(
        sort_array(collect_list("item")).alias("items")
    ).groupBy("steps", "actors")
    ordered_itemsets = sort_array(collect_list(struct("set_no", "items")))["items"]
    return by_pattern.agg(ordered_itemsets.alias("pattern")).select("pattern", "actors")
