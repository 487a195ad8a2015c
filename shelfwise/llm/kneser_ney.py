"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), stored as a sharded count table.

Texts are tokenized on whitespace, with A-Z lowercased. Each text is padded on both sides with `order - 1` boundary
tokens, and the trailing ones are also predicted. Every context is therefore itself a counted n-gram, so one entry
per n-gram, keyed by a 64-bit hash, holds everything the model needs. No pruning is applied.

Storing counts rather than probabilities allows leave-one-out scoring: subtracting a text's own contribution gives
the probability that a model trained on all other texts would assign.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, closing
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfwise.llm import ragged
from shelfwise.llm.count_table import (
    RESPONSE_SCHEMA,
    CountTable,
    Entries,
    decode_responses,
)
from shelfwise.llm.exchange import (
    BLOCK_BYTES,
    collapse_duplicates,
    choose_num_partitions,
    choose_num_passes,
)
from shelfwise.llm.hashing import GOLDEN_GAMMA, mix, split_words
from shelfwise.llm.rows import keyed_texts, total_text_bytes
from shelfwise.session import get_shuffle_partitions, create_small_dataframe
from shelfwise.workspace import BucketedScratch, Scratch

# Per-n-gram statistics. COUNT is the raw frequency at the highest order, and the continuation count (distinct preceding
# words) below it. The rest describe the n-grams that extend it: how many have count 1, 2 or more, and their TOTAL count.
STATISTICS = COUNT, N_ONCE, N_TWICE, N_MORE, TOTAL = range(5)
# Index of the owner field. Of the blocks containing an n-gram, only the owner propagates it to the next lower order.
_OWNER_INDEX = len(STATISTICS)
# Discounts for counts 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
WORD_BYTES = 6
_BOUNDARY = 0
# The middle orders need the most space, on top of the stored highest order, so they are aggregated in multiple passes.
_PASSES = 2


class Ngrams(NamedTuple):
    """Hashed n-grams: `keys[n]` holds the n-gram ending at each predicted token, and `offsets` delimits the texts."""

    keys: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, order: int) -> Ngrams:
        words = [
            split_words(batch["text"])
            for batch in ragged.slice_batches(pa.table({"text": texts}).to_batches())
        ]
        lengths = np.concatenate([np.diff(batch.offsets) for batch in words])
        pad_positions = np.repeat(ragged.offsets_of(lengths), order - 1)
        tokens = np.insert(
            np.concatenate([batch.hashes for batch in words]), pad_positions, _BOUNDARY
        )
        keys = np.full((order + 1, len(tokens) - order + 1), GOLDEN_GAMMA)
        for lag in range(order):
            keys[lag + 1] = mix(keys[lag] + tokens[order - 1 - lag : len(tokens) - lag])
        return cls(keys, ragged.offsets_of(lengths + order - 1))

    def text_keys(self) -> np.ndarray:
        """Return one key per text. The key's TOTAL in the model is the text's number of copies in the training data."""
        return mix(ragged.segment_sums(self.keys[-1], self.offsets))

    def neighbours(self, step: int) -> np.ndarray:
        """Return the index of each token's successor (1) or predecessor (-1).

        Indices wrap around within each text, because its final context equals its initial context.
        """
        indices = np.arange(self.offsets[-1]) + step
        edges, wrap_targets = (self.offsets[1:] - 1, self.offsets[:-1])[::step]
        indices[edges] = wrap_targets
        return indices

    def hand_down(self, counts: np.ndarray) -> np.ndarray:
        """Return the contribution of `counts` to the next lower order's `STATISTICS`.

        Each distinct n-gram must be counted at only one position.
        """
        next_counts = counts[self.neighbours(1)]
        return np.stack(
            (
                counts > 0,
                next_counts == 1,
                next_counts == 2,
                next_counts > 2,
                next_counts,
            )
        )


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters: three `discounts` per order, and the `STATISTICS` of the empty context."""

    discounts: tuple[tuple[float, ...], ...]
    root: tuple[int, ...]

    def log_probabilities(
        self, ngrams: Ngrams, statistics: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Compute the log probability of each text from the `STATISTICS` of `ngrams.keys`."""
        prev_idx = ngrams.neighbours(-1)
        probability = 1 / (statistics[0][N_ONCE:TOTAL].sum(axis=0) + 1)
        for order_discounts, context, ngram in zip(
            self.discounts, statistics, statistics[1:]
        ):
            backoff_mass = sum(
                d * context[stat]
                for d, stat in zip(order_discounts, (N_ONCE, N_TWICE, N_MORE))
            )
            discounted = ngram[COUNT] - np.array([0, *order_discounts]).take(
                ngram[COUNT], mode="clip"
            )
            total = context[TOTAL][prev_idx]
            np.divide(
                discounted + backoff_mass[prev_idx] * probability,
                total,
                out=probability,
                where=total > 0,
            )
        return np.add.reduceat(np.log(probability), ngrams.offsets[:-1])


@dataclass(frozen=True)
class NgramModel(AbstractContextManager):
    """A trained model. When used as a context manager, it releases the scratch storage of `counts` on exit."""

    order: int
    counts: CountTable
    smoothing: Smoothing

    def __exit__(self, *error) -> None:
        self.counts.close()


def train(corpus: DataFrame, order: int = 3) -> NgramModel:
    """Train a model on every row of `corpus`. If it is empty, all texts are equally probable.

    Orders are counted from highest to lowest. For each order, blocks of texts look up their n-gram counts at the next
    higher order and emit the resulting partial counts for those n-grams' contexts and suffixes.
    """
    if order < 2:
        raise ValueError("the order must be 2 at least")
    spark = corpus.sparkSession
    texts = collapse_duplicates(keyed_texts(corpus))
    total_bytes = total_text_bytes(texts)
    node = pmod(
        xxhash64("row"), lit(choose_num_partitions(spark, total_bytes, BLOCK_BYTES))
    ).alias("node")
    counts = CountTable(spark, (order - 1) * total_bytes / WORD_BYTES)
    histograms = {}
    with closing(BucketedScratch(spark, "node", "trusted-texts")) as store:
        blocks = store.append(
            texts.select(node, "text", "copies").repartition(
                get_shuffle_partitions(spark), "node"
            )
        )
        for n in range(order, 0, -1):
            with Scratch(spark, "longer-ngrams") as scratch:
                higher_counts = create_small_dataframe(spark, [], RESPONSE_SCHEMA)
                if n < order:
                    key_fn = partial(_ngram_keys, order=order, n=n + 1)
                    higher_counts = scratch.store(
                        counts.look_up(
                            blocks.groupBy("node"), key_fn, [COUNT, _OWNER_INDEX]
                        )
                    )
                cogrouped = blocks.groupBy("node").cogroup(
                    higher_counts.groupBy("node")
                )
                count_fn = partial(_partial_counts, order=order, n=n)
                passes = choose_num_passes(
                    spark, total_bytes, _PASSES if 1 < n < order else 1
                )
                histograms[n] = _CountHistogram(
                    *counts.add(
                        f"order {n}", cogrouped, count_fn, _CountHistogram.of, passes
                    )
                )
    unigrams = histograms[1]
    root = (
        0,
        unigrams.n1,
        unigrams.n2,
        unigrams.n3 + unigrams.n4 + unigrams.n_more,
        unigrams.total,
    )
    return NgramModel(
        order,
        counts,
        Smoothing(
            tuple(discounts(histograms[n][:4]) for n in sorted(histograms)), root
        ),
    )


def discounts(count_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the three discounts from the number of n-grams with counts 1 to 4."""
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    n = dict(enumerate(count_of_counts, start=1))
    estimated = tuple(
        k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
    )
    return estimated if min(estimated) > 0 else FALLBACK_DISCOUNTS


def held_out_statistics(
    ngrams: Ngrams, statistics: Sequence[np.ndarray], copies: np.ndarray
) -> list[np.ndarray]:
    """Return leave-one-out `STATISTICS` for each text, as if its `copies` had been excluded from training."""
    text_ids = ragged.segment_ids(ngrams.offsets)
    deltas, salt = np.zeros(statistics[-1].shape, np.int64), mix(
        text_ids.view(np.uint64)
    )
    deltas[COUNT] = copies[text_ids]
    held_out = []
    for keys, stats in zip(ngrams.keys[::-1], statistics[::-1]):
        unique_keys, inverse = np.unique(keys + salt, return_inverse=True)
        dedup_mask = _gather_once(np.ones(len(unique_keys), bool), inverse)
        held_out.append(
            stats
            - np.stack(
                [
                    np.bincount(inverse, delta).astype(np.int64)[inverse]
                    for delta in deltas
                ]
            )
        )
        deltas = ngrams.hand_down(stats[COUNT] * dedup_mask) - ngrams.hand_down(
            held_out[-1][COUNT] * dedup_mask
        )
    return held_out[::-1]


class _CountHistogram(NamedTuple):
    """Count-of-counts histogram for one n-gram order, plus the sum of all counts."""

    n1: int = 0
    n2: int = 0
    n3: int = 0
    n4: int = 0
    n_more: int = 0
    total: int = 0

    @staticmethod
    def of(counts: np.ndarray) -> list[int]:
        return [
            *np.bincount(np.minimum(counts[COUNT], 5), minlength=6)[1:],
            counts[COUNT].sum(),
        ]


def _ngram_keys(block: pa.Table, order: int, n: int) -> np.ndarray:
    return Ngrams.of(block["text"], order).keys[n]


def _partial_counts(block: pa.Table, replies: pa.Table, order: int, n: int) -> Entries:
    """Compute a block's partial counts for order `n`. `replies` holds its count lookups for order `n + 1`."""
    ngrams = Ngrams.of(block["text"], order)
    node = block["node"][0].as_py()
    copies = block["copies"].to_numpy()
    if n == order:
        keys = np.concatenate((ngrams.text_keys(), ngrams.keys[n]))
        stats = np.zeros((_OWNER_INDEX + 1, len(keys)), np.int64)
        stats[TOTAL, : len(copies)], stats[COUNT, len(copies) :] = copies, np.repeat(
            copies, np.diff(ngrams.offsets)
        )
    else:
        (counts, owners), indices = decode_responses(ngrams.keys[n + 1], replies)
        keys = ngrams.keys[n]
        stats = np.empty((_OWNER_INDEX + 1, len(indices)), counts.dtype)
        stats[:_OWNER_INDEX] = ngrams.hand_down(
            _gather_once(counts * (owners == node), indices)
        )
    stats[_OWNER_INDEX] = node
    return Entries(keys, stats)


def _gather_once(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values[indices]`, keeping one occurrence of each index and zeroing its duplicates."""
    positions = np.empty(len(values), np.int64)
    result = np.zeros(len(indices), values.dtype)
    positions[indices] = np.arange(len(indices))
    result[positions] = values
    return result
