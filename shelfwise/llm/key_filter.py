"""A size-bounded Bloom filter for pruning non-matching keys before a join."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

from shelfwise.workspace import Scratch

# Capped at 2^21 64-bit words (16 MB). With a million keys, the false positive rate is about 1 in 5,000.
_MIN_INDEX_BITS, _MAX_INDEX_BITS = 16, 21
_PROBE_SHIFTS = (0, 6, 12)


class BloomFilter(NamedTuple):
    """Blocked Bloom filter: the high bits of a 64-bit hash select a word, and the low bits select three bits in it."""

    words: np.ndarray

    @classmethod
    def of(cls, keys_df: DataFrame, scratch: Scratch) -> BloomFilter:
        """Build a filter from the `key` column of a materialized DataFrame."""
        index_bits = min(
            max(keys_df.count().bit_length(), _MIN_INDEX_BITS), _MAX_INDEX_BITS
        )
        bitmask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
                for shift in _PROBE_SHIFTS
            )
        )
        by_word = keys_df.groupBy(
            shiftrightunsigned("key", 64 - index_bits).cast("int").alias("word")
        )
        nonzero_words = scratch.store(
            by_word.agg(bit_or(bitmask).alias("marks"))
        ).toArrow()
        words = np.zeros(1 << index_bits, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["marks"].to_numpy()
        return cls(words.view(np.uint64))

    def false_positive_rate(self) -> float:
        """Estimate the fraction of absent keys that pass the filter."""
        return float(np.mean((np.bitwise_count(self.words) / 64) ** len(_PROBE_SHIFTS)))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test unsigned keys for membership. May return false positives, but never false negatives."""
        words = self.words[_slot_indexes(keys, len(self.words))]
        found = np.uint64(1)
        for shift in _PROBE_SHIFTS:
            found = found & words >> (keys >> shift & 63)
        return found.astype(bool)


def _slot_indexes(keys: np.ndarray, n_slots: int) -> np.ndarray:
    """Map unsigned hashes to slot indices using their high bits. `n_slots` must be a power of two."""
    return (keys >> (65 - n_slots.bit_length())).view(np.int64)
