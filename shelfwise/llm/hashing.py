"""Vectorized 64-bit hashing of words and sliding word windows over batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfwise.llm import ragged

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """A tokenized batch of texts: word hashes, word byte ranges, and per-text offsets into those arrays."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded, little-endian uint64 starting at each byte offset, including the end offset."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes in each [start, end) range."""
    chunks = uint64_windows(data)
    lengths = ends - starts
    hashes = mix(
        (chunks[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_idx = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_idx] - 1) >> 3
    range_idx = np.repeat(long_idx, n_tail_chunks)
    offsets = 8 * ragged.concat_ranges(np.ones_like(long_idx), n_tail_chunks)
    tails = (
        chunks[starts[range_idx] + offsets]
        & _LOW_BYTES[np.minimum(lengths[range_idx] - offsets, 8)]
    )
    hashes[long_idx] += ragged.segment_sums(
        mix(mix(tails) + offsets.view(np.uint64)), ragged.offsets_of(n_tail_chunks)
    )
    return hashes


def split_words(texts: pa.Array | pa.ChunkedArray, fold_case: bool = True) -> Words:
    """Split texts on ASCII whitespace and hash each word. With `fold_case`, A-Z are lowercased before hashing."""
    data, offsets = ragged.unpack(texts)
    starts, ends = ragged.true_runs(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))), offsets
    )
    if fold_case:
        data = data | ((data >= ord("A")) & (data <= ord("Z"))).view(
            np.uint8
        ) * np.uint8(32)
    return Words(
        hash_ranges(data, starts, ends), starts, ends, np.searchsorted(starts, offsets)
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` hashes starting at each position, zero-padding past the end."""
    windows = hashes.copy()
    for shift in range(1, width):
        windows *= GOLDEN_GAMMA
        windows[: max(len(hashes) - shift, 0)] += hashes[shift:]
    return mix(windows)
