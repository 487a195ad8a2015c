"""Find suffixes with long common prefixes by interval expansion on the Burrows-Wheeler transform (BWT).

The expansion follows Beller, Gog, Ohlebusch and Schnattinger (2013), "Computing the longest common prefix array
based on the Burrows-Wheeler transform", vectorized per level instead of using a queue.
"""

from __future__ import annotations

import numpy as np

from shelfwise.llm import ragged


def add_terminators(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Map bytes to symbols 1 to 256 and terminate each string with 0. Each terminator is treated as unique."""
    return np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    bits = len(symbols).bit_length()
    order = np.argsort(symbols, kind="stable").astype(np.int32)
    keys = symbols[order].astype(np.int64)
    n_terminators = np.searchsorted(keys, 1)
    keys[:n_terminators] = np.arange(-n_terminators, 0)
    rank = np.empty(size, np.int32)
    rows = np.arange(size, dtype=np.int32)
    starts = order
    prefix_length = 1
    while len(rows):
        offsets = ragged.run_offsets(keys)
        group_sizes = np.diff(offsets)
        group_ranks = np.repeat(rows[offsets[:-1]], group_sizes)
        rank[starts] = group_ranks
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        rows, starts = rows[is_tied], starts[is_tied]
        keys, starts = _sort_by_key(
            group_ranks[is_tied].astype(np.int64) << bits
            | rank[starts + prefix_length],
            starts,
            bits,
        )
        prefix_length *= 2
    order[rank] = np.arange(size, dtype=np.int32)
    return order


def _sort_by_key(
    keys: np.ndarray, starts: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by `keys`, packing each pair into one int64 when it fits, which is several times faster."""
    if 3 * bits > 63:
        order = np.argsort(keys)
        return keys[order], starts[order]
    packed = np.sort(keys << bits | starts)
    return packed >> bits, packed & (1 << bits) - 1


def lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor, capped at `limit`.

    Level n holds intervals of suffixes with a common prefix of length n. Prepending a symbol gives an interval at
    level n + 1. If no earlier interval has the same end, the LCP at that boundary is exactly n. Only these
    intervals are extended, so the total number of intervals equals the number of suffixes.
    """
    size = len(bwt)
    n_terminators = np.count_nonzero(bwt == 0)
    # LF mapping: extending row r of the BWT backwards by its symbol gives row `lf_mapping[r]`.
    symbol_order = np.argsort(bwt, kind="stable").astype(np.int32)
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[symbol_order] = np.arange(size, dtype=np.int32)
    boundaries = np.union1d(
        ragged.run_offsets(bwt[symbol_order]), np.arange(n_terminators)
    )
    prev_rows = np.roll(symbol_order, 1)
    next_rows = np.roll(symbol_order, -1)
    prev_rows[boundaries[:-1]], next_rows[boundaries[1:] - 1] = -1, size
    prev_occurrence = prev_rows[lf_mapping]
    next_occurrence = next_rows[lf_mapping]

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for level in range(limit):
        widths = ends - starts
        rows = ragged.concat_ranges(starts, widths)
        # Intervals within a level are disjoint, so starts and ends still pair up when sorted independently.
        starts = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(starts, widths)]]
        )
        ends = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(ends, widths)]])
            + 1
        )
        is_new = lcp[ends] == limit
        starts, ends = starts[is_new], ends[is_new]
        if not len(ends):
            break
        lcp[ends] = level
    return lcp[:size]


def repeated_windows(
    data: np.ndarray, offsets: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Flag each position that starts a repeated `length`-byte substring, counting each string `weights` times."""
    symbols = add_terminators(data, offsets)
    order = suffix_array(symbols)
    lcp = lcp_array(symbols[order - 1], length)
    intervals = np.append(np.flatnonzero(lcp < length), len(order))
    occurrences = ragged.segment_sums(
        np.repeat(weights, np.diff(offsets) + 1)[order], intervals
    )
    is_repeated = np.empty(len(order), bool)
    is_repeated[order] = np.repeat(occurrences > 1, np.diff(intervals))
    in_bounds = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data)) >= length
    )
    return is_repeated[symbols != 0] & in_bounds
