"""NumPy helpers for run-length expansion of rows within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into two arrays: each element's run index and its offset within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - (np.cumsum(lengths) - lengths)[run_indices],
    )


def batch_runs(lengths: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Return slices that batch whole runs, each with fewer than `batch_size` elements before its last run."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // batch_size, prepend=-1)
    )
    return (slice(start, end) for start, end in pairwise([*starts, len(lengths)]))
