"""Data skipping for joins: a few ranges covering one table's integer keys can prune most of another, sorted table.

Spark's own runtime filters prune partitions, or drop rows that have already been read. Range predicates are plain
comparisons, which Parquet checks against its row group and page statistics before reading the data.
"""

from __future__ import annotations

import functools
import heapq
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftright

_COARSER_BY_BITS = 8


@dataclass(frozen=True)
class KeyRanges:
    """Ascending, disjoint key ranges with inclusive (low, high) `bounds`."""

    bounds: tuple[tuple[int, int], ...] = ()

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, max_ranges: int = 64, max_cells: int = 10_000
    ) -> KeyRanges:
        """Build ranges that cover every non-null key. False positives are possible, so an exact join must follow.

        Adjacent keys are bucketed into cells, and the driver collects only the min and max of up to `max_cells` cells.
        If there are more, the cells are widened 256-fold, which costs another pass over `df`, at most seven times.
        """
        if max_cells < 1 << _COARSER_BY_BITS:
            raise ValueError(f"max_cells must be at least {1 << _COARSER_BY_BITS}")
        keys = df.select(key.cast("bigint").alias("key")).dropna()
        shift = 0
        while True:
            cell_bounds = keys.groupBy(shiftright("key", shift).alias("cell")).agg(
                F.min("key"), F.max("key")
            )
            cells = cell_bounds.drop("cell").take(max_cells + 1)
            if len(cells) <= max_cells:
                return cls.covering(sorted(cells), max_ranges)
            shift += _COARSER_BY_BITS

    @classmethod
    def covering(cls, cells: Sequence[tuple[int, int]], max_ranges: int) -> KeyRanges:
        """Merge ascending, disjoint cells into the tightest ranges, splitting only at the widest gaps."""
        if max_ranges < 1:
            raise ValueError("max_ranges must be positive")
        if not cells:
            return cls()
        cuts = heapq.nlargest(
            max_ranges - 1,
            range(1, len(cells)),
            key=lambda i: cells[i][0] - cells[i - 1][1],
        )
        runs = pairwise([0, *sorted(cuts), len(cells)])
        return cls(tuple((cells[start][0], cells[end - 1][1]) for start, end in runs))

    def hold(self, value: Column) -> Column:
        """Check whether any range contains `value`."""
        return self.overlap(value, value)

    def overlap(self, low: Column, high: Column) -> Column:
        """Check whether any range overlaps [low, high]."""
        predicates = ((high >= start) & (low <= end) for start, end in self.bounds)
        return functools.reduce(operator.or_, predicates, lit(False))
