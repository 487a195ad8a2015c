"""Exact distributed isotonic regression in which no task holds more than one block of the curve.

Adjacent violators (neighbouring segments whose means decrease) can be pooled in any order with the same result. Each
block is therefore pooled independently, and the remaining pools are repartitioned with shifted block boundaries
until no violations are left.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfwise.functions.numeric import truncated_divide
from shelfwise.operators.ordered import (
    BLOCK,
    split_into_blocks,
    fill_forward,
    row_number,
    scan,
)
from shelfwise.workspace import LoopState

POOLS_PER_BLOCK = 500_000
_POOL_SCHEMA = "first_x double, last_x double, n bigint, total double"


def fit_isotonic(
    totals: DataFrame, pools_per_block: int = POOLS_PER_BLOCK
) -> DataFrame:
    """Fit the least-squares non-decreasing step function and return its (first_x, last_x, fitted) steps.

    `totals` has one row per distinct `x`, with the count (`n`) and sum (`total`) of its targets.
    """
    if pools_per_block < 2:
        raise ValueError("a block must hold at least two pools")
    state = LoopState(totals.sparkSession, "pools")
    singletons = totals.select(
        col("x").alias("first_x"), col("x").alias("last_x"), "n", "total"
    )
    pools, n_pools = state.save_counting(
        _pool_blocks(split_into_blocks(singletons, [], ["first_x"]).rows), lit(True)
    )
    unchanged_passes = 0
    for shift in itertools.cycle([0, pools_per_block // 2]):
        if n_pools <= pools_per_block:
            pools = state.save(_pool_blocks(pools.withColumn(BLOCK, lit(0))))
            break
        indexed = scan(pools, [], ["first_x"], place=row_number())
        blocks = indexed.withColumn(
            BLOCK, truncated_divide(col("place") + shift, pools_per_block)
        )
        prev_n_pools = n_pools
        pools, n_pools = state.save_counting(_pool_blocks(blocks), lit(True))
        # Two consecutive passes cover every adjacent pair, so two without a merge mean convergence.
        unchanged_passes = unchanged_passes + 1 if n_pools == prev_n_pools else 0
        if unchanged_passes == 2:
            break
    return pools.select("first_x", "last_x", (col("total") / col("n")).alias("fitted"))


def _pool_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy(BLOCK).applyInArrow(_pool_block, _POOL_SCHEMA)


def _pool_block(block: pa.Table) -> pa.Table:
    ordered = block.sort_by("first_x")
    n = ordered["n"].to_numpy()
    total = ordered["total"].to_numpy()
    starts = find_pool_starts(n, total)
    ends = np.append(starts[1:], len(n)) - 1
    bounds = {
        "first_x": ordered["first_x"].take(starts),
        "last_x": ordered["last_x"].take(ends),
    }
    return pa.table(
        {
            **bounds,
            "n": np.add.reduceat(n, starts),
            "total": np.add.reduceat(total, starts),
        }
    )


def find_pool_starts(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the start index of each pool in the isotonic fit.

    The fit crosses a segment's mean where the cumulative sum of deviations from that mean is smallest. Each iteration
    splits all segments at that point, until no split has a lower mean on its left than on its right.
    """
    starts = np.zeros(1, np.int64)
    while True:
        lengths = np.diff(starts, append=len(n))
        means = np.add.reduceat(total, starts) / np.add.reduceat(n, starts)
        cum_residuals = np.cumsum(total - n * np.repeat(means, lengths))
        minima = np.flatnonzero(
            cum_residuals
            == np.repeat(np.minimum.reduceat(cum_residuals, starts), lengths)
        )
        splits = np.append(minima, len(n))[np.searchsorted(minima, starts)] + 1
        candidate_starts = np.union1d(starts, splits[splits < len(n)])
        is_increasing = (
            np.diff(
                np.add.reduceat(total, candidate_starts)
                / np.add.reduceat(n, candidate_starts)
            )
            > 0
        )
        new_starts = np.union1d(starts, candidate_starts[1:][is_increasing])
        if len(new_starts) == len(starts):
            return starts
        starts = new_starts


def predict_isotonic(df: DataFrame, steps: DataFrame) -> DataFrame:
    """Add the `fitted` value of the last step starting at or before each `x` (an as-of join). `x` must be unique."""
    step_starts = steps.select(col("first_x").alias("x"), col("fitted").alias("_level"))
    combined = df.unionByName(step_starts, allowMissingColumns=True).withColumn(
        "_is_value", col("_level").isNull()
    )
    filled = scan(combined, [], ["x", "_is_value"], fitted=fill_forward("_level"))
    return filled.filter("_is_value").select(*df.columns, "fitted")
