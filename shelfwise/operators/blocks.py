"""Block-level lookups: fetch wide rows, such as vectors, once per block instead of once per row."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfwise.functions import ColumnOrName


def choose_num_blocks(spark: SparkSession, n_items: int, block_size: int) -> int:
    """Return a block count that averages at most `block_size` items per block, with at least one block per core."""
    return max(n_items // block_size + 1, spark.sparkContext.defaultParallelism)


def hash_to_block(key: ColumnOrName, n_blocks: int) -> Column:
    """Hash a key to a zero-based block id."""
    return pmod(xxhash64(key), lit(n_blocks)).cast("int")


def group_by_block(
    df: DataFrame, n_blocks: int, block_col: str = "block"
) -> GroupedData:
    """Group by an integer block id below `n_blocks`, with one partition per id so no task gets several blocks."""
    # Two cogrouped DataFrames may share lineage; Spark can only disambiguate their columns once they are re-aliased.
    return df.toDF(*df.columns).repartitionById(n_blocks, block_col).groupBy(block_col)


def look_up_in_blocks(
    df: DataFrame,
    n_blocks: int,
    block_keys: DataFrame,
    lookup: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func(rows, lookup_rows)` to each `block` of `df`.

    `block_keys` holds the distinct (block, key) pairs to look up, so even a hot key is shuffled only once per block.
    """
    matched = block_keys.join(lookup, block_keys.drop("block").columns)
    return (
        group_by_block(df, n_blocks)
        .cogroup(group_by_block(matched, n_blocks))
        .applyInArrow(func, schema)
    )
