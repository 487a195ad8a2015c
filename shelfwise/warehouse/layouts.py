"""Read-optimized storage layouts: globally sorted tables and bucketed tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct

from shelfwise.functions.temporal import timestamp_literal
from shelfwise.operators.ordered import (
    BLOCK,
    Scan,
    split_into_blocks,
    row_number,
    scan_blocks,
)
from shelfwise.operators.skew import SALT, HotKeys
from shelfwise.sources import snapshots
from shelfwise.workspace import store


def publish_sorted(
    df: DataFrame, order: Sequence[str], location: str, **scans: Scan
) -> DataFrame:
    """Publish `df` as sorted files with non-overlapping ranges, nulls last, and return the stored table.

    Adds a zero-based `position` and one column per entry in `scans`, computed over the same sort order. Each scan
    block is written as its own `range_no` partition, so the data is shuffled only once.
    """
    null_flags = {f"_no_{name}": col(name).isNull() for name in order}
    sort_keys = [name for pair in zip(null_flags, order, strict=True) for name in pair]
    numbered_df = scan_blocks(
        split_into_blocks(df.withColumns(null_flags), [], sort_keys),
        position=row_number(),
        **scans,
    )
    sorted_df = numbered_df.sortWithinPartitions(BLOCK, *sort_keys).select(
        *df.columns,
        (col("position") - 1).alias("position"),
        *scans,
        col(BLOCK).alias("range_no"),
    )
    with snapshots.new_version(df.sparkSession, location) as version_dir:
        return store(sorted_df, version_dir, "rows", partition_by=["range_no"])


def read_page(spark: SparkSession, location: str, offset: int, limit: int) -> DataFrame:
    """Read up to `limit` rows of a sorted table starting at position `offset`, skipping files outside that range."""
    df = snapshots.read_published(spark, location)
    return df.filter(col("position").between(offset, offset + limit - 1))


def read_time_range(
    spark: SparkSession, location: str, time_column: str, start: datetime, end: datetime
) -> DataFrame:
    """Read the rows from `start` (inclusive) to `end` (exclusive) of a table sorted by `time_column`."""
    df = snapshots.read_published(spark, location)
    return df.filter(
        (col(time_column) >= timestamp_literal(start.isoformat()))
        & (col(time_column) < timestamp_literal(end.isoformat()))
    )


def save_bucketed(df: DataFrame, table_name: str, key: str, buckets: int) -> None:
    """Save a catalog table bucketed and sorted by `key`. Identically bucketed tables join on `key` without a shuffle.

    Rows are repartitioned by bucket first, so each bucket is written as one file unless it contains a salted hot key.
    """
    salted_df = HotKeys.find(df, [key]).scatter(df, [key])
    repartitioned_df = salted_df.repartition(
        pmod(F.hash(key), lit(buckets)), SALT
    ).drop(SALT)
    repartitioned_df.write.bucketBy(buckets, key).sortBy(key).saveAsTable(
        table_name, "parquet", mode="overwrite"
    )


def aggregate_buckets(df: DataFrame, key: str, *aggregations: Column) -> DataFrame:
    """Aggregate a bucketed table by its bucket key, using a bucketed scan unless there is a hot key.

    A bucketed scan reads each bucket in a single task. With a hot key, grouping by a struct instead lets Spark read
    the files in regular input splits, at the cost of shuffling the partial aggregates.
    """
    if not HotKeys.find(df, [key]).hashes:
        return df.groupBy(key).agg(*aggregations)
    return (
        df.groupBy(struct(key).alias(key))
        .agg(*aggregations)
        .withColumn(key, col(key)[key])
    )
