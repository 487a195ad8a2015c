"""Blockwise comparison of two large tables, without broadcasting either or loading it into a single task."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_LANE = 50_000


def compare_in_tiles(
    queries: DataFrame,
    key_col: str,
    blocks: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compare(query_batch, block)` to each block and the batches of query rows that request it.

    `queries` must be materialized and list each row's requested block numbers in `wanted`; `blocks` must have a
    `block` column. Queries are hash-bucketed by `key_col`, and a block is sent only to the buckets that request it.
    """
    n_buckets = max(
        queries.count() // ROWS_PER_LANE + 1,
        queries.sparkSession.sparkContext.defaultParallelism,
    )
    tile_cols = ["lane", "block"]

    def explode_queries() -> DataFrame:
        bucketed = queries.withColumn("lane", pmod(xxhash64(key_col), lit(n_buckets)))
        return bucketed.withColumn(
            "block", explode(col("wanted").cast("array<bigint>"))
        ).drop("wanted")

    def compare_tile(query_batch: pa.Table, block: pa.Table) -> pa.Table:
        return compare(query_batch, block) if len(block) else empty_result

    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    replicas = explode_queries().select(*tile_cols).distinct().join(blocks, "block")
    return (
        explode_queries()
        .groupBy(*tile_cols)
        .cogroup(replicas.groupBy(*tile_cols))
        .applyInArrow(compare_tile, schema)
    )
