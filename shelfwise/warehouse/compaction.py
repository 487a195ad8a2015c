"""Small-file compaction. Planning uses only file sizes, and the table's data is never shuffled."""

from __future__ import annotations

import bisect
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from shelfwise.operators.blocks import choose_num_blocks
from shelfwise.warehouse.listed import ManifestTable
from shelfwise.warehouse.transforms import MATCH_ALL, Filter, column
from shelfwise.workspace import Scratch

TARGET_BYTES = 128 << 20
# Maximum number of concurrent jobs. Each file group is rewritten by one single-task job.
_MAX_JOBS = 256
TRACED_ROWS_PER_TASK = 250_000


def bin_pack(sizes: Sequence[int], capacity: int) -> list[int]:
    """Return the bin ID for each size, using best-fit decreasing. Any two bins combined exceed `capacity`."""
    bin_ids, bins_by_free_space = [0] * len(sizes), []
    for item_index in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        best_fit = bisect.bisect_left(bins_by_free_space, (sizes[item_index],))
        free_space, bin_ids[item_index] = (
            bins_by_free_space.pop(best_fit)
            if best_fit < len(bins_by_free_space)
            else (capacity, len(bins_by_free_space))
        )
        bisect.insort(
            bins_by_free_space, (free_space - sizes[item_index], bin_ids[item_index])
        )
    return bin_ids


def plan_compaction(
    table: ManifestTable, target_bytes: int = TARGET_BYTES, where: Filter = MATCH_ALL
) -> DataFrame:
    """Return one row per output file, with the input `files` (path, adopted) it replaces and their total `bytes`.

    Within each partition, files smaller than half of `target_bytes` are bin-packed, without splitting, into groups
    of at most `target_bytes`. Single-file groups need no rewrite and are omitted.
    """
    if target_bytes < 1:
        raise ValueError("the target size must be positive")

    def assign_bins(files: pa.Table) -> pa.Table:
        files = files.select(["path", "adopted", "bytes"]).sort_by("path")
        bin_ids = pa.array(
            bin_pack(files["bytes"].to_pylist(), target_bytes), pa.int64()
        )
        return files.append_column(
            "partition", pa.repeat(files["path"][0], len(files))
        ).append_column("bin", bin_ids)

    partition_key = struct(lit(0), *map(column, table.layout.partitions())).alias(
        "partition"
    )
    small_files = (
        table.files(where)
        .filter(2 * col("bytes") < target_bytes)
        .select(partition_key, "path", "adopted", "bytes")
    )
    schema = "path string, adopted boolean, bytes bigint, partition string, bin bigint"
    file_groups = (
        small_files.groupBy("partition")
        .applyInArrow(assign_bins, schema)
        .groupBy("partition", "bin")
    )
    files = sort_array(collect_list(struct("path", "adopted"))).alias("files")
    return (
        file_groups.agg(files, F.sum("bytes").alias("bytes"))
        .filter("size(files) > 1")
        .select("files", "bytes")
    )


def merged_rows(table: ManifestTable, files: Sequence[Row]) -> DataFrame:
    """Read a file group into a single partition, so that one task scans the files sequentially."""
    return table.read_files(files).coalesce(1)


def compact(
    spark: SparkSession,
    location: str,
    target_bytes: int = TARGET_BYTES,
    where: Filter = MATCH_ALL,
) -> ManifestTable:
    """Compact a manifest table or any Parquet directory according to `plan_compaction` and return the updated table.

    The compacted files replace the small ones in one atomic commit, so an interrupted run has no effect. No version
    is created if there is nothing to compact. `where` limits compaction to the files that the filter would scan.
    """
    table = ManifestTable.adopt(spark, location)
    with Scratch(spark, "compaction") as scratch:
        plan = scratch.store(plan_compaction(table, target_bytes, where))
        if not (file_groups := plan.collect()):
            return table

        def write_compacted_files(output_dir: str) -> None:
            @inheritable_thread_target(spark)
            def compact_group(group_id: int, group: Row) -> None:
                merged_rows(table, group.files).write.option(
                    "maxRecordsPerFile", 0
                ).parquet(f"{output_dir}/{group_id}")

            with ThreadPoolExecutor(
                min(spark.sparkContext.defaultParallelism, _MAX_JOBS)
            ) as pool:
                list(pool.map(compact_group, range(len(file_groups)), file_groups))

        return table.replace_files(plan.select(inline("files")), write_compacted_files)


def trace_rows(before: ManifestTable, after: ManifestTable, key: str) -> DataFrame:
    """Return the rows of `after` with the (path, bytes) of the file containing each `key` in `before` and `after`.

    Paths are longer than most rows but compress so well that Spark would assign far too many rows to one task. The
    join therefore carries only path hashes, in fixed-size partitions, and the full paths are joined back at the end.
    """
    n_tasks = choose_num_blocks(
        after.spark,
        after.files().agg(F.sum("n_rows")).first()[0] or 0,
        TRACED_ROWS_PER_TASK,
    )

    def read_with_path_hash(table: ManifestTable, name: str) -> DataFrame:
        df = table.read(file_column=name).withColumn(
            f"_{name}", xxhash64(f"{name}.path")
        )
        return df.drop(name).repartition(n_tasks, key)

    lineage_df = read_with_path_hash(after, "after").join(
        read_with_path_hash(before, "before").select(key, "_before"), key
    )
    for name, table in {"before": before, "after": after}.items():
        files = table.files().select(
            xxhash64("path").alias(f"_{name}"), struct("path", "bytes").alias(name)
        )
        lineage_df = lineage_df.join(broadcast(files), f"_{name}", "left").drop(
            f"_{name}"
        )
    return lineage_df
