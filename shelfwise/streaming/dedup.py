"""Deduplicate redelivered messages while streaming them into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfwise.streaming.jobs import JobPaths, TableJob


def append_deduplicated(
    messages: DataFrame,
    key: str,
    message_id_col: str,
    table: str,
    paths: JobPaths,
    n_salts: int = 64,
) -> TableJob:
    """Append one message per `key` to a named table, no matter how far apart its duplicates arrive.

    The table's files are stored at the job's output path with a commit log, so readers see only complete batches
    and can read the table as a stream. Messages are first deduplicated within `n_salts` salt buckets, so a burst of
    redeliveries for one key does not overload a single task. `n_salts` must not change between runs.
    """
    spark = messages.sparkSession
    salted = messages.withColumn("_salt", pmod(xxhash64(message_id_col), lit(n_salts)))
    deduplicated = (
        salted.dropDuplicates([key, "_salt"]).drop("_salt").dropDuplicates([key])
    )

    def read_results() -> DataFrame:
        spark.catalog.refreshTable(table)
        return spark.table(table)

    writer = deduplicated.writeStream.format("parquet").option("path", paths.output)
    return TableJob(spark, paths, writer, read_results, table=table)
