"""Scratch space on storage shared by all executors.

Intermediate results are written there as Parquet. This truncates lineage, survives executor loss,
and gives the optimiser accurate size statistics for choosing join strategies.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession

from shelfwise.session import scoped_settings, get_shuffle_partitions
from shelfwise.sources import filesystem, snapshots

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # A row may hold megabytes of packed values, and by default Parquet buffers 100 rows before checking the page size.
    "parquet.page.size.row.check.min": "2",
}
# A thread-local Spark property. Unlike a module-level variable, it is never serialized into task closures.
_JOB_FOLDER_KEY = "shelfwise.jobFolder"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder, falling back to a temporary folder only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return SparkFiles.getRootDirectory()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current job's scratch folder, or the application's if outside a job scope."""
    sc = spark.sparkContext
    parent = (
        sc.getLocalProperty(_JOB_FOLDER_KEY)
        or f"{get_shared_folder(spark)}/shelfwise-{sc.applicationId}"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def job_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up all scratch space allocated within the block, so it does not accumulate in a long-lived session.

    Results may be backed by scratch tables, so show or save them before the block exits.
    """
    folder = new_scratch_folder(spark, "job")
    outer_folder = spark.sparkContext.getLocalProperty(_JOB_FOLDER_KEY)
    spark.sparkContext.setLocalProperty(_JOB_FOLDER_KEY, folder)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_JOB_FOLDER_KEY, outer_folder)
        filesystem.remove_scratch(spark, folder)


def publishing(
    spark: SparkSession, output: str | None, prefix: str
) -> AbstractContextManager[str]:
    """Provide a folder for a job's outputs and publish it as the next version of `output` when the block exits.

    If `output` is not set, the outputs are written to scratch space.
    """
    return snapshots.new_version(spark, output or new_scratch_folder(spark, prefix))


def store(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as the new Parquet table `name` inside `folder` and return the stored table."""
    path = f"{folder}/{name}"
    df.write.partitionBy(*partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` in scratch space so it can be read repeatedly without recomputation."""
    return store(df, new_scratch_folder(df.sparkSession, prefix), "rows")


class BucketedScratch:
    """An append-only scratch table bucketed by `key`, so joins and aggregations on that column need not shuffle it."""

    def __init__(self, spark: SparkSession, key: str, prefix: str):
        self._spark = spark
        self._folder = filesystem.qualify_path(spark, new_scratch_folder(spark, prefix))
        self._layout = (
            f"CLUSTERED BY ({key}) INTO {get_shuffle_partitions(spark)} BUCKETS"
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` and return the full table."""
        spark = df.sparkSession
        name = f"shelfwise_{uuid.uuid4().hex}"
        columns = df.schema.toNullable().toDDL()
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet {self._layout} LOCATION {{path}}",
            path=self._folder,
        )
        try:
            with scoped_settings(spark, _STEP_SETTINGS):
                df.write.insertInto(name)
            return spark.table(name)
        finally:
            # The query plan retains the bucketing spec, and dropping an external table leaves its files in place.
            spark.sql(f"DROP TABLE {name}")

    def close(self) -> None:
        """Delete the table's data files."""
        filesystem.remove_scratch(self._spark, self._folder)


class Scratch(AbstractContextManager):
    """Manages a job's intermediate tables and deletes them when the `with` block exits."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark, self._purpose = spark, prefix
        self._folder = new_scratch_folder(spark, prefix)
        self._tables: list[DataFrame] = []

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` for use within the block."""
        with scoped_settings(self._spark, _STEP_SETTINGS):
            self._tables.append(store(df, self._folder, str(len(self._tables))))
        return self._tables[-1]

    def release(self, stored_df: DataFrame) -> None:
        """Delete a table returned by `store` before the block exits."""
        (index,) = (
            index for index, table in enumerate(self._tables) if table is stored_df
        )
        filesystem.remove_scratch(self._spark, f"{self._folder}/{index}")

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize the job's result so it remains available after the block exits."""
        with scoped_settings(self._spark, _STEP_SETTINGS):
            return materialize(df, self._purpose)

    def __exit__(self, *error) -> None:
        filesystem.remove_scratch(self._spark, self._folder)


class LoopState:
    """The state table that an iterative job rewrites in each iteration.

    Each version may be computed from the previous one, which is then deleted. A job therefore stores
    at most two versions regardless of the number of iterations.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._folder = new_scratch_folder(spark, prefix)
        self._version = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Store the next version and return it."""
        stored_df = store(df, self._folder, str(self._version + 1))
        if self._version:
            filesystem.remove_scratch(
                df.sparkSession, f"{self._folder}/{self._version}"
            )
        self._version += 1
        return stored_df

    def save_counting(self, df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
        """Store the next version and return it with the number of rows matching `condition`."""
        stored_df = self.save(df)
        return stored_df, stored_df.filter(condition).count()
