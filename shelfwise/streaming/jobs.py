"""Shared infrastructure for streaming jobs: paths, query execution and an exactly-once micro-batch sink."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shelfwise.session import scoped_settings
from shelfwise.sources import filesystem, snapshots
from shelfwise.workspace import new_scratch_folder

LATE_ROWS_MESSAGE = "some rows arrived after their window had closed and were dropped"
# On a local disk, Hadoop already writes its own checksums, and its default rename implementation spawns several
# processes for every state file.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class JobPaths:
    """A job's checkpoint and output locations. A job restarted with the same paths resumes from its checkpoint."""

    checkpoint: str
    output: str

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> JobPaths:
        root = new_scratch_folder(spark, purpose)
        return cls(f"{root}/checkpoint", f"{root}/output")


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start. `results` reads all of its output so far."""

    spark: SparkSession
    folders: JobPaths
    writer: DataStreamWriter
    results: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval `every`, such as "10 seconds", or `availableNow` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        on_local_disk = filesystem.qualify_path(
            self.spark, self.folders.checkpoint
        ).startswith("file:")
        settings = {
            **(_LOCAL_CHECKPOINT_SETTINGS if on_local_disk else {}),
            **self.settings,
        }
        # A query copies the session's settings on start, so they can be restored immediately afterwards.
        with scoped_settings(self.spark, settings):
            return self._launch(
                self.writer.option(
                    "checkpointLocation", self.folders.checkpoint
                ).trigger(**trigger)
            )

    def run_available(self) -> None:
        """Process the input that has arrived since the last run, then stop. Warn if the watermark dropped late rows."""
        query = self.start()
        query.awaitTermination()
        operators = (
            operator
            for progress in query.recentProgress
            for operator in progress.stateOperators
        )
        if any(operator.numRowsDroppedByWatermark for operator in operators):
            warnings.warn(LATE_ROWS_MESSAGE, stacklevel=2)

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.start()


@dataclass(frozen=True, kw_only=True)
class TableJob(StreamJob):
    """A job that appends to a named table."""

    table: str

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.toTable(self.table)


def read_state(
    spark: SparkSession, paths: JobPaths, **options: str
) -> DataFrame | None:
    """Return the (key, value) rows in a job's state store as of its last batch, or None if no batch has committed."""
    if not filesystem.list_names(spark, f"{paths.checkpoint}/commits"):
        return None
    return spark.read.load(paths.checkpoint, "statestore", **options)


@dataclass(frozen=True)
class BatchLog:
    """An idempotent sink that publishes one folder per micro-batch. Batches replayed after a restart aren't rewritten.

    Compaction is tiered: every `fan_in` appended batches are also merged into one table, every `fan_in` of those are
    merged again, and so on. A reader therefore opens only a few folders per tier, however long the job has run.
    """

    spark: SparkSession
    location: str
    fan_in: int = 32

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return snapshots.is_published(self.spark, self._location(batch_id))

    def commit(self, batch_id: int) -> AbstractContextManager[str]:
        """Return a context manager that yields a folder for the batch's tables and commits them atomically on exit."""
        return snapshots.new_version(self.spark, self._location(batch_id))

    def append(self, rows: DataFrame, batch_id: int, **side_tables: DataFrame) -> None:
        """Commit `rows` with their `batch_id`, plus any `side_tables` for `read_last`. Usable with `foreachBatch`."""
        if self.has(batch_id):
            # Force evaluation, since Spark only saves state if the batch is computed.
            rows.write.save(format="noop", mode="append")
            return
        rows = rows.withColumn("batch_id", lit(batch_id).cast("bigint"))
        with self.commit(batch_id) as folder:
            for name, table in {"rows": rows, **side_tables}.items():
                table.write.parquet(f"{folder}/{name}")
        if (span := self._span(batch_id)) > 1:
            input_paths = self._covering(first=batch_id + 1 - span)
            snapshots.publish(
                self.spark.read.schema(rows.schema).parquet(*input_paths),
                self._merged(batch_id),
            )

    def folders(self) -> Iterator[str]:
        """Yield the folders of the committed batches, newest first."""
        for batch_id in filter(self.has, self._newest_first()):
            yield snapshots.current_version(self.spark, self._location(batch_id))

    def read(self, schema: StructType | str, table: str = "rows") -> DataFrame:
        """Read a table's rows from all committed batches."""
        return self.spark.read.schema(schema).parquet(*self._covering(table=table))

    def read_last(self, schema: StructType | str, table: str = "rows") -> DataFrame:
        """Read a table's rows from the latest committed batch, or return an empty DataFrame if there is none."""
        latest_folder = next(self.folders(), None)
        return self.spark.read.schema(schema).parquet(
            *([f"{latest_folder}/{table}"] if latest_folder else [])
        )

    def _location(self, batch_id: int) -> str:
        return f"{self.location}/batch-{batch_id:010d}"

    def _merged(self, last_batch_id: int) -> str:
        return f"{self._location(last_batch_id)}/merged"

    def _newest_first(self) -> list[int]:
        names = filesystem.list_names(self.spark, self.location)
        return [
            int(name.removeprefix("batch-"))
            for name in reversed(names)
            if name.startswith("batch-")
        ]

    def _span(self, batch_id: int) -> int:
        """Return how many batches to compact, ending at this one: the largest power of `fan_in` dividing `batch_id + 1`."""
        span = 1
        while (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span

    def _covering(self, first: int = 0, table: str = "rows") -> Iterator[str]:
        """Yield the fewest paths that cover each batch from `first` onward exactly once, skipping incomplete compactions."""
        batch_id = next(iter(self._newest_first()), -1)
        while batch_id >= first:
            span = self._span(batch_id)
            location = self._merged(batch_id)
            if span == 1 or not snapshots.is_published(self.spark, location):
                span, location = 1, self._location(batch_id)
            if folder := next(snapshots.committed_versions(self.spark, location), None):
                yield f"{folder}/{table}"
            batch_id -= span
