"""Per-batch input and state metrics for streaming jobs."""

from __future__ import annotations

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from shelfwise.sources import filesystem

PROGRESS_SCHEMA = "batch_no bigint, input_rows bigint, keys_updated bigint, keys_total bigint, duration_ms bigint"
_EVENT_TIMEOUT_SECONDS = 120


class ProgressRecorder(StreamingQueryListener):
    """A listener that appends a metrics row to a JSON table for each non-empty batch of the named query."""

    def __init__(self, spark: SparkSession, query_name: str, folder: str):
        self._session = spark
        self._query_name = query_name
        self._folder = folder
        self._running = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event) -> None:
        if event.name == self._query_name:
            with self._changed:
                self._running.add(event.runId)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.name != self._query_name or not progress.numInputRows:
            return
        metrics = {
            "batch_no": progress.batchId,
            "input_rows": progress.numInputRows,
            "keys_updated": sum(
                operator.numRowsUpdated for operator in progress.stateOperators
            ),
            "keys_total": sum(
                operator.numRowsTotal for operator in progress.stateOperators
            ),
            "duration_ms": progress.batchDuration,
        }
        path = f"{self._folder}/batch-{progress.batchId}-{progress.runId}.json"
        filesystem.write_text(self._session, path, json.dumps(metrics))

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()

    def wait_until_stopped(self) -> None:
        """Wait for each run's termination event. Events are asynchronous but ordered, so none is pending after it."""
        with self._changed:
            if not self._changed.wait_for(
                lambda: not self._running, _EVENT_TIMEOUT_SECONDS
            ):
                raise TimeoutError(f"the query {self._query_name} has not stopped")


@contextmanager
def recording_progress(
    spark: SparkSession, query_name: str, folder: str
) -> Iterator[None]:
    """Record progress metrics for the runs of a named query that start and stop within the block."""
    filesystem.make_folder(spark, folder)
    recorder = ProgressRecorder(spark, query_name, folder)
    spark.streams.addListener(recorder)
    try:
        yield
        recorder.wait_until_stopped()
    finally:
        spark.streams.removeListener(recorder)


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Read the metrics table written by `recording_progress`."""
    return spark.read.json(folder, PROGRESS_SCHEMA)
