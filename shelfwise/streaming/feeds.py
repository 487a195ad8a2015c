"""Input feeds for streaming jobs: live streams of new files, or replays of stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.types import StructType

from shelfwise.functions.temporal import epoch_micros
from shelfwise.sources import filesystem
from shelfwise.sources.tables import SCHEMAS, read_table
from shelfwise.streaming.jobs import JobPaths, StreamJob
from shelfwise.workspace import new_scratch_folder

_DELIVERY_COLUMN = "delivery"


def watch_folder(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder or any of its subfolders."""
    return spark.readStream.schema(schema).parquet(folder, recursiveFileLookup=True)


class Replay:
    """Replays a table as a stream by partitioning it into deliveries and moving them one by one to a watched folder.

    Read and write parallelism scales with the size of a delivery. Delivery numbers in `scheduled` are delivered even
    when empty, which keeps multiple replays in sync.
    """

    def __init__(
        self, table: DataFrame, delivery_no: Column, scheduled: Iterable[int] = ()
    ):
        self._spark = table.sparkSession
        self._schema = table.schema
        root = new_scratch_folder(self._spark, "replay")
        self._waiting = f"{root}/waiting"
        self._inbox = f"{root}/inbox"
        table.withColumn(_DELIVERY_COLUMN, delivery_no).write.partitionBy(
            _DELIVERY_COLUMN
        ).parquet(self._waiting)
        for folder in (
            self._inbox,
            *(f"{self._waiting}/{_DELIVERY_COLUMN}={number}" for number in scheduled),
        ):
            filesystem.make_folder(self._spark, folder)
        partitions = [
            name
            for name in filesystem.list_names(self._spark, self._waiting)
            if name.startswith(_DELIVERY_COLUMN)
        ]
        self._pending = sorted(partitions, key=lambda name: int(name.partition("=")[2]))

    @classmethod
    def in_order(cls, table: DataFrame, position: Column, deliveries: int) -> Replay:
        """Split a table into similarly sized deliveries by ascending numeric `position`, keeping ties together."""
        quantiles = [i / deliveries for i in range(1, deliveries + 1)]
        cut_points = (
            table.agg(percentile_approx(position, quantiles, 1000)).first()[0] or []
        )
        return cls(
            table,
            sum(((position > cut).cast("int") for cut in cut_points[:-1]), lit(0)),
        )

    @classmethod
    def by_arrival(cls, table: DataFrame, deliveries: int = 3) -> Replay:
        """Split a table into deliveries ordered by `arrived_at`."""
        return cls.in_order(table, epoch_micros("arrived_at"), deliveries)

    def stream(self) -> DataFrame:
        """Return the delivered rows as a streaming DataFrame."""
        return watch_folder(self._spark, self._inbox, self._schema)

    def deliver(self) -> bool:
        """Move the next delivery into the watched folder. Return False if none remain."""
        if not self._pending:
            return False
        name = self._pending.pop(0)
        filesystem.rename(
            self._spark, f"{self._waiting}/{name}", f"{self._inbox}/{name}"
        )
        return True


def run_replay(job: StreamJob, *sources: Replay) -> DataFrame:
    """Run `job` over all deliveries and return its results. It stops after each and resumes from its checkpoint."""
    # Disable no-data micro-batches, since the next delivery advances the watermark anyway.
    job = replace(
        job,
        settings={
            **job.settings,
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        },
    )
    _deliver_all(sources)
    job.run_available()
    while _deliver_all(sources):
        job.run_available()
    return job.results()


def _deliver_all(sources: tuple[Replay, ...]) -> bool:
    return sum(source.deliver() for source in sources) > 0


@dataclass(frozen=True)
class LiveFeed:
    """Streams from the table folders under `data_dir`. Files must appear in arrival order.

    With a trigger interval `every`, such as "10 seconds", a job runs until stopped; otherwise, until it has caught up.
    """

    spark: SparkSession
    data_dir: str
    folders: JobPaths
    every: str | None = None

    def stream(
        self,
        table: str,
        *columns: str,
        cut: Callable[[DataFrame], Replay] | None = None,
    ) -> DataFrame:
        """Stream the given columns from a table's new files. `cut` applies only to replays and is ignored."""
        return watch_folder(
            self.spark, f"{self.data_dir}/{table}.parquet", SCHEMAS[table]
        ).select(*columns)

    def run(self, job: StreamJob) -> DataFrame:
        job.start(self.every).awaitTermination()
        return job.results()


@dataclass(frozen=True)
class ReplayFeed:
    """Replays the tables under `data_dir` from the beginning, e.g. for a backfill."""

    spark: SparkSession
    data_dir: str
    folders: JobPaths
    _replays: list[Replay] = field(default_factory=list)

    def stream(
        self,
        table: str,
        *columns: str,
        cut: Callable[[DataFrame], Replay] | None = None,
    ) -> DataFrame:
        """Stream the given columns of a table, split into deliveries by `cut` (in arrival order by default)."""
        replay = (cut or Replay.by_arrival)(
            read_table(self.spark, self.data_dir, table).select(*columns)
        )
        self._replays.append(replay)
        return replay.stream()

    def run(self, job: StreamJob) -> DataFrame:
        return run_replay(job, *self._replays)


Feed = LiveFeed | ReplayFeed


def replay_feed(spark: SparkSession, data_dir: str) -> ReplayFeed:
    """Create a replay feed with its checkpoint and output in scratch space."""
    return ReplayFeed(spark, data_dir, JobPaths.scratch(spark, "stream"))
