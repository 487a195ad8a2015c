"""Row counts over shared event-time windows for multiple feeds, any of which may stall.

A feed's watermark is its latest event time minus its allowed lateness. Under the "min" policy a window closes when all
watermarks have passed it: a stalled feed loses no rows, but results are delayed and state grows. Under "max" the
fastest feed closes it: results are timely and state stays small, but the stalled feed's rows are dropped as late.

Spark's built-in watermarking keeps only the global watermark across a restart, and reports dropped rows as one total.
This module therefore saves the per-feed watermarks and open windows with each batch, and attributes every dropped row
to its feed and window.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from shelfwise.functions import not_null
from shelfwise.functions.temporal import (
    MICROSECOND,
    epoch_micros,
    slot_start,
    time_bucket,
)
from shelfwise.session import create_small_dataframe
from shelfwise.sources import filesystem
from shelfwise.streaming.jobs import BatchLog, JobPaths, StreamJob
from shelfwise.workspace import Scratch, store

WATERMARK_POLICIES = {"min": min, "max": max}
WINDOWS_SCHEMA = (
    "policy string, feed string, window_start timestamp_ntz, n_rows bigint, fate string"
)
REPORT_SCHEMA = (
    "policy string, closed_windows bigint, open_windows bigint, dropped_rows bigint"
)
# The watermark, in microseconds, of a feed that has sent no rows yet.
_MIN_TIMESTAMP = -(2**63)


@dataclass(frozen=True)
class FeedCounter:
    """Counts rows per feed and window under each of the watermark `policies`. `lateness` is keyed by feed name."""

    spark: SparkSession
    folders: JobPaths
    lateness: Mapping[str, timedelta]
    policies: Sequence[str] = ("min",)
    window: timedelta = timedelta(hours=1)

    def __post_init__(self):
        if not self.policies or not set(self.policies) <= WATERMARK_POLICIES.keys():
            raise ValueError(f"choose policies among {sorted(WATERMARK_POLICIES)}")

    def follow(self, feeds: Mapping[str, DataFrame]) -> StreamJob:
        """Build the job that counts each feed by `ts` window. Rows with a null `ts` are ignored; duplicates count."""
        if feeds.keys() != self.lateness.keys():
            raise ValueError("give one lateness for each feed")
        tagged_streams = (
            df.filter(not_null("ts")).select(lit(name).alias("feed"), "ts")
            for name, df in feeds.items()
        )
        writer = functools.reduce(
            DataFrame.union, tagged_streams
        ).writeStream.foreachBatch(self._count)
        return StreamJob(self.spark, self.folders, writer, self.totals)

    def settled(self) -> DataFrame:
        """Return the final counts by batch: `fate` is "closed" (once per window) or "dropped" (late rows)."""
        return self._log("settled").read(f"{WINDOWS_SCHEMA}, batch_id bigint")

    def open_windows(self) -> DataFrame:
        """Return the running counts of the open windows, the only counts carried into the next batch."""
        return (
            self._log("state")
            .read_last(WINDOWS_SCHEMA, "windows")
            .filter("fate = 'open'")
        )

    def reports(self) -> DataFrame:
        """Return the number of closed windows, open windows and dropped rows per batch and policy."""
        return self._log("reports").read(f"batch_id bigint, {REPORT_SCHEMA}")

    def totals(self) -> DataFrame:
        """Return (policy, feed, window_start, n_rows, counted, dropped) for all windows, closed or open."""
        dropped = F.sum(when(col("fate") == "dropped", col("n_rows")).otherwise(0))
        windows = (
            self.settled()
            .drop("batch_id")
            .union(self.open_windows())
            .groupBy("policy", "feed", "window_start")
        )
        n_rows = F.sum("n_rows")
        return windows.agg(
            n_rows.alias("n_rows"),
            (n_rows - dropped).alias("counted"),
            dropped.alias("dropped"),
        )

    def _log(self, name: str) -> BatchLog:
        return BatchLog(self.spark, f"{self.folders.output}/{name}")

    def _count(self, batch: DataFrame, batch_id: int) -> None:
        """Process a batch. State is committed last, so an interrupted batch is recomputed; appends are idempotent."""
        state_log = self._log("state")
        if state_log.has(batch_id):
            return
        prev_folder = next(state_log.folders(), None)
        prev_watermarks = (
            json.loads(filesystem.read_text(self.spark, f"{prev_folder}/marks.json"))
            if prev_folder
            else {}
        )
        with Scratch(self.spark, "feed-batch") as scratch, state_log.commit(
            batch_id
        ) as folder:
            windows = batch.groupBy(
                "feed",
                slot_start(time_bucket("ts", self.window), self.window).alias(
                    "window_start"
                ),
            )
            batch_counts = scratch.store(
                windows.agg(count("*").alias("n_rows"), F.max("ts").alias("latest"))
            )
            watermarks = dict(prev_watermarks)
            for feed, max_event_time in (
                batch_counts.groupBy("feed")
                .agg(epoch_micros(F.max("latest")))
                .collect()
            ):
                watermarks[feed] = max(
                    max_event_time - self.lateness[feed] // MICROSECOND,
                    prev_watermarks.get(feed, _MIN_TIMESTAMP),
                )

            policy = explode(lit(sorted(set(self.policies)))).alias("policy")
            partial_counts = batch_counts.select(
                policy, "feed", "window_start", "n_rows"
            ).union(self.open_windows().drop("fate"))
            status = (
                when(self._is_closed(prev_watermarks), "dropped")
                .when(self._is_closed(watermarks), "closed")
                .otherwise("open")
            )
            window_counts = partial_counts.groupBy(
                "policy", "feed", "window_start"
            ).agg(F.sum("n_rows").alias("n_rows"))
            classified_windows = store(
                window_counts.withColumn("fate", status), folder, "windows"
            )
            self._log("settled").append(
                classified_windows.filter("fate != 'open'"), batch_id
            )
            self._log("reports").append(self._report(classified_windows), batch_id)
            filesystem.write_text(
                self.spark, f"{folder}/marks.json", json.dumps(watermarks)
            )

    def _is_closed(self, watermarks: Mapping[str, int]) -> Column:
        """Return whether the global watermark under a row's policy has reached the end of its window."""
        feed_watermarks = [
            watermarks.get(feed, _MIN_TIMESTAMP) for feed in self.lateness
        ]
        global_watermark = coalesce(
            *(
                when(col("policy") == name, combine(feed_watermarks))
                for name, combine in WATERMARK_POLICIES.items()
            )
        )
        return (
            epoch_micros("window_start") + self.window // MICROSECOND
            <= global_watermark
        )

    def _report(self, classified_windows: DataFrame) -> DataFrame:
        stats = (
            classified_windows.groupBy("policy", "fate")
            .agg(count_distinct("window_start"), F.sum("n_rows"))
            .collect()
        )
        counts = {
            (policy, status): n_rows if status == "dropped" else n_windows
            for policy, status, n_windows, n_rows in stats
        }
        statuses = ("closed", "open", "dropped")
        report_rows = [
            (policy, *(counts.get((policy, status), 0) for status in statuses))
            for policy in sorted(set(self.policies))
        ]
        return create_small_dataframe(self.spark, report_rows, REPORT_SCHEMA)
