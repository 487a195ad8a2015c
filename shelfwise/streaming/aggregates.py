"""Publish streaming aggregates, either as running values or once per window when it closes."""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    pmod,
    timestamp_micros,
    unix_micros,
    window,
)

from shelfwise.functions import not_null
from shelfwise.functions.temporal import MICROSECOND, as_instant, as_utc_timestamp_ntz
from shelfwise.operators.blocks import choose_num_blocks
from shelfwise.streaming.jobs import (
    LATE_ROWS_MESSAGE,
    BatchLog,
    JobPaths,
    StreamJob,
    read_state,
)

EVENT_TIME = "event_time"
# Spark treats a row exactly at the watermark as late, so the minimum delay is the watermark's resolution.
MIN_WATERMARK_DELAY = timedelta(milliseconds=1)
# Spark's watermark starts in 1970 and drops earlier rows. Shift event time forward to support dates back to year 1.
EVENT_TIME_OFFSET = timedelta(days=720_000)
_COUNTS_PER_TASK = 1_000_000


def interval(length: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{length // MICROSECOND} microseconds"


def with_event_time(
    df: DataFrame,
    ts_col: str,
    delay: timedelta | None,
    offset: timedelta = EVENT_TIME_OFFSET,
) -> DataFrame:
    """Drop rows with a null `ts_col` and add `ts_col + offset` as `EVENT_TIME`, watermarked if `delay` is given."""
    events = df.filter(not_null(ts_col)).withColumn(
        EVENT_TIME, as_instant(col(ts_col) + lit(offset))
    )
    return (
        events if delay is None else events.withWatermark(EVENT_TIME, interval(delay))
    )


@dataclass(frozen=True)
class WindowConfig:
    """Sliding windows of `length` that start at every multiple of `slide`, or tumbling windows by default."""

    length: timedelta
    slide: timedelta | None = None

    def __post_init__(self):
        if self.slide is not None and not timedelta(0) < self.slide <= self.length:
            raise ValueError("the slide must be positive and no longer than the window")

    def column(self) -> Column:
        slide = self.slide or self.length
        return window(
            EVENT_TIME,
            interval(self.length),
            interval(slide),
            interval(EVENT_TIME_OFFSET % slide),
        )

    def pane(self) -> Column:
        """Round `EVENT_TIME` down to its pane. Panes never cross a window boundary, so window membership is unchanged."""
        pane_micros = math.gcd(
            self.length // MICROSECOND, (self.slide or self.length) // MICROSECOND
        )
        micros = unix_micros(EVENT_TIME)
        return timestamp_micros(
            micros - pmod(micros - EVENT_TIME_OFFSET // MICROSECOND, lit(pane_micros))
        )


def unpack_window(df: DataFrame, name: str = "window") -> DataFrame:
    """Replace a window struct with leading `timestamp_ntz` columns `<name>_start` and `<name>_end`."""
    bounds = [
        (as_utc_timestamp_ntz(col(name)[bound]) - lit(EVENT_TIME_OFFSET)).alias(
            f"{name}_{bound}"
        )
        for bound in ("start", "end")
    ]
    return df.select(*bounds, *(column for column in df.columns if column != name))


def publish_updates(
    aggregate: DataFrame,
    keys: Sequence[str],
    paths: JobPaths,
    on_row: Callable[[Row], None] | None = None,
) -> StreamJob:
    """Publish the groups updated by each micro-batch. The results hold the latest values for each group.

    `on_row` is called on the executors at least once for every published row.
    """
    spark = aggregate.sparkSession
    log = BatchLog(spark, paths.output)
    schema = f"{aggregate.schema.toDDL()}, batch_id bigint"

    def publish_batch(updates: DataFrame, batch_id: int) -> None:
        log.append(updates, batch_id)
        if on_row:
            log.read_last(aggregate.schema).foreach(on_row)

    def read_results() -> DataFrame:
        latest_values = [
            max_by(name, "batch_id").alias(name)
            for name in aggregate.columns
            if name not in keys
        ]
        return log.read(schema).groupBy(*keys).agg(*latest_values)

    return StreamJob(
        spark,
        paths,
        aggregate.writeStream.outputMode("update").foreachBatch(publish_batch),
        read_results,
    )


def count_in_windows(
    events: DataFrame,
    windows: WindowConfig,
    keys: Sequence[str],
    build_report: Callable[[DataFrame], DataFrame],
    paths: JobPaths,
) -> StreamJob:
    """Count events per window and key. When the watermark passes a window, emit it once and evict its state.

    `build_report` receives whole windows as (window_start, window_end, keys, count) and may be any batch query.
    The results also include windows that are still open, read from the job's state.
    """
    if keys:
        return _count_per_key(events, windows, keys, build_report, paths)
    spark = events.sparkSession
    log = BatchLog(spark, paths.output)
    counts = events.groupBy(windows.column()).count()

    def publish_batch(closed_windows: DataFrame, batch_id: int) -> None:
        log.append(build_report(unpack_window(closed_windows)), batch_id)

    def read_results() -> DataFrame:
        state = read_state(spark, paths)
        open_windows = (
            spark.createDataFrame([], counts.schema)
            if state is None
            else state.select("key.*", "value.count")
        )
        provisional = build_report(unpack_window(open_windows))
        return log.read(provisional.schema).union(provisional)

    return StreamJob(
        spark, paths, counts.writeStream.foreachBatch(publish_batch), read_results
    )


def _count_per_key(
    events: DataFrame,
    windows: WindowConfig,
    keys: Sequence[str],
    build_report: Callable[[DataFrame], DataFrame],
    paths: JobPaths,
) -> StreamJob:
    """Count events per window and key without using Spark's state store.

    Spark's watermark lags one batch behind, so the state store would hold every window and key of a large batch.
    Instead, each micro-batch is counted with a batch aggregation and closes its own windows. Only the counts of open
    windows are carried forward, in a table committed atomically with the batch's results.
    """
    spark = events.sparkSession
    delay_ms = events.schema[EVENT_TIME].metadata.get("spark.watermarkDelayMs")
    if delay_ms is None:
        raise ValueError("the events need a lateness, or no window would ever close")
    log = BatchLog(spark, paths.output)
    window_end = unix_micros("window.end")
    key_ddl = events.select(*keys).schema.toNullable().toDDL()
    state_schema = f"window struct<start timestamp, end timestamp>, {key_ddl}, count bigint, watermark bigint"
    windows_per_event = math.ceil(windows.length / (windows.slide or windows.length))

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if log.has(batch_id):
            return
        prev_state = BatchLog(batch.sparkSession, paths.output).read_last(
            state_schema, "open"
        )
        prev_watermark = prev_state.agg(F.max("watermark")).first()[0] or 0
        micros = unix_micros(EVENT_TIME)
        n_events, min_micros, max_micros = batch.agg(
            count("*"), F.min(micros), F.max(micros)
        ).first()
        watermark = max(prev_watermark, (max_micros or 0) - 1000 * delay_ms)

        n_partitions = choose_num_blocks(
            spark, windows_per_event * n_events, _COUNTS_PER_TASK
        )
        panes = batch.groupBy(windows.pane().alias(EVENT_TIME), *keys).count()

        def assign_windows(pane_counts: DataFrame) -> DataFrame:
            return pane_counts.select(windows.column().alias("window"), *keys, "count")

        def merge_counts(pane_counts: DataFrame, condition: Column) -> DataFrame:
            partials = (
                assign_windows(pane_counts)
                .filter(window_end > prev_watermark)
                .union(prev_state.drop("watermark"))
                .filter(condition)
            )
            grouped = partials.repartition(n_partitions, "window", *keys).groupBy(
                "window", *keys
            )
            return grouped.agg(F.sum("count").alias("count"))

        if (
            n_events
            and min_micros < prev_watermark
            and not assign_windows(panes).filter(window_end <= prev_watermark).isEmpty()
        ):
            warnings.warn(LATE_ROWS_MESSAGE, stacklevel=2)
        recent_panes = panes.filter(micros > watermark - windows.length // MICROSECOND)
        open_windows = merge_counts(recent_panes, window_end > watermark).withColumn(
            "watermark", lit(watermark).cast("bigint")
        )
        log.append(
            build_report(unpack_window(merge_counts(panes, window_end <= watermark))),
            batch_id,
            open=open_windows,
        )

    def read_results() -> DataFrame:
        provisional = build_report(
            unpack_window(log.read_last(state_schema, "open").drop("watermark"))
        )
        return log.read(provisional.schema).union(provisional)

    return StreamJob(
        spark,
        paths,
        events.select(EVENT_TIME, *keys).writeStream.foreachBatch(publish_batch),
        read_results,
    )
