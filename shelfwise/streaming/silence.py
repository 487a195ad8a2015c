"""Inactivity alerts, implemented with custom per-key state and event-time timeouts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfwise.functions import not_null
from shelfwise.functions.temporal import slot_start, time_bucket
from shelfwise.streaming.aggregates import (
    EVENT_TIME,
    MIN_WATERMARK_DELAY,
    with_event_time,
)
from shelfwise.streaming.jobs import BatchLog, JobPaths, StreamJob, read_state

_SECOND = timedelta(seconds=1)
# Event times pass through pandas, whose timestamps overflow in 2262, so they are shifted forward by only a century.
_EVENT_TIME_OFFSET = timedelta(days=36_525)


def alert_on_inactivity(
    events: DataFrame, key_col: str, timeout: timedelta, folders: JobPaths
) -> StreamJob:
    """Emit (key, silent_since) whenever a key has no events for longer than `timeout`, at one-second resolution.

    A state timeout triggers the alert, so it doesn't wait for the key's next event. Events are first deduplicated by
    key and second, within each task and then globally, which bounds the rows a hot key sends to its state.
    """
    spark = events.sparkSession
    log = BatchLog(spark, folders.output)
    timeout_seconds = timeout // _SECOND
    schema = (
        f"{key_col} {events.schema[key_col].dataType.simpleString()}, second bigint"
    )

    def detect_inactivity(
        group_key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        arrival_seconds = np.array(state.get if state.exists else [], dtype=np.int64)
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame({key_col: group_key[0], "second": arrival_seconds})
            return
        arrival_seconds = np.sort(
            np.concatenate([arrival_seconds, *(batch["second"] for batch in batches)])
        )
        state.update((int(arrival_seconds[-1]),))
        state.setTimeoutTimestamp(
            int(arrival_seconds[-1] + timeout_seconds + _EVENT_TIME_OFFSET // _SECOND)
            * 1000
        )
        yield pd.DataFrame(
            {
                key_col: group_key[0],
                "second": arrival_seconds[:-1][
                    np.diff(arrival_seconds) > timeout_seconds
                ],
            }
        )

    arrivals = events.where(not_null(key_col)).select(
        key_col, time_bucket("arrived_at", _SECOND).alias("second")
    )
    arrivals = arrivals.mapInPandas(
        lambda batches: (batch.drop_duplicates() for batch in batches), schema
    )
    alerts = (
        with_event_time(
            arrivals.withColumn("tick", slot_start("second", _SECOND)),
            "tick",
            MIN_WATERMARK_DELAY,
            _EVENT_TIME_OFFSET,
        )
        .dropDuplicates([key_col, EVENT_TIME])
        .groupBy(key_col)
        .applyInPandasWithState(
            detect_inactivity,
            schema,
            "second bigint",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )

    def read_results() -> DataFrame:
        all_alerts = log.read(schema)
        state = read_state(spark, folders)
        if state is not None:
            # Include timeouts that expired in the last batch, since they won't fire until the next one.
            last_seen = state.select("key.*", "value.groupState.second")
            all_alerts = all_alerts.union(
                last_seen.where(
                    col("second") + timeout_seconds
                    < last_seen.agg(F.max("second")).scalar()
                )
            )
        return all_alerts.select(
            key_col, slot_start("second", _SECOND).alias("silent_since")
        )

    return StreamJob(
        spark, folders, alerts.writeStream.foreachBatch(log.append), read_results
    )
