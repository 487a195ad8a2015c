"""Sessionization of events by inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, when

from shelfwise.functions.temporal import time_bucket


def session_pieces(
    df: DataFrame, keys: Sequence[str], ts_col: str, gap: timedelta, *measures: Column
) -> DataFrame:
    """Pre-aggregate `measures` per key and time bucket of length `gap`, and assign a 1-based `session_no`.

    Rows in the same bucket always belong to the same session, so even a hot key reduces to one row per bucket,
    with its `first_ts` and `last_ts`. Group the result by key and `session_no` for the final aggregation.
    """
    partials = df.groupBy(*keys, time_bucket(ts_col, gap).alias("slot")).agg(
        F.min(ts_col).alias("first_ts"), F.max(ts_col).alias("last_ts"), *measures
    )
    return sessionize(partials, keys, "first_ts", "last_ts", gap)


def sessionize(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
) -> DataFrame:
    """Add `session_no` to non-overlapping intervals; inactivity longer than `gap` starts a new session."""
    window = Window.partitionBy(*keys).orderBy(start_col)
    is_same_session = col(start_col) <= lag(end_col).over(window) + lit(gap)
    flagged = intervals.withColumn("_starts", when(is_same_session, 0).otherwise(1))
    return flagged.withColumn("session_no", F.sum("_starts").over(window)).drop(
        "_starts"
    )
