"""Clickstream sessionization. Each session is emitted once its reader becomes inactive.

An exact distinct count of a session's articles requires the full set, and a crawler's session is unbounded.
Spark's keyed state would hold that set in one task. Instead, open sessions are stored in a table with one row per
session and article, carried from batch to batch and partitioned across the cluster.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfwise.functions import not_null
from shelfwise.functions.temporal import time_bucket
from shelfwise.operators.sessions import sessionize
from shelfwise.operators.skew import salted_join
from shelfwise.streaming.jobs import BatchLog, JobPaths, StreamJob
from shelfwise.workspace import LoopState

_SESSION_BASE_SCHEMA = (
    "user_id bigint, first_arrival timestamp_ntz, last_arrival timestamp_ntz, n_events bigint, "
    "first_ts timestamp_ntz, last_ts timestamp_ntz"
)
_OPEN_SESSION_SCHEMA = f"{_SESSION_BASE_SCHEMA}, doc_id bigint"
_SUMMARY_SCHEMA = f"{_SESSION_BASE_SCHEMA}, articles bigint"


def track_sessions(views: DataFrame, gap: timedelta, folders: JobPaths) -> StreamJob:
    """Summarise each reader's sessions, in which consecutive views are at most `gap` apart by `arrived_at`.

    The results also include the sessions that are still open.
    """
    spark = views.sparkSession
    log = BatchLog(spark, folders.output)
    scratch = LoopState(spark, "session-pieces")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if log.has(batch_id):
            return
        partial_sessions = scratch.save(
            log.read_last(_OPEN_SESSION_SCHEMA, "open").unionByName(
                _build_partial_sessions(batch, gap)
            )
        )
        session_articles = _merge_into_sessions(partial_sessions, gap)
        timed_out = (
            col("last_arrival") + lit(gap)
            < partial_sessions.agg(F.max("last_arrival")).scalar()
        )
        sessions = scratch.save(session_articles.withColumn("timed_out", timed_out))
        with log.commit(batch_id) as folder:
            _summarize(sessions.filter("timed_out")).write.parquet(f"{folder}/finished")
            sessions.filter(~col("timed_out")).drop("timed_out").write.parquet(
                f"{folder}/open"
            )

    def read_results() -> DataFrame:
        return log.read(_SUMMARY_SCHEMA, "finished").union(
            _summarize(log.read_last(_OPEN_SESSION_SCHEMA, "open"))
        )

    return StreamJob(
        spark,
        folders,
        views.filter(not_null("user_id")).writeStream.foreachBatch(process_batch),
        read_results,
    )


def _build_partial_sessions(views: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate views by reader, article and time bucket of length `gap`; views in one bucket share a session."""
    grouped = views.groupBy(
        "user_id", "doc_id", time_bucket("arrived_at", gap).alias("slot")
    )
    return grouped.agg(*_span("arrived_at", "arrived_at", lit(1), "ts", "ts")).drop(
        "slot"
    )


def _merge_into_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Return one row per session and article, each with the first and last arrival of the whole session."""
    bucketed = partial_sessions.withColumn("slot", time_bucket("last_arrival", gap))
    bucket_bounds = bucketed.groupBy("user_id", "slot").agg(
        F.min("first_arrival").alias("from"), F.max("last_arrival").alias("to")
    )
    session_window = Window.partitionBy("user_id", "session_no")
    session_bounds = sessionize(bucket_bounds, ["user_id"], "from", "to", gap).select(
        "user_id",
        "slot",
        F.min("from").over(session_window).alias("from"),
        F.max("to").over(session_window).alias("to"),
    )
    joined = salted_join(bucketed, session_bounds, ["user_id", "slot"])
    agg_exprs = _span("from", "to", "n_events", "first_ts", "last_ts")
    return joined.groupBy("user_id", "from", "doc_id").agg(*agg_exprs).drop("from")


def _summarize(session_articles: DataFrame) -> DataFrame:
    agg_exprs = _span(
        "first_arrival", "last_arrival", "n_events", "first_ts", "last_ts"
    )
    sessions = session_articles.groupBy(
        "user_id", col("first_arrival").alias("session")
    )
    return sessions.agg(*agg_exprs, count("doc_id").alias("articles")).drop("session")


def _span(
    first_arrival: str,
    last_arrival: str,
    n_events: Column | str,
    first_ts: str,
    last_ts: str,
) -> list[Column]:
    return [
        F.min(first_arrival).alias("first_arrival"),
        F.max(last_arrival).alias("last_arrival"),
        F.sum(n_events).alias("n_events"),
        F.min(first_ts).alias("first_ts"),
        F.max(last_ts).alias("last_ts"),
    ]
