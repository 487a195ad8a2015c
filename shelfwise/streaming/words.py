"""Streaming text jobs. Text is tokenized on single spaces, with no normalization."""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    session_window,
    when,
    zeroifnull,
)

from shelfwise.functions.temporal import millis_between, time_bucket
from shelfwise.functions.text import words
from shelfwise.operators.sessions import sessionize
from shelfwise.operators.topk import top_per_group
from shelfwise.sources import snapshots
from shelfwise.streaming.aggregates import (
    EVENT_TIME,
    MIN_WATERMARK_DELAY,
    WindowConfig,
    count_in_windows,
    interval,
    publish_updates,
    unpack_window,
    with_event_time,
)
from shelfwise.streaming.feeds import watch_folder
from shelfwise.streaming.jobs import BatchLog, JobPaths, StreamJob


def _explode_words(lines: DataFrame) -> DataFrame:
    return lines.withColumn("word", explode(words("text")))


def count_words(
    lines: DataFrame, paths: JobPaths, excluded: Sequence[str] = ()
) -> StreamJob:
    """Append each micro-batch's word counts exactly once.

    The results contain the total per word, with the combined count of `excluded` words in `dropped_words`.
    """
    spark = lines.sparkSession
    batch_log = BatchLog(spark, paths.output)
    word = col("word")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Group all excluded words under a null key.
        counts = (
            _explode_words(batch_df)
            .groupBy(when(~word.isin(*excluded), word).alias("word"))
            .count()
        )
        batch_log.append(counts, batch_id)

    def read_results() -> DataFrame:
        counts = batch_log.read("word string, count bigint")
        excluded_count = (
            counts.filter(word.isNull()).agg(zeroifnull(F.sum("count"))).scalar()
        )
        totals = (
            counts.filter(word.isNotNull())
            .groupBy("word")
            .agg(F.sum("count").alias("occurrences"))
        )
        return totals.withColumn("dropped_words", excluded_count)

    return StreamJob(
        spark, paths, lines.writeStream.foreachBatch(write_batch), read_results
    )


def running_word_counts(
    lines: DataFrame, initial_counts: DataFrame, paths: JobPaths
) -> StreamJob:
    """Maintain a `running_count` per word, seeded with the (word, count) rows of `initial_counts`.

    The seed rows are read as a second stream, so the checkpoint guarantees they are counted only once.
    """
    spark = lines.sparkSession
    seed_location = f"{paths.checkpoint}/initial_counts"
    if not snapshots.is_published(spark, seed_location):
        snapshots.publish(
            initial_counts.select("word", col("count").cast("bigint")), seed_location
        )
    seed_stream = watch_folder(
        spark,
        snapshots.current_version(spark, seed_location),
        "word string, count bigint",
    )
    counts = seed_stream.union(_explode_words(lines).select("word", lit(1)))
    return publish_updates(
        counts.groupBy("word").agg(F.sum("count").alias("running_count")),
        ["word"],
        paths,
    )


def windowed_word_counts(
    lines: DataFrame,
    window_config: WindowConfig,
    paths: JobPaths,
    lateness: timedelta | None = None,
) -> StreamJob:
    """Count words per `ts` window. If `lateness` is None, late rows are never dropped and state is never evicted."""
    events = _explode_words(with_event_time(lines, "ts", lateness))
    counts = events.groupBy(window_config.column(), "word").agg(
        count("*").alias("occurrences")
    )
    return publish_updates(
        unpack_window(counts), ["window_start", "window_end", "word"], paths
    )


def sessionize_words(
    lines: DataFrame, gap: timedelta, paths: JobPaths, lateness: timedelta | None = None
) -> StreamJob:
    """Group each word's occurrences into sessions by `ts`.

    If `lateness` is set, each session is emitted once it is final and then evicted from state. Otherwise, a late row
    can merge two sessions at any time. In that case, state holds a partial session per word and `gap`-sized time
    bucket, each micro-batch emits only the buckets it updated, and adjacent buckets are merged into sessions on read.
    """
    spark = lines.sparkSession
    events = _explode_words(with_event_time(lines, "ts", lateness))
    if lateness is None:
        partial_sessions = events.groupBy(
            "word", time_bucket("ts", gap).alias("slot")
        ).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("count"),
        )
        job = publish_updates(partial_sessions, ["word", "slot"], paths)
        return replace(
            job, results=lambda: _described(_merge_partial_sessions(job.results(), gap))
        )
    batch_log = BatchLog(spark, paths.output)
    session_counts = events.groupBy(
        "word", session_window(EVENT_TIME, interval(gap))
    ).count()
    sessions = _described(
        unpack_window(
            session_counts.withColumnRenamed("session_window", "session"), "session"
        )
    )
    return StreamJob(
        spark,
        paths,
        sessions.writeStream.foreachBatch(batch_log.append),
        results=lambda: batch_log.read(sessions.schema),
        # Merge sessions within each partition first, so a hot word shuffles only a few rows.
        settings={
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
        },
    )


def _merge_partial_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    sessions = sessionize(
        partial_sessions, ["word"], "first_ts", "last_ts", gap
    ).groupBy("word", "session_no")
    session_end = (F.max("last_ts") + lit(gap)).alias("session_end")
    return sessions.agg(
        F.min("first_ts").alias("session_start"),
        session_end,
        F.sum("count").alias("count"),
    )


def _described(sessions: DataFrame) -> DataFrame:
    duration = millis_between("session_start", "session_end").alias("duration_ms")
    return sessions.select(
        "word", "session_start", "session_end", duration, col("count").alias("n_events")
    )


def rank_words_by_sentiment(
    lines: DataFrame,
    lexicon: DataFrame,
    window_size: timedelta,
    k: int,
    paths: JobPaths,
) -> StreamJob:
    """Rank the top `k` words in each arrival-time window, scored by occurrences times sentiment."""
    sentiments = lexicon.filter(col("sentiment").isNotNull()).select(
        "word", "sentiment"
    )

    def rank_words(counts: DataFrame) -> DataFrame:
        scored_words = counts.join(sentiments, "word").select(
            col("window_start").alias("slot_start"),
            "word",
            col("count").alias("occurrences"),
            (col("count") * col("sentiment")).alias("happiness"),
        )
        top_words = top_per_group(
            scored_words, ["slot_start"], [desc("happiness"), "word"], k
        )
        return top_words.select(
            "slot_start", "rank", "word", "occurrences", "happiness"
        )

    events = _explode_words(with_event_time(lines, "arrived_at", MIN_WATERMARK_DELAY))
    return count_in_windows(
        events, WindowConfig(window_size), ["word"], rank_words, paths
    )


def count_matching_lines(
    sources: Mapping[str, DataFrame],
    substring: str,
    paths: JobPaths,
    on_row: Callable[[Row], None] | None = None,
) -> StreamJob:
    """Count the lines containing `substring` in each named (arrived_at, text) stream, per minute of arrival time."""
    filtered_streams = [
        # Watermark each stream separately, so a faster stream doesn't cause the others' rows to be dropped as late.
        with_event_time(lines, "arrived_at", MIN_WATERMARK_DELAY)
        .filter(col("text").contains(substring))
        .select(EVENT_TIME, lit(name).alias("source"))
        for name, lines in sources.items()
    ]
    counts = (
        functools.reduce(DataFrame.union, filtered_streams)
        .groupBy(WindowConfig(timedelta(minutes=1)).column())
        .agg(
            *(count_if(col("source") == name).alias(name) for name in sources),
            count("*").alias("matches"),
        )
    )
    minute_counts = unpack_window(
        counts.withColumnRenamed("window", "minute"), "minute"
    ).drop("minute_end")
    return publish_updates(minute_counts, ["minute_start"], paths, on_row)
