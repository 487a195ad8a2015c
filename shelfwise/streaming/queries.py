"""Entry points that run the streaming jobs on the input tables.

Given a `LiveFeed`, a query streams from the table folders and resumes from its checkpoint. Without a feed, it
replays the stored tables in arrival order, with a restart between batches. Either way it returns all the
results so far.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, pmod, unix_date, when

from shelfwise.functions.arrays import is_finite_vector
from shelfwise.functions.numeric import finite_or_null, is_measurement
from shelfwise.functions.temporal import timestamp_literal
from shelfwise.ml.training import is_training_row
from shelfwise.session import create_small_dataframe
from shelfwise.sources.tables import N_FEATURES, read_complete_points, read_table
from shelfwise.streaming import clicks, words
from shelfwise.streaming.aggregates import WindowConfig, publish_updates
from shelfwise.streaming.attribution import attribute_reviews, find_hot_keys
from shelfwise.streaming.dedup import append_deduplicated
from shelfwise.streaming.drift import HalfLife, track_drifting_clusters
from shelfwise.streaming.experiments import running_welch_test
from shelfwise.streaming.feeds import Feed, Replay, ReplayFeed, replay_feed
from shelfwise.streaming.learning import (
    RegressionTarget,
    online_kmeans,
    online_regression,
)
from shelfwise.streaming.live_index import LiveIndex
from shelfwise.streaming.monitoring import read_progress, recording_progress
from shelfwise.streaming.multi_feed import FeedCounter
from shelfwise.streaming.sessions import track_sessions
from shelfwise.streaming.silence import alert_on_inactivity
from shelfwise.warehouse.catalog import Namespace

_DASHBOARD_REFRESH = timedelta(seconds=2)
_REPLAY_DAYS = ("2024-03-09", "2024-03-10", "2024-03-11")
_INITIAL_WORD_COUNTS = {"hello": 1, "world": 1}


def _lateness(minutes: float | None) -> timedelta | None:
    return None if minutes is None else timedelta(minutes=minutes)


def stream_word_count_recoverable(
    spark: SparkSession,
    data_dir: str,
    feed: Feed | None = None,
    excluded: Sequence[str] = ("a", "b", "c"),
) -> DataFrame:
    """Count words in the review stream across restarts, and track the count of excluded words."""
    feed = feed or replay_feed(spark, data_dir)
    return feed.run(
        words.count_words(
            feed.stream("reviews", "arrived_at", "text"), feed.folders, excluded
        )
    )


def stream_word_count_seeded(
    spark: SparkSession,
    data_dir: str,
    feed: Feed | None = None,
    initial_counts: Mapping[str, int] = _INITIAL_WORD_COUNTS,
) -> DataFrame:
    """Maintain a running count per word in the review stream, starting from `initial_counts`."""
    feed = feed or replay_feed(spark, data_dir)
    initial_state = create_small_dataframe(
        spark, initial_counts.items(), "word string, count bigint"
    )
    return feed.run(
        words.running_word_counts(
            feed.stream("reviews", "arrived_at", "text"), initial_state, feed.folders
        )
    )


def stream_word_windows(
    spark: SparkSession,
    data_dir: str,
    feed: Feed | None = None,
    seconds: float = 10,
    slide_seconds: float = 5,
    late_minutes: float | None = None,
) -> DataFrame:
    """Count words in the review stream over sliding event-time windows; by default no late rows are dropped."""
    feed = feed or replay_feed(spark, data_dir)
    window_config = WindowConfig(
        timedelta(seconds=seconds), timedelta(seconds=slide_seconds)
    )
    reviews = feed.stream("reviews", "arrived_at", "ts", "text")
    return feed.run(
        words.windowed_word_counts(
            reviews, window_config, feed.folders, _lateness(late_minutes)
        )
    )


def stream_word_sessions(
    spark: SparkSession,
    data_dir: str,
    feed: Feed | None = None,
    late_minutes: float | None = None,
) -> DataFrame:
    """Sessionize each word in the review stream with a ten-second gap; by default no late rows are dropped."""
    feed = feed or replay_feed(spark, data_dir)
    reviews = feed.stream("reviews", "arrived_at", "ts", "text")
    return feed.run(
        words.sessionize_words(
            reviews, timedelta(seconds=10), feed.folders, _lateness(late_minutes)
        )
    )


def stream_happiest_words(
    spark: SparkSession, data_dir: str, feed: Feed | None = None
) -> DataFrame:
    """Return the five most positive words in the review stream for each five-second window."""
    feed = feed or replay_feed(spark, data_dir)
    reviews = feed.stream("reviews", "arrived_at", "text")
    lexicon = read_table(spark, data_dir, "lexicon")
    return feed.run(
        words.rank_words_by_sentiment(
            reviews, lexicon, timedelta(seconds=5), 5, feed.folders
        )
    )


def stream_log_grep(
    spark: SparkSession,
    data_dir: str,
    feed: Feed | None = None,
    needle: str = "the",
    on_row: Callable[[Row], None] | None = None,
) -> DataFrame:
    """Count the access log lines and reviews containing `needle` per minute; `on_row` is called for every update."""
    feed = feed or replay_feed(spark, data_dir)
    sources = {
        "log_lines": feed.stream("access_log", "arrived_at", "line").withColumnRenamed(
            "line", "text"
        ),
        "review_lines": feed.stream("reviews", "arrived_at", "text"),
    }
    return feed.run(words.count_matching_lines(sources, needle, feed.folders, on_row))


def stream_page_counts(
    spark: SparkSession, data_dir: str, feed: Feed | None = None
) -> DataFrame:
    """Count views per page over a ten-second window that slides every two seconds."""
    feed = feed or replay_feed(spark, data_dir)
    window_config = WindowConfig(timedelta(seconds=10), _DASHBOARD_REFRESH)
    return feed.run(
        clicks.count_page_views(
            feed.stream("page_views", "arrived_at", "url"), window_config, feed.folders
        )
    )


def stream_error_rate_by_zip(
    spark: SparkSession,
    data_dir: str,
    feed: Feed | None = None,
    alert_above: float = 0.05,
) -> DataFrame:
    """Compute the page view error rate per zip code over a thirty-second sliding window, and flag high rates."""
    feed = feed or replay_feed(spark, data_dir)
    views = feed.stream("page_views", "arrived_at", "zip_code", "status")
    window_config = WindowConfig(timedelta(seconds=30), _DASHBOARD_REFRESH)
    return feed.run(
        clicks.compute_error_rates(views, window_config, alert_above, feed.folders)
    )


def stream_active_users(
    spark: SparkSession, data_dir: str, feed: Feed | None = None
) -> DataFrame:
    """Count distinct users, and those with an account, over a fifteen-second sliding window."""
    feed = feed or replay_feed(spark, data_dir)
    views = feed.stream("page_views", "arrived_at", "user_id")
    readers = read_table(spark, data_dir, "readers")
    window_config = WindowConfig(timedelta(seconds=15), _DASHBOARD_REFRESH)
    return feed.run(clicks.active_users(views, readers, window_config, feed.folders))


def stream_watermark_counts(
    spark: SparkSession, data_dir: str, feed: Feed | None = None
) -> DataFrame:
    """Count views in ten-minute event-time windows, with a ten-minute watermark delay."""
    feed = feed or replay_feed(spark, data_dir)
    views = feed.stream("page_views", "arrived_at", "ts")
    ten_minutes = timedelta(minutes=10)
    return feed.run(
        clicks.view_counts(views, WindowConfig(ten_minutes), ten_minutes, feed.folders)
    )


def stream_dedup_to_table(
    spark: SparkSession,
    data_dir: str,
    feed: Feed | None = None,
    database: str | None = None,
) -> DataFrame:
    """Deduplicate an at-least-once stream of page views into a table that holds each view exactly once."""
    feed = feed or replay_feed(spark, data_dir)
    views = feed.stream(
        "page_views",
        "arrived_at",
        "view_id",
        "msg_id",
        "ts",
        "user_id",
        "doc_id",
        "url",
        "status",
    )
    table = Namespace.open(spark, database).table("unique_views")
    return feed.run(
        append_deduplicated(
            views.drop("arrived_at"), "view_id", "msg_id", table, feed.folders
        )
    )


def stream_view_review_join(
    spark: SparkSession, data_dir: str, feed: Feed | None = None
) -> DataFrame:
    """Join each review to its reader's views of the article in the preceding ten minutes."""
    feed = feed or replay_feed(spark, data_dir)
    reviews = feed.stream(
        "reviews", "arrived_at", "review_id", "ts", "user_id", "doc_id"
    )
    views = feed.stream("page_views", "arrived_at", "msg_id", "ts", "user_id", "doc_id")
    hot_keys = find_hot_keys(read_table(spark, data_dir, "page_views"))
    return feed.run(
        attribute_reviews(
            reviews,
            views,
            timedelta(minutes=10),
            timedelta(hours=1),
            feed.folders,
            hot_keys,
        )
    )


def stream_reader_sessions(
    spark: SparkSession, data_dir: str, feed: Feed | None = None
) -> DataFrame:
    """Emit a summary of each reader's session after ten seconds of inactivity."""
    feed = feed or replay_feed(spark, data_dir)
    views = feed.stream("page_views", "arrived_at", "ts", "user_id", "doc_id")
    return feed.run(track_sessions(views, timedelta(seconds=10), feed.folders))


def stream_silent_zip_codes(
    spark: SparkSession, data_dir: str, feed: Feed | None = None, minutes: int = 30
) -> DataFrame:
    """Alert whenever a zip code has no views for longer than `minutes`, which may indicate a regional outage."""
    feed = feed or replay_feed(spark, data_dir)
    views = feed.stream("page_views", "arrived_at", "zip_code")
    return feed.run(
        alert_on_inactivity(views, "zip_code", timedelta(minutes=minutes), feed.folders)
    )


def stream_ab_test(
    spark: SparkSession, data_dir: str, feed: Feed | None = None
) -> DataFrame:
    """Test whether time on page differs between the experiment groups, as of the end of each day."""
    feed = feed or replay_feed(spark, data_dir)
    observations = (
        feed.stream("page_views", "arrived_at", "in_test", "dwell")
        .filter(col("in_test").isNotNull() & is_measurement("dwell"))
        .select(
            col("arrived_at").cast("date").alias("day"),
            "in_test",
            col("dwell").alias("value"),
        )
    )
    return feed.run(running_welch_test(observations, feed.folders))


def stream_progress_report(
    spark: SparkSession, data_dir: str, feed: Feed | None = None
) -> DataFrame:
    """Return per-batch input and state metrics for a running count per reader; a replay has one batch per day."""
    feed = feed or replay_feed(spark, data_dir)
    day_no = unix_date(col("arrived_at").cast("date"))
    views = feed.stream(
        "page_views", "arrived_at", "user_id", cut=lambda df: Replay(df, day_no)
    )
    job = publish_updates(views.groupBy("user_id").count(), ["user_id"], feed.folders)
    query_name = f"views_per_reader_{uuid.uuid4().hex}"
    progress_path = f"{feed.folders.output}/progress"
    with recording_progress(spark, query_name, progress_path):
        feed.run(replace(job, writer=job.writer.queryName(query_name)))
    return read_progress(spark, progress_path)


def _point_stream(feed: Feed, *columns: str) -> DataFrame:
    """Stream the labelled points with valid feature vectors; a replay delivers them in five batches by id."""
    split_by_id = functools.partial(
        Replay.in_order, position=col("point_id"), deliveries=5
    )
    points = feed.stream(
        "labeled_points", "point_id", "features", *columns, cut=split_by_id
    )
    return points.filter(is_finite_vector("features", N_FEATURES))


def stream_kmeans(
    spark: SparkSession, data_dir: str, feed: Feed | None = None, k: int = 2
) -> DataFrame:
    """Return the cluster centres of the feature vectors, updated incrementally with each batch."""
    feed = feed or replay_feed(spark, data_dir)
    return feed.run(online_kmeans(_point_stream(feed), k, N_FEATURES, feed.folders))


def stream_online_regression(
    spark: SparkSession, data_dir: str, feed: Feed | None = None
) -> DataFrame:
    """Train a linear and a logistic model incrementally, and return their predictions for the held-out points."""
    feed = feed or replay_feed(spark, data_dir)
    targets = {
        "linear": RegressionTarget(finite_or_null("target")),
        "logistic": RegressionTarget(
            when(col("label").isin(0, 1), col("label").cast("double")), logistic=True
        ),
    }
    training_points = _point_stream(feed, "target", "label").filter(
        is_training_row("point_id")
    )
    models = feed.run(
        online_regression(training_points, targets, N_FEATURES, feed.folders)
    ).collect()
    test_points = read_complete_points(spark, data_dir).filter(
        ~is_training_row("point_id")
    )
    predictions = [
        test_points.filter(targets[name].value.isNotNull()).select(
            lit(name).alias("model"),
            "point_id",
            targets[name].value.alias("actual"),
            targets[name].predict(weights).alias("prediction"),
        )
        for name, weights in models
    ]
    return functools.reduce(DataFrame.union, predictions)


def stream_drifting_clusters(
    spark: SparkSession,
    data_dir: str,
    feed: Feed | None = None,
    initial_centers: Sequence[Sequence[float]] = ((0.0,) * N_FEATURES,) * 2,
    half_life: float = 1.0,
    unit: str = "batches",
) -> DataFrame:
    """Return the cluster centres after every batch, with exponential decay applied to older points.

    A replay simulates drift by delivering three batches of each class in turn.
    """
    feed = feed or replay_feed(spark, data_dir)
    is_known_class = col("class_label").isin(0, 1, 2)
    replay_batch_no = 3 * col("class_label") + pmod("point_id", lit(3))
    columns = ("point_id", "features", "class_label")
    points = feed.stream(
        "labeled_points",
        *columns,
        cut=lambda df: Replay(df.filter(is_known_class), replay_batch_no),
    ).filter(is_known_class)
    batch_no = replay_batch_no if isinstance(feed, ReplayFeed) else None
    return feed.run(
        track_drifting_clusters(
            points, initial_centers, HalfLife(half_life, unit), feed.folders, batch_no
        )
    )


def stream_stalled_feed(
    spark: SparkSession,
    data_dir: str,
    feed: Feed | None = None,
    policies: Sequence[str] = ("min", "max"),
    view_lateness_minutes: float = 10,
    review_lateness_minutes: float = 10,
) -> DataFrame:
    """Return hourly totals of counted and dropped views and reviews under each watermark policy.

    A replay has one batch per day, and delays the reviews from the second day on until all views are delivered.
    """
    feed = feed or replay_feed(spark, data_dir)
    day_no = sum(
        (
            (col("arrived_at") >= timestamp_literal(day)).cast("int")
            for day in _REPLAY_DAYS
        ),
        lit(1),
    )
    batches = range(1, len(_REPLAY_DAYS) + 3)
    batch_no_by_feed = {
        "page_views": day_no,
        "reviews": when(day_no == 1, 1).otherwise(batches[-1]),
    }
    splitters = {
        name: functools.partial(Replay, delivery_no=batch_no, scheduled=batches)
        for name, batch_no in batch_no_by_feed.items()
    }
    streams = {
        name: feed.stream(name, "arrived_at", "ts", cut=splitter)
        for name, splitter in splitters.items()
    }
    lateness = {
        "page_views": _lateness(view_lateness_minutes),
        "reviews": _lateness(review_lateness_minutes),
    }
    return feed.run(
        FeedCounter(spark, feed.folders, lateness, policies).follow(streams)
    )
