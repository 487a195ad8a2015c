"""Reports over each reader's history. The data is skewed: one crawler account is too large for a single task."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from shelfwise.functions import not_null
from shelfwise.functions.numeric import is_measurement
from shelfwise.functions.temporal import millis_between
from shelfwise.operators import ordered
from shelfwise.operators.intervals import range_join, trailing_counts
from shelfwise.operators.sessions import session_pieces
from shelfwise.operators.timeseries import exponential_mean, fit_trends, rolling_summary
from shelfwise.sources.tables import read_table

_TIME_ORDER_COLUMNS = ["ts", "msg_id"]


def _read_user_views(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read page views with a non-null user ID and timestamp."""
    views = read_table(spark, data_dir, "page_views")
    return views.filter(not_null("user_id", "ts")).select(
        "msg_id", "user_id", "ts", *columns
    )


def _timestamped_url() -> Column:
    """Wrap a view's URL in a struct that `min` and `max` order by timestamp."""
    return struct(*_TIME_ORDER_COLUMNS, "url")


def reader_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each reader's views: first and last URL, distinct status codes and a bitmask of active hours."""
    non_null_url = when(col("url").isNotNull(), _timestamped_url())
    return (
        _read_user_views(spark, data_dir, "url", "status")
        .groupBy("user_id")
        .agg(
            count("*").alias("views"),
            F.min(non_null_url)["url"].alias("first_url"),
            F.max(non_null_url)["url"].alias("last_url"),
            sort_array(collect_set("status")).alias("statuses"),
            bool_and(col("status") == 200).alias("all_ok"),
            bool_or(col("status") >= 500).alias("any_server_error"),
            bit_or(expr("shiftleft(1L, hour(ts))")).alias("hour_mask"),
        )
    )


def window_offsets_and_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and lead values over each reader's views, and forward- and backward-fill null article IDs."""
    windowed = ordered.scan(
        _read_user_views(spark, data_dir, "doc_id"),
        ["user_id"],
        _TIME_ORDER_COLUMNS,
        previous_doc=ordered.lag("doc_id"),
        next_doc=ordered.lead("doc_id"),
        previous_ts=ordered.lag("ts"),
        filled_forward=ordered.fill_forward("doc_id"),
        filled_backward=ordered.fill_backward("doc_id"),
        second_doc=ordered.nth_non_null("doc_id", 2),
    )
    gap_ms = millis_between("previous_ts", "ts").alias("gap_ms")
    return windowed.select(
        "msg_id",
        "user_id",
        "previous_doc",
        "next_doc",
        gap_ms,
        "filled_forward",
        "filled_backward",
        "second_doc",
    )


def rolling_statistics(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Compute rolling (last `rows` views) and cumulative dwell time statistics per reader."""
    windowed = ordered.scan(
        _read_user_views(spark, data_dir, "dwell").filter(is_measurement("dwell")),
        ["user_id"],
        _TIME_ORDER_COLUMNS,
        recent=ordered.trailing("dwell", rows),
        running_count=ordered.row_number(),
        running_sum=ordered.running_sum("dwell"),
        running_max=ordered.running_max("dwell"),
    )
    rolling_stats = [
        stat.alias(f"rolling_{name}")
        for name, stat in rolling_summary(col("recent"), rows).items()
    ]
    return windowed.select(
        "msg_id",
        "user_id",
        *rolling_stats,
        "running_count",
        "running_sum",
        "running_max",
    )


def trailing_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each view, count the reader's views and errors in the trailing one-hour window."""
    conditions = {
        "views_last_hour": lit(True),
        "errors_last_hour": col("status") >= 400,
    }
    views = _read_user_views(spark, data_dir, "status")
    return trailing_counts(
        views, ["user_id"], "ts", "msg_id", timedelta(hours=1), conditions
    ).drop("ts", "status")


def exponential_moving_average(
    spark: SparkSession, data_dir: str, smoothing: float = 0.3
) -> DataFrame:
    """Compute the exponential moving average of dwell time per reader."""
    views = _read_user_views(spark, data_dir, "dwell").filter(is_measurement("dwell"))
    return exponential_mean(
        views, ["user_id"], _TIME_ORDER_COLUMNS, "dwell", smoothing
    ).drop("ts", "dwell")


def visit_sessions(
    spark: SparkSession, data_dir: str, idle_minutes: float = 10
) -> DataFrame:
    """Sessionize each reader's views by idle timeout and return the sessions with their entry and exit URLs."""
    partial_sessions = session_pieces(
        _read_user_views(spark, data_dir, "url"),
        ["user_id"],
        "ts",
        timedelta(minutes=idle_minutes),
        count("*").alias("views"),
        F.min(_timestamped_url()).alias("entry"),
        F.max(_timestamped_url()).alias("exit"),
    )
    return partial_sessions.groupBy("user_id", "session_no").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("views").alias("views"),
        F.min("entry")["url"].alias("entry_url"),
        F.max("exit")["url"].alias("exit_url"),
    )


def reviews_within_visits(
    spark: SparkSession, data_dir: str, idle_minutes: float = 10
) -> DataFrame:
    """Join each review to the session in which it was written, extending each session by the idle timeout."""
    timeout = timedelta(minutes=idle_minutes)
    sessions = visit_sessions(spark, data_dir, idle_minutes).withColumn(
        "ends_at", col("last_ts") + lit(timeout)
    )
    reviews = read_table(spark, data_dir, "reviews")
    matched = range_join(
        reviews,
        sessions,
        by=["user_id"],
        ts="ts",
        start="first_ts",
        end="ends_at",
        slot=2 * timeout,
    )
    session_offset_ms = millis_between("first_ts", "ts").alias("into_visit_ms")
    return matched.select(
        "review_id", "user_id", "session_no", "entry_url", session_offset_ms
    )


def group_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares rating trend per reader and return the slope (stars per day) and fitted value per review."""
    reviews = read_table(spark, data_dir, "reviews").select(
        "review_id", "user_id", "ts", "rating"
    )
    trends = fit_trends(
        reviews.dropna().filter(col("rating").between(1, 5)),
        ["user_id"],
        "ts",
        "rating",
    )
    return trends.select(
        "review_id", "user_id", "n", F.round("slope", 8).alias("slope"), "fitted"
    )
