"""Real-time clickstream metrics. Views are not deduplicated, so a redelivered view is counted again."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfwise.functions import not_null
from shelfwise.streaming.aggregates import (
    MIN_WATERMARK_DELAY,
    WindowConfig,
    count_in_windows,
    with_event_time,
)
from shelfwise.streaming.jobs import JobPaths, StreamJob


def count_page_views(
    views: DataFrame, windows: WindowConfig, paths: JobPaths
) -> StreamJob:
    """Count views per URL in arrival-time windows."""

    def build_report(counts: DataFrame) -> DataFrame:
        return counts.select("window_start", "url", col("count").alias("views"))

    events = with_event_time(
        views.filter(not_null("url")), "arrived_at", MIN_WATERMARK_DELAY
    )
    return count_in_windows(events, windows, ["url"], build_report, paths)


def compute_error_rates(
    views: DataFrame, windows: WindowConfig, alert_threshold: float, paths: JobPaths
) -> StreamJob:
    """Compute the fraction of views with a non-200 status per zip code in arrival-time windows."""

    def build_report(counts: DataFrame) -> DataFrame:
        error_rate = col("errors") / col("views")
        return (
            counts.groupBy("window_start", "zip_code")
            .agg(
                F.sum("count").alias("views"),
                F.sum(col("count") * col("failed").cast("int")).alias("errors"),
            )
            .withColumns(
                {"error_rate": error_rate, "alert": error_rate > alert_threshold}
            )
        )

    outcomes = views.filter(not_null("zip_code", "status")).withColumn(
        "failed", col("status") != 200
    )
    events = with_event_time(outcomes, "arrived_at", MIN_WATERMARK_DELAY)
    return count_in_windows(
        events, windows, ["zip_code", "failed"], build_report, paths
    )


def active_users(
    views: DataFrame, accounts: DataFrame, windows: WindowConfig, paths: JobPaths
) -> StreamJob:
    """Compute the exact distinct user count per arrival-time window, and how many of those users are in `accounts`.

    Accounts are joined after aggregation, when even a crawler has only one row per window.
    """

    def build_report(counts: DataFrame) -> DataFrame:
        users = counts.join(
            accounts.select("user_id", lit(True).alias("known")), "user_id", "left"
        )
        return users.groupBy("window_start").agg(
            count("*").alias("active_users"), count("known").alias("known_users")
        )

    events = with_event_time(
        views.filter(not_null("user_id")), "arrived_at", MIN_WATERMARK_DELAY
    )
    return count_in_windows(events, windows, ["user_id"], build_report, paths)


def view_counts(
    views: DataFrame, windows: WindowConfig, watermark_delay: timedelta, paths: JobPaths
) -> StreamJob:
    """Count views per event-time window. Views more than `watermark_delay` behind the latest may be dropped."""
    events = with_event_time(views, "ts", watermark_delay)
    return count_in_windows(
        events,
        windows,
        [],
        lambda counts: counts.withColumnRenamed("count", "views"),
        paths,
    )
