"""Clickstream aggregations. Page views are not deduplicated, so a view delivered twice is counted twice."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    grouping_id,
    last,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from shelfwise.functions import not_null
from shelfwise.functions.numeric import floor_divide, is_finite, is_measurement
from shelfwise.functions.temporal import slot_start, time_bucket
from shelfwise.operators import quantiles
from shelfwise.operators.reshape import crosstab
from shelfwise.operators.sketches import count_bitmaps, distinct_bitmaps
from shelfwise.operators.timeseries import resample
from shelfwise.operators.topk import top_per_group
from shelfwise.sources.tables import read_table
from shelfwise.workspace import publishing, store

_COMMON_STATUSES = (200, 301, 403, 404, 500, 503)


def top_articles_per_zip(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the `k` most viewed articles per zip code, with their share of its article views."""
    views = read_table(spark, data_dir, "page_views").filter(
        not_null("zip_code", "doc_id")
    )
    article_counts = views.groupBy("zip_code", "doc_id").agg(count("*").alias("views"))
    zip_counts = views.groupBy("zip_code").agg(count("*").alias("zip_views"))
    return (
        top_per_group(article_counts, ["zip_code"], [desc("views"), "doc_id"], k)
        .join(zip_counts, "zip_code")
        .select(
            "zip_code",
            "rank",
            "doc_id",
            "views",
            (col("views") / col("zip_views")).alias("share"),
        )
    )


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and exact distinct users for every combination of day, zip code and status."""
    dimensions = ["day", "zip_code", "status"]
    # The cube expands each row into eight grouping sets, so pre-aggregate to one row per cell and user.
    user_counts = (
        read_table(spark, data_dir, "page_views")
        .withColumn("day", col("ts").cast("date"))
        .groupBy(*dimensions, "user_id")
        .agg(count("*").alias("views"), count_if("in_test").alias("test_views"))
    )
    cube = user_counts.cube(*dimensions).agg(
        grouping_id().cast("int").alias("grouping_id"),
        F.sum("views").alias("views"),
        F.sum("test_views").alias("test_views"),
        count_distinct("user_id").alias("users"),
    )
    return cube.select("grouping_id", *dimensions, "views", "test_views", "users")


def daily_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count exact distinct readers per day and over the trailing 7 days, using stored daily bitmaps."""
    views = read_table(spark, data_dir, "page_views").withColumn(
        "day", col("arrived_at").cast("date")
    )
    with publishing(spark, output, "daily-readers") as output_dir:
        bitmaps = store(
            distinct_bitmaps(views, ["day"], "user_id"), output_dir, "bitmaps"
        )
    rolling_bitmaps = bitmaps.withColumn(
        "day", explode(sequence("day", date_add("day", 6)))
    )
    daily = count_bitmaps(bitmaps, ["day"])
    weekly = count_bitmaps(rolling_bitmaps, ["day"])
    return daily.toDF("day", "readers").join(
        weekly.toDF("day", "readers_last_7_days"), "day"
    )


def morning_evening_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of morning (8:00-10:00 UTC) to evening (19:00-21:00 UTC) views per zip code."""
    hour = F.hour("ts")
    return (
        read_table(spark, data_dir, "page_views")
        .groupBy("zip_code")
        .agg(
            count_if(hour.between(8, 9)).alias("morning"),
            count_if(hour.between(19, 20)).alias("evening"),
        )
        .withColumn("ratio", try_divide("morning", "evening"))
    )


def status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views by hour of day, with a column for each common HTTP status."""
    views = read_table(spark, data_dir, "page_views").withColumn(
        "hour_of_day", F.hour("ts")
    )
    return crosstab(
        views,
        ["hour_of_day"],
        "status",
        {status: f"s{status}" for status in _COMMON_STATUSES},
    )


def exact_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles and the mode of dwell time for each HTTP status."""
    views = read_table(spark, data_dir, "page_views").filter(is_measurement("dwell"))
    return (
        quantiles.distribution(views, ["status"], "dwell")
        .groupBy("status")
        .agg(
            F.max("n").alias("n"),
            quantiles.quantile_continuous(50).alias("median"),
            quantiles.quantile_continuous(90).alias("p90"),
            quantiles.quantile_continuous(99).alias("p99"),
            quantiles.quantile_discrete(90).alias("p90_discrete"),
            quantiles.mode().alias("mode"),
        )
    )


def window_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard window rankings for views within each zip code, by descending dwell time."""
    views = read_table(spark, data_dir, "page_views").filter(is_finite("dwell"))
    ranked = quantiles.rank_rows(
        views.select("msg_id", "zip_code", "dwell"),
        ["zip_code"],
        -col("dwell"),
        "msg_id",
    )
    quartile = quantiles.tile(col("row_no"), col("group_size"), 4)
    return ranked.withColumn("quartile", quartile).drop("dwell", "group_size")


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample views to a gap-free hourly series per zip code, forward-filling mean dwell time."""
    hourly = resample(
        read_table(spark, data_dir, "page_views").filter(not_null("zip_code", "ts")),
        ["zip_code"],
        "ts",
        timedelta(hours=1),
        count("*").alias("views"),
        avg(when(is_measurement("dwell"), col("dwell"))).alias("mean_dwell"),
    )
    fill_window = Window.partitionBy("zip_code").orderBy("period_start")
    return hourly.select(
        "zip_code",
        col("period_start").alias("hour_start"),
        zeroifnull("views").alias("views"),
        "mean_dwell",
        last("mean_dwell", ignorenulls=True).over(fill_window).alias("filled_dwell"),
    )


def trending_articles(
    spark: SparkSession,
    data_dir: str,
    window_minutes: int = 60,
    slide_minutes: int = 15,
    k: int = 10,
) -> DataFrame:
    """Return the top `k` articles by distinct readers in each sliding window over the stored views.

    Views are pre-aggregated per reader into non-overlapping panes, so only those counts are exploded across windows.
    """
    if not 0 < slide_minutes <= window_minutes:
        raise ValueError("the slide must be positive and no longer than the window")
    pane_minutes = math.gcd(window_minutes, slide_minutes)
    views = read_table(spark, data_dir, "page_views").filter(not_null("ts", "doc_id"))
    pane_start = (
        time_bucket("ts", timedelta(minutes=pane_minutes)) * pane_minutes
    ).alias("minute")
    lower, upper = (
        floor_divide(col("minute") - offset, slide_minutes)
        for offset in (window_minutes, 0)
    )
    article_counts = (
        views.groupBy(pane_start, "doc_id", "user_id")
        .count()
        .withColumn("window", explode(sequence(lower + 1, upper)))
        .groupBy("window", "doc_id")
        .agg(
            count_distinct("user_id").alias("n_readers"), F.sum("count").alias("views")
        )
    )
    window_start = slot_start("window", timedelta(minutes=slide_minutes))
    return top_per_group(
        article_counts, ["window"], [desc("n_readers"), "doc_id"], k
    ).select(
        window_start.alias("window_start"),
        (window_start + lit(timedelta(minutes=window_minutes))).alias("window_end"),
        "rank",
        "doc_id",
        "n_readers",
        "views",
    )
