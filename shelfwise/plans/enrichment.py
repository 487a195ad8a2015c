"""Reports that enrich events with fields derived from their URLs and timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    convert_timezone,
    format_string,
    hour,
    last_day,
    lit,
    minute,
    next_day,
    quarter,
    weekday,
    weekofyear,
    when,
)

from shelfwise.functions import not_null
from shelfwise.functions.temporal import timezone_or_null, millis_between
from shelfwise.functions.urls import is_http_url, query_value, url_parts
from shelfwise.operators.skew import salted_join
from shelfwise.sources.tables import read_table


def url_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page view's URL into its components and extract the search text from the `q` parameter."""
    views = read_table(spark, data_dir, "page_views").withColumn(
        "valid", is_http_url("url")
    )
    urls = views.select("msg_id", "valid", when(col("valid"), col("url")).alias("url"))
    parsed = urls.withColumns(url_parts("url"))
    return parsed.withColumn("search_text", query_value("query", "q")).drop(
        "url", "query"
    )


def local_time_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each review's timestamp to the reader's time zone (UTC if unknown) and derive calendar fields."""
    reviews = read_table(spark, data_dir, "reviews").select(
        "review_id", "user_id", "ts", "arrived_at"
    )
    zones = read_table(spark, data_dir, "readers").select(
        "user_id", timezone_or_null("home.time_zone").alias("zone")
    )
    localized = (
        salted_join(reviews.filter(not_null("ts")), zones, ["user_id"], "left")
        .fillna("UTC", ["zone"])
        .withColumn("local_ts", convert_timezone(lit("UTC"), col("zone"), "ts"))
    )
    local_date = col("local_ts").cast("date")
    formatted_ts = format_string(
        "%s %02d:%02d", local_date.cast("string"), hour("local_ts"), minute("local_ts")
    )
    return localized.select(
        "review_id",
        "zone",
        "local_ts",
        (col("local_ts") - col("ts"))
        .cast("interval minute")
        .cast("int")
        .alias("offset_minutes"),
        (weekday(local_date) + 1).alias("iso_weekday"),
        weekofyear(local_date).alias("iso_week"),
        quarter(local_date).alias("quarter"),
        last_day(local_date).alias("month_end"),
        add_months(local_date, 1).alias("next_month"),
        next_day(local_date, "Monday").alias("next_monday"),
        formatted_ts.alias("label"),
        millis_between("ts", "arrived_at").alias("delay_ms"),
    )
