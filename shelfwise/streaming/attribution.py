"""Attribute reviews to the page views that led to them, using a stream-stream join."""

from __future__ import annotations

import json
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, size

from shelfwise.functions import not_null
from shelfwise.functions.temporal import millis_between, time_bucket
from shelfwise.operators.skew import SALT, HotKeys
from shelfwise.sources import filesystem, snapshots
from shelfwise.streaming.aggregates import (
    EVENT_TIME,
    MIN_WATERMARK_DELAY,
    with_event_time,
)
from shelfwise.streaming.jobs import JobPaths, StreamJob, read_state

_JOIN_KEYS = ["user_id", "doc_id"]
# Time bucket width as a multiple of the lookback, so that few reviews are replicated to the previous bucket.
_SLOT_LENGTHS = 4


def find_hot_keys(stored_views: DataFrame) -> HotKeys:
    """Find the (user_id, doc_id) join keys that have too many views for a single task."""
    return HotKeys.find(stored_views.filter(not_null(*_JOIN_KEYS)), _JOIN_KEYS)


def attribute_reviews(
    reviews: DataFrame,
    views: DataFrame,
    lookback: timedelta,
    max_clock_skew: timedelta,
    paths: JobPaths,
    hot_keys: HotKeys = HotKeys(),
) -> StreamJob:
    """Join each review to the same user's views of the article within the preceding `lookback`.

    An unmatched review appears once, with nulls. Rows whose `ts` is more than `max_clock_skew` from their
    arrival time are dropped, which bounds how long join state is retained. The results also include
    reviews that are still waiting for a matching view.

    Views with `hot_keys` (see `find_hot_keys`) are salted across several tasks, and their reviews are replicated
    to each salt. Every view is stored in state once. A job keeps the hot keys from its first run. Each unmatched
    replica is written to the output, and a review is unmatched only if all of its `copies` are.
    """
    spark = reviews.sparkSession
    reviews, views = (_filter_clock_skew(df, max_clock_skew) for df in (reviews, views))
    has_join_keys = not_null("user_id", "doc_id")
    bucket = time_bucket("ts", _SLOT_LENGTHS * lookback)
    hot_keys = _settled(hot_keys, views, f"{paths.checkpoint}/busy-pairs")
    # Adding the time bucket to the join key splits each key further and avoids scanning its full history per row.
    right = views.filter(has_join_keys).select(
        "msg_id", *_JOIN_KEYS, "ts", EVENT_TIME, bucket.alias("slot")
    )
    right = hot_keys.scatter(right, _JOIN_KEYS, spread_by=["msg_id"])
    right = right.toDF(*(f"view_{name}" for name in right.columns))
    buckets = sequence(
        time_bucket(col("ts") - lit(lookback), _SLOT_LENGTHS * lookback), bucket
    )
    n_copies = (size(buckets) * hot_keys.pieces(_JOIN_KEYS)).alias("copies")
    exploded_bucket = explode(buckets).alias("slot")
    left = reviews.filter(has_join_keys).select(
        "review_id", *_JOIN_KEYS, "ts", EVENT_TIME, n_copies, exploded_bucket
    )
    left = hot_keys.replicate(left, _JOIN_KEYS)

    review_time = col(EVENT_TIME)
    view_time = col(f"view_{EVENT_TIME}")
    key_conditions = [
        col(name) == col(f"view_{name}") for name in (*_JOIN_KEYS, "slot", SALT)
    ]
    joined = left.join(
        right,
        [
            *key_conditions,
            review_time >= view_time,
            review_time <= view_time + lit(lookback),
        ],
        "left",
    )
    lag = millis_between("view_ts", "ts").alias("lag_ms")
    joined = joined.select(
        "review_id", col("view_msg_id").alias("msg_id"), *_JOIN_KEYS, lag, "copies"
    )
    null_key_reviews = reviews.filter(~has_join_keys).select(
        "review_id", *_JOIN_KEYS, lit(1).alias("copies")
    )
    output = joined.unionByName(null_key_reviews, allowMissingColumns=True)

    def read_results() -> DataFrame:
        written = spark.read.schema(output.schema).parquet(paths.output).drop("copies")
        matched = written.filter(not_null("lag_ms"))
        candidates = written.filter("lag_ms IS NULL").select("review_id", *_JOIN_KEYS)
        if (state := read_state(spark, paths, joinSide="left")) is not None:
            candidates = candidates.union(
                state.select("value.review_id", "value.user_id", "value.doc_id")
            )
        unmatched = candidates.distinct().join(
            matched.select("review_id").distinct(), "review_id", "left_anti"
        )
        return matched.unionByName(unmatched, allowMissingColumns=True)

    return StreamJob(
        spark,
        paths,
        output.writeStream.format("parquet").option("path", paths.output),
        read_results,
    )


def _settled(hot_keys: HotKeys, views: DataFrame, location: str) -> HotKeys:
    """Load the hot keys stored at `location`, saving `hot_keys` on the first run. The state layout depends on them."""
    spark = views.sparkSession
    if not snapshots.is_published(spark, location):
        with snapshots.new_version(spark, location) as folder:
            filesystem.write_text(
                spark,
                f"{folder}/pairs.json",
                json.dumps([hot_keys.hashes, hot_keys.salts]),
            )
    hashes, salts = json.loads(
        filesystem.read_text(
            spark, f"{snapshots.current_version(spark, location)}/pairs.json"
        )
    )
    return HotKeys(
        tuple(hashes),
        tuple(salts),
        tuple(views.schema[name].dataType for name in _JOIN_KEYS),
    )


def _filter_clock_skew(df: DataFrame, max_clock_skew: timedelta) -> DataFrame:
    """Drop rows whose `ts` is more than `max_clock_skew` from their arrival time, and add a watermark.

    The remaining rows can be out of order by at most twice that skew, which determines the watermark delay.
    """
    within_tolerance = F.abs(col("ts") - col("arrived_at")) <= lit(max_clock_skew)
    return with_event_time(
        df.filter(within_tolerance), "ts", 2 * max_clock_skew + MIN_WATERMARK_DELAY
    )
