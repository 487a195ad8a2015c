"""Reports that join and reconcile page views, reviews, article changes and accounts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, struct, when

from shelfwise.functions import not_null
from shelfwise.functions.numeric import is_measurement
from shelfwise.operators.asof import MatchSpec, asof_join
from shelfwise.operators.compare import (
    is_in_subquery,
    reconcile,
    set_algebra,
    with_match_count,
)
from shelfwise.operators.intervals import activity_after, count_overlaps
from shelfwise.operators.sequencing import match_fifo, latest_before
from shelfwise.operators.skew import salted_join
from shelfwise.operators.topk import latest_per_key
from shelfwise.sources.tables import read_table

_JOIN_KEYS = ["user_id", "doc_id"]


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest review and the review count for each (reader, article) pair."""
    reviews = read_table(spark, data_dir, "reviews").filter(not_null(*_JOIN_KEYS))
    return latest_per_key(
        reviews.select(*_JOIN_KEYS, "review_id", "ts", "rating"),
        _JOIN_KEYS,
        ["ts", "review_id"],
    )


def skewed_join_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by reader country and article category, grouping unknown values under null.

    The crawler's account, anonymous views and the top articles are hot keys, so both joins are salted.
    """
    views = read_table(spark, data_dir, "page_views").select(
        "msg_id", "view_id", *_JOIN_KEYS, "dwell"
    )
    countries = read_table(spark, data_dir, "readers").select("user_id", "country")
    categories = read_table(spark, data_dir, "articles").select("doc_id", "category")
    enriched = salted_join(views, countries, ["user_id"], "left")
    enriched = salted_join(enriched, categories, ["doc_id"], "left", keys_from=views)
    return enriched.groupBy("country", "category").agg(
        count("*").alias("n_rows"),
        count_distinct("view_id").alias("views"),
        count_distinct("user_id").alias("users"),
        F.sum(when(is_measurement("dwell"), col("dwell")).otherwise(0.0)).alias(
            "total_dwell"
        ),
    )


def outer_join_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile views and reviews per (reader, article) pair with a null-safe full outer join."""

    def aggregate_pairs(
        table_name: str, count_alias: str, first_ts_alias: str
    ) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        return df.groupBy(*_JOIN_KEYS).agg(
            count("*").alias(count_alias), F.min("ts").alias(first_ts_alias)
        )

    pairs = reconcile(
        aggregate_pairs("page_views", "n_views", "first_view"),
        aggregate_pairs("reviews", "n_reviews", "first_review"),
        _JOIN_KEYS,
    ).fillna(0, ["n_views", "n_reviews"])
    side = when(col("n_reviews") == 0, "views_only").when(
        col("n_views") == 0, "reviews_only"
    )
    return pairs.select(
        *_JOIN_KEYS,
        "n_views",
        "n_reviews",
        side.otherwise("both").alias("side"),
        "first_view",
        "first_review",
    )


def set_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the union, intersection and difference of each reader's viewed and reviewed articles."""
    viewed = read_table(spark, data_dir, "page_views").select(*_JOIN_KEYS)
    reviewed = read_table(spark, data_dir, "reviews").select(*_JOIN_KEYS)
    return (
        set_algebra(viewed, reviewed)
        .groupBy("operation", "user_id")
        .agg(F.sum("copies").alias("n_rows"))
    )


def asof_join_reviews_views(
    spark: SparkSession, data_dir: str, tolerance_minutes: float = 10
) -> DataFrame:
    """As-of join each review to the same reader's previous, next and nearest page view within a tolerance."""
    matched = asof_join(
        read_table(spark, data_dir, "reviews").select("review_id", "user_id", "ts"),
        read_table(spark, data_dir, "page_views"),
        by=["user_id"],
        on="ts",
        left_id="review_id",
        right_id="msg_id",
        tolerance=timedelta(minutes=tolerance_minutes),
        backward_id=MatchSpec("backward"),
        strict_backward_id=MatchSpec("backward", strict=True),
        forward_id=MatchSpec("forward"),
        nearest_id=MatchSpec("nearest"),
    )
    return matched.drop("user_id", "ts")


def range_join_views_after_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count an article's views and distinct readers in the hour after each of its changes."""
    changes = read_table(spark, data_dir, "article_changes").select(
        "change_id", "doc_id", "changed_at"
    )
    activity = activity_after(
        changes.dropna().distinct(),
        read_table(spark, data_dir, "page_views").select("msg_id", *_JOIN_KEYS, "ts"),
        by=["doc_id"],
        trigger_id="change_id",
        start="changed_at",
        ts="ts",
        actor="user_id",
        span=timedelta(hours=1),
    )
    return activity.drop("changed_at").toDF(
        "change_id", "doc_id", "views", "users", "first_view"
    )


def interval_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each view, count the other views of the same article that overlap it in time."""
    dwell_interval = lit(timedelta(milliseconds=1)) * F.round(col("dwell") * 1000).cast(
        "bigint"
    )
    views = (
        read_table(spark, data_dir, "page_views")
        .filter(not_null("doc_id", "ts"))
        .filter(col("dwell").between(0.001, timedelta(days=1).total_seconds()))
        .select("msg_id", "doc_id", "ts", (col("ts") + dwell_interval).alias("ends_at"))
    )
    return count_overlaps(views, ["doc_id"], "msg_id", "ts", "ends_at").drop("ts")


def null_aware_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each reader's presence in other tables. As with SQL `IN`, a null ID can make a flag null (unknown)."""
    readers = read_table(spark, data_dir, "readers")
    follows = read_table(spark, data_dir, "follow_edges")
    match_counts = readers.select("user_id")
    for count_alias, lookup_df, join_key in (
        ("n_reviews", read_table(spark, data_dir, "reviews"), "user_id"),
        ("n_views", read_table(spark, data_dir, "page_views"), "user_id"),
        ("n_followed", follows, "src"),
        ("n_followers", follows, "dst"),
        ("n_invited", readers, "invited_by"),
    ):
        match_counts = with_match_count(
            match_counts, "user_id", lookup_df, join_key, count_alias
        )
    return match_counts.select(
        "user_id",
        "n_reviews",
        ((col("n_views") > 0) & (col("n_reviews") + col("n_followed") > 0)).alias(
            "engaged"
        ),
        is_in_subquery(col("n_invited"), readers, "invited_by").alias("is_inviter"),
        (~is_in_subquery(col("n_followers"), follows, "dst")).alias("never_followed"),
    )


def reviews_before_change(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return an article's `k` latest reviews before each change. Changes with no prior reviews have rank 0."""
    changes = (
        read_table(spark, data_dir, "article_changes")
        .select("change_id", "doc_id", "changed_at")
        .distinct()
    )
    review = struct("review_id", "rating").alias("found")
    history = read_table(spark, data_dir, "reviews").select(
        col("review_id").alias("id"), "doc_id", "ts", review
    )
    matched = latest_before(changes.toDF("id", "doc_id", "ts"), history, "doc_id", k)
    return matched.select(col("id").alias("change_id"), "doc_id", "rank", "found.*")


def one_to_one_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reviews to views one-to-one in FIFO order per (reader, article) pair, keeping unmatched rows."""
    reviews, views = (
        read_table(spark, data_dir, name)
        .select(col(key).alias("id"), *_JOIN_KEYS, "ts")
        .filter(not_null(*_JOIN_KEYS, "ts"))
        for name, key in (("reviews", "review_id"), ("page_views", "msg_id"))
    )
    side = (
        when(isnull("msg_id"), "review_only")
        .when(isnull("review_id"), "view_only")
        .otherwise("both")
    )
    return (
        match_fifo(reviews, views, _JOIN_KEYS)
        .toDF(*_JOIN_KEYS, "review_id", "msg_id")
        .withColumn("side", side)
    )
