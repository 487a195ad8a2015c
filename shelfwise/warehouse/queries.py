"""Table maintenance jobs. Jobs that create catalog tables use `database`, defaulting to a new scratch database."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    hour,
    inline,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    trim,
    try_divide,
    when,
)

from shelfwise.functions import not_null
from shelfwise.functions.numeric import is_measurement
from shelfwise.functions.text import cast_if_matches
from shelfwise.operators.ordered import leading
from shelfwise.operators.skew import salted_join
from shelfwise.operators.topk import top_per_group
from shelfwise.session import get_shuffle_partitions, clone_session
from shelfwise.sources import snapshots
from shelfwise.sources.tables import read_table
from shelfwise.warehouse import changes, evolution, layouts, transforms
from shelfwise.warehouse.audit import load_with_audit
from shelfwise.warehouse.catalog import (
    Namespace,
    sync_table_metadata,
    compute_table_statistics,
)
from shelfwise.warehouse.compaction import compact, trace_rows
from shelfwise.warehouse.constraints import TargetColumn, validate_and_load
from shelfwise.warehouse.daily import DailyPartitionedTable
from shelfwise.warehouse.history import publish_history
from shelfwise.warehouse.listed import ManifestTable
from shelfwise.warehouse.partitions import PartitionedTable
from shelfwise.warehouse.scripts import run_script
from shelfwise.warehouse.summaries import SummarySpec
from shelfwise.warehouse.transforms import MATCH_ALL, Filter, IsNull, IsIn, InRange
from shelfwise.warehouse.versions import diff_rows
from shelfwise.workspace import materialize, new_scratch_folder

ACCOUNT_COLUMNS = (
    TargetColumn("user_id", "bigint", "Account number", required=True),
    TargetColumn(
        "handle", "string", "Public name, as the reader wrote it", required=True
    ),
    TargetColumn("age", "int", "Years, from 0 to 120"),
    TargetColumn("country", "string", "Country of residence", default="'unknown'"),
    TargetColumn("joined", "date", "Day of registration"),
    TargetColumn("credit", "decimal(10,2)", "Account balance", default="0.00"),
)
LATENESS_THRESHOLD = timedelta(minutes=10)
REVIEW_MIGRATION = (
    evolution.Rename("rating", "stars"),
    evolution.Widen("stars", "bigint"),
    evolution.Drop("text"),
    evolution.Add("text", "string"),
)
VIEW_LAYOUT = (transforms.hours("ts"), transforms.buckets("user_id", 4))
_PERIOD = InRange("ts", "2024-03-09 22:30:00", "2024-03-10 02:00:00")
_READER = IsIn("user_id", [7])
VIEW_LOOKUPS = {
    "period": _PERIOD,
    "reader": _READER,
    "both": _PERIOD & _READER,
    "undated": IsNull("ts"),
    "all": MATCH_ALL,
}
RATING_TOTALS = SummarySpec(
    ["doc_id"], {"rating": "CASE WHEN rating BETWEEN 1 AND 5 THEN rating END"}
)
# Pre-aggregate reviews per (reader, article) to reduce join skew from hot keys.
RATING_REPORT_SCRIPT = """
SET spark.sql.adaptive.forceOptimizeSkewedJoin = true;

CREATE TEMPORARY VIEW known_reviews AS
WITH pairs AS (
    SELECT user_id, doc_id, count(*) AS n_reviews, sum(rating) AS points
    FROM IDENTIFIER(:review_files) WHERE rating BETWEEN :low AND :high GROUP BY ALL
)
SELECT pairs.*, country, category FROM pairs JOIN readers USING (user_id) JOIN articles USING (doc_id);

SELECT country, category, sum(n_reviews) AS n_reviews, count(DISTINCT user_id) AS n_readers,
    sum(points) / sum(n_reviews) AS mean_rating
FROM known_reviews GROUP BY country, category;
"""


def global_sort(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all page views in time order, each with its position and the IDs of the current and next two rows."""
    views = read_table(spark, data_dir, "page_views")
    location = output or new_scratch_folder(spark, "sorted-views")
    sorted_views = layouts.publish_sorted(
        views, ["ts", "msg_id"], location, window_ids=leading("msg_id", 3)
    )
    full_window = when(size("window_ids") == 3, col("window_ids"))
    return sorted_views.select(
        "msg_id", "ts", "position", full_window.alias("window_ids")
    )


def article_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the latest valid change for each article and publish the result; quarantine invalid changes."""
    output = output or new_scratch_folder(spark, "collection")
    articles = read_table(spark, data_dir, "articles")
    feed = read_table(spark, data_dir, "article_changes")
    merged = changes.merge_rows(
        articles,
        changes.get_latest_changes(feed),
        "doc_id",
        deletes=col("op") == "delete",
        assigns=["text", "category"],
    )
    snapshots.publish(changes.get_invalid_changes(feed), f"{output}/quarantine")
    return snapshots.publish(merged, f"{output}/articles")


def review_delete_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the reviews, delete those with out-of-range ratings, and null `user_id` and `text` for closed accounts."""
    output = output or new_scratch_folder(spark, "reviews")
    reviews = snapshots.publish(read_table(spark, data_dir, "reviews"), output)
    valid_reviews = changes.delete_rows(reviews, ~col("rating").between(1, 5))
    accounts = read_table(spark, data_dir, "readers").select(
        "user_id", lit(True).alias("has_account")
    )
    updated = changes.update_rows(
        salted_join(valid_reviews, accounts, ["user_id"], "left"),
        col("user_id").isNotNull() & col("has_account").isNull(),
        {"user_id": lit(None), "text": lit(None)},
    )
    return snapshots.publish(updated.select(*reviews.columns), output).drop(
        "ts", "arrived_at"
    )


def partition_overwrite(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load on-time views into daily partitions, backfill the last two with late arrivals, and drop the first."""
    views = read_table(spark, data_dir, "page_views").filter(not_null("ts"))
    views = views.withColumns(
        {
            "late": col("arrived_at") > col("ts") + lit(LATENESS_THRESHOLD),
            "day": col("ts").cast("date"),
        }
    )
    days = views.agg(sort_array(collect_set("day"))).first()[0]
    table = DailyPartitionedTable(
        spark, Namespace.open(spark, database).table("daily_views")
    )
    table.load(views.filter(~col("late")))
    if days:
        table.replace_days(views.filter(col("day") >= min(days[-2:])))
        table.drop_day(days[0])
    daily_views = table.read()
    return daily_views.groupBy("day").agg(
        count("*").alias("n_rows"),
        count_if("late").alias("late_rows"),
        count_distinct("user_id").alias("users"),
    )


def constrained_table_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load raw readers into the typed `accounts` table; quarantine rows with no handle or too few profile fields."""
    namespace = Namespace.open(spark, database)
    raw = read_table(spark, data_dir, "readers")
    cleaned = raw.select(
        struct("*").alias("raw"),
        "user_id",
        nullif("handle", lit("")).alias("handle"),
        when(col("age").between(0, 120), col("age")).alias("age"),
        "country",
        cast_if_matches("joined", "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date").alias(
            "joined"
        ),
        cast_if_matches(
            trim("credit"), r"-?[0-9]{1,8}(\.[0-9]{1,2})?", "decimal(10,2)"
        ).alias("credit"),
    ).replace(["", "n/a"], None, ["country"])
    n_non_null = sum(
        col("raw")[name].isNotNull().cast("int")
        for name in ("full_name", "email", "age")
    )
    table = namespace.table("accounts")
    rejected = validate_and_load(
        cleaned,
        table,
        ACCOUNT_COLUMNS,
        objection=when(n_non_null < 2, "too_few_details"),
    )
    snapshots.publish(
        rejected.select("raw.*", "reason"), namespace.folder("accounts_quarantine")
    )
    return spark.table(table)


def multi_table_insert(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Refresh two summary tables and an export folder from a single scan of the page views."""
    namespace = Namespace.open(spark, database)
    status = col("status")
    targets = {
        "by_article": ("doc_id", status == 200),
        "errors_by_status": ("status", status >= 400),
        "by_zip": ("zip_code", lit(True)),
    }
    routes = [
        when(
            condition,
            struct(
                lit(name).alias("target"), col(key).cast("bigint").alias("group_key")
            ),
        )
        for name, (key, condition) in targets.items()
    ]
    routed = (
        read_table(spark, data_dir, "page_views")
        .select(inline(array(*routes)))
        .filter(not_null("target"))
    )
    counts = materialize(
        routed.groupBy("target", "group_key").agg(count("*").alias("n_rows")),
        "view-counts",
    )
    spark.sql(
        f"""FROM {{counts}}
        INSERT OVERWRITE {_count_table(namespace, "by_article")}
            SELECT group_key, n_rows WHERE target = 'by_article'
        INSERT OVERWRITE {_count_table(namespace, "errors_by_status")}
            SELECT group_key, n_rows WHERE target = 'errors_by_status'""",
        counts=counts,
    )
    exported = snapshots.publish(
        counts.filter(col("target") == "by_zip"), namespace.folder("by_zip")
    )
    by_article, errors = (
        spark.table(namespace.table(name)).select(lit(name).alias("target"), "*")
        for name in ("by_article", "errors_by_status")
    )
    return by_article.union(errors).union(exported)


def _count_table(namespace: Namespace, name: str) -> str:
    table = namespace.table(name)
    namespace.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (group_key bigint, n_rows bigint) USING parquet"
    )
    return table


def bucketed_table_join(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write readers and reviews bucketed by the join key, and return each reader's review count and mean rating."""
    namespace = Namespace.open(spark, database)
    for name in ("readers", "reviews"):
        df = read_table(spark, data_dir, name)
        layouts.save_bucketed(
            df,
            namespace.table(name),
            "user_id",
            buckets or get_shuffle_partitions(spark),
        )
    readers = spark.table(namespace.table("readers"))
    reviews = spark.table(namespace.table("reviews"))
    ratings = layouts.aggregate_buckets(
        reviews,
        "user_id",
        count("*").alias("n_reviews"),
        avg("rating").alias("mean_rating"),
    )
    return (
        readers.select("user_id", "country")
        .join(ratings, "user_id", "left")
        .fillna(0, ["n_reviews"])
    )


def schema_evolution_read(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write the first day's reviews with an old schema and the rest with a new one; read them as one table."""
    namespace = Namespace.open(spark, database)
    table = namespace.table("evolving_reviews")
    reviews = read_table(spark, data_dir, "reviews").withColumn(
        "day", col("arrived_at").cast("date")
    )
    is_first_day = col("day") == reviews.agg(F.min("day")).scalar()
    old_df = reviews.filter(is_first_day).select("review_id", "doc_id", "rating")
    new_df = reviews.filter(~is_first_day).select(
        "text", "rating", "user_id", "review_id"
    )
    with snapshots.new_version(spark, namespace.folder("review_files")) as location:
        old_df.write.parquet(f"{location}/layout=1")
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(
            f"CREATE TABLE {table} ({old_df.schema.toDDL()}) USING parquet PARTITIONED BY (layout int) LOCATION {{files}}",
            files=location,
        )
        new_df.write.parquet(f"{location}/layout=2")
    sync_table_metadata(spark, table, location)
    return spark.table(table).select(
        "review_id", "layout", "doc_id", "rating", "user_id", "text"
    )


def catalog_table_statistics(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the orders as a managed table with a view and statistics; return the column statistics.

    Also publishes a listing of the database's objects and the totals for finished orders.
    """
    namespace = Namespace.open(spark, database)
    table = namespace.table("orders")
    view = namespace.table("order_totals")
    orders = read_table(spark, data_dir, "orders")
    is_finished = col("o_orderstatus").eqNullSafe("F")
    orders.filter(is_finished).write.saveAsTable(table, "parquet", mode="overwrite")
    orders.filter(~is_finished).write.insertInto(table)
    spark.sql(f"""CREATE OR REPLACE VIEW {view} AS
        SELECT o_orderstatus, o_orderpriority, count(*) AS n_orders, sum(o_totalprice) AS total_price
        FROM {table} GROUP BY ALL""")
    totals = spark.sql(
        "SELECT * FROM IDENTIFIER(:view) WHERE o_orderstatus = :status",
        {"view": view, "status": "F"},
    )
    snapshots.publish(totals, namespace.folder("finished_totals"))
    snapshots.publish(namespace.describe(), namespace.folder("objects"))
    return compute_table_statistics(
        spark, table, [name for name in orders.columns if name != "o_orderdate"]
    )


def sql_script_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    low: int = 1,
    high: int = 5,
) -> DataFrame:
    """Run a SQL script that aggregates ratings from `low` to `high` by reader country and article category."""
    tables = {name: f"{data_dir}/{name}.parquet" for name in ("readers", "articles")}
    review_files = f"parquet.`{data_dir.replace('`', '``')}/reviews.parquet`"
    parameters = {"review_files": review_files, "low": low, "high": high}
    return run_script(
        spark,
        RATING_REPORT_SCRIPT,
        tables,
        output or new_scratch_folder(spark, "report"),
        parameters,
    )


def conditional_overwrite(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: str = "2024-03-09 12:00:00",
    end: str = "2024-03-10 12:00:00",
) -> DataFrame:
    """Write the page views, then deduplicate those in [`start`, `end`), keeping the first message per view.

    Only files containing views in that range are rewritten.
    """
    output = output or new_scratch_folder(spark, "views")
    views = read_table(spark, data_dir, "page_views")
    table = ManifestTable.create(
        views.withColumn("load_no", lit(1)), output, [transforms.days("ts")]
    )
    period = InRange("ts", start, end)
    deduplicated = top_per_group(table.read(period), ["view_id"], ["msg_id"], 1).drop(
        "rank"
    )
    result = table.overwrite(period, deduplicated.withColumn("load_no", lit(2))).read()
    return result.select("msg_id", "view_id", "ts", "user_id", "doc_id", "load_no")


def audited_table_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load page views with a non-null timestamp; return row counts and data quality metrics from the same pass."""
    is_valid, dwell = not_null("ts"), col("dwell")
    metrics = {
        "rows_read": count("*"),
        "rows_rejected": count_if(~is_valid),
        "rows_written": count_if(is_valid),
        "anonymous_rows": count_if(is_valid & col("user_id").isNull()),
        "bad_dwell_rows": count_if(
            is_valid & dwell.isNotNull() & ~is_measurement(dwell)
        ),
        "dwell_total": F.sum(when(is_valid & is_measurement(dwell), dwell)),
        "first_ts": F.min("ts"),
        "last_ts": F.max("ts"),
    }
    output = output or new_scratch_folder(spark, "views")
    # Clone the caller's session: one that has observed a query can no longer serialize MLlib classifiers.
    load_with_audit(
        read_table(clone_session(spark), data_dir, "page_views"),
        is_valid,
        metrics,
        output,
    )
    return spark.read.parquet(f"{snapshots.current_version(spark, output)}/audit")


def partition_upkeep(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Partition reviews by tier and day; register the last day's folder, archive the first day, truncate the second."""
    table = PartitionedTable(
        spark, Namespace.open(spark, database).table("tiered_reviews")
    )
    keys = ["tier", "day"]
    reviews = read_table(spark, data_dir, "reviews")
    reviews = reviews.withColumns(
        {"tier": lit("live"), "day": col("arrived_at").cast("date")}
    )
    days = reviews.agg(sort_array(collect_set("day"))).first()[0]
    is_last_day = col("day").isin(days[-1:])
    reviews.filter(~is_last_day).write.saveAsTable(
        table.name, "parquet", mode="overwrite", partitionBy=keys
    )
    if days:
        reviews.filter(is_last_day).drop(*keys).write.parquet(
            f"{table.location()}/tier=live/day={days[-1]}"
        )
        table.discover()
        table.rename(
            {"tier": "live", "day": days[0]}, {"tier": "archive", "day": days[0]}
        )
    if len(days) > 1:
        table.empty({"tier": "live", "day": days[1]})
    stats = (
        spark.table(table.name)
        .groupBy(*keys)
        .agg(count("*"), F.min("review_id"), F.max("review_id"))
    )
    stats = stats.toDF(*keys, "n_rows", "first_review", "last_review")
    return table.partitions().join(stats, keys, "left").fillna(0, ["n_rows"])


def table_column_changes(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load the earlier reviews, evolve the schema and rename the table without rewriting files, and append the rest."""
    reviews = read_table(spark, data_dir, "reviews")
    day = col("arrived_at").cast("date")
    reviews = reviews.withColumn(
        "load_no", when(day < reviews.agg(F.max(day)).first()[0], 1).otherwise(2)
    )
    reviews = reviews.select("review_id", "doc_id", "rating", "text", "load_no")
    table = evolution.EvolvingTable.create(
        Namespace.open(spark, database), "reviews", reviews.filter("load_no = 1")
    )
    table.alter(REVIEW_MIGRATION)
    table = table.rename("star_ratings")
    table.append(reviews.filter("load_no = 2").withColumnRenamed("rating", "stars"))
    return table.read().select("review_id", "doc_id", "stars", "text", "load_no")


def derived_partition_lookup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    layout: Sequence[transforms.PartitionTransform] = VIEW_LAYOUT,
    lookups: Mapping[str, Filter] = VIEW_LOOKUPS,
) -> DataFrame:
    """Partition page views by hour and reader bucket, then run lookups on source columns with partition pruning."""
    table = ManifestTable.create(
        read_table(spark, data_dir, "page_views"),
        output or new_scratch_folder(spark, "views"),
        layout,
    )

    def run_lookup(name: str, where: Filter) -> DataFrame:
        metrics = table.read(where).agg(
            count("*").alias("n_rows"),
            count_distinct("doc_id").alias("n_articles"),
            F.min("msg_id").alias("first_msg"),
            F.max("msg_id").alias("last_msg"),
        )
        partitions_read = table.partitions(where).groupBy().count().scalar()
        return metrics.select(
            lit(name).alias("lookup"), "*", partitions_read.alias("partitions_read")
        )

    return functools.reduce(
        DataFrame.union, (run_lookup(name, where) for name, where in lookups.items())
    )


def small_file_compaction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Load page views as a first-day backfill plus hourly batches, compact them, and report each row's file lineage.

    The default target size is twice the largest file, so compacted files can reach or exceed the backfill's size.
    """
    output = output or new_scratch_folder(spark, "views")
    day = col("day")
    views = read_table(spark, data_dir, "page_views").withColumn(
        "day", col("arrived_at").cast("date")
    )
    is_backfill = day.eqNullSafe(views.agg(F.min(day)).first()[0])
    table = ManifestTable.create(
        views.filter(is_backfill), output, [transforms.values("day")]
    )
    table = table.append(views.filter(~is_backfill), file_per=hour("arrived_at"))
    target_bytes = target_bytes or 2 * (
        table.files().agg(F.max("bytes")).first()[0] or 1
    )

    return trace_rows(table, compact(spark, output, target_bytes), "msg_id").select(
        "msg_id",
        "day",
        "user_id",
        "url",
        col("before.path").alias("file_before"),
        col("after.path").alias("file_after"),
        col("before.bytes").alias("bytes_before"),
        lit(target_bytes).cast("bigint").alias("target_bytes"),
    )


def article_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every version of each article with its validity interval (SCD Type 2)."""
    articles = read_table(spark, data_dir, "articles")
    feed = read_table(spark, data_dir, "article_changes")
    return publish_history(
        articles, feed, output or new_scratch_folder(spark, "history")
    )


def article_merge_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the articles table and return a row-level changelog for downstream replicas.

    `copies` is -1 for a removed row and 1 for an added row. No-op changes produce no rows.
    """
    articles = read_table(spark, data_dir, "articles")
    feed = read_table(spark, data_dir, "article_changes")
    output = output or new_scratch_folder(spark, "collection")
    layout = transforms.buckets("doc_id", get_shuffle_partitions(spark))
    snapshots.publish(changes.get_invalid_changes(feed), f"{output}/quarantine")
    before = ManifestTable.create(articles, f"{output}/articles", [layout])
    after = before.merge(
        changes.get_latest_changes(feed),
        "doc_id",
        col("op") == "delete",
        ["text", "category"],
    )
    return diff_rows(before, after)


def rolling_rating_totals(
    spark: SparkSession, data_dir: str, output: str | None = None, keep_days: int = 3
) -> DataFrame:
    """Load reviews day by day with a retention of `keep_days` days, maintaining rating totals per article.

    After each load, the refresh adds the new day to the totals and subtracts expired days. Reviews with a null arrival
    time are loaded first and never expire. Ratings outside 1 to 5 count toward `n_rows` only.
    """
    if keep_days < 1:
        raise ValueError("keep_days must be positive")
    output = output or new_scratch_folder(spark, "recent-reviews")
    reviews = read_table(spark, data_dir, "reviews")
    day = col("arrived_at").cast("date")
    table = ManifestTable.create(
        reviews.filter(day.isNull()),
        f"{output}/reviews",
        [transforms.days("arrived_at")],
    )
    totals = RATING_TOTALS.refresh(table, f"{output}/totals")
    for load_date in reviews.agg(sort_array(collect_set(day))).first()[0]:
        next_date = load_date + timedelta(days=1)
        daily_batch = reviews.filter(
            InRange("arrived_at", load_date, next_date).rows(table.layout)
        )
        table = table.overwrite(
            InRange("arrived_at", end=next_date - timedelta(days=keep_days)),
            daily_batch,
        )
        totals = RATING_TOTALS.refresh(table, f"{output}/totals")
    return totals.withColumn("mean_rating", try_divide("rating_sum", "rating_count"))
