"""Article version history (SCD Type 2) for point-in-time reads of the collection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfwise.functions.temporal import timestamp_literal
from shelfwise.operators.ordered import lead, running_sum, scan
from shelfwise.operators.topk import latest_per_key
from shelfwise.sources import snapshots
from shelfwise.warehouse.changes import get_valid_changes
from shelfwise.workspace import Scratch

_CONTENT_COLUMNS = ("text", "category")


def publish_history(
    articles: DataFrame, change_feed: DataFrame, location: str
) -> DataFrame:
    """Publish and return the history table: (doc_id, version_no, change_id, valid_from, valid_to, text, category).

    Each row of `articles` is an initial version with a null `valid_from`. Every upsert opens a new version, and the
    article's next upsert or delete closes it. Valid changes with the same article and timestamp are deduplicated,
    keeping the highest change ID. Version numbering is spread across tasks even for a heavily skewed article, such
    as one with a third of all changes.
    """
    valid_from = col("changed_at").alias("valid_from")
    changes = get_valid_changes(change_feed).select(
        "doc_id", valid_from, "change_id", "op", *_CONTENT_COLUMNS
    )
    deduplicated_changes = latest_per_key(
        changes, ["doc_id", "valid_from"], ["change_id"]
    ).drop("versions")
    initial_versions = articles.select(
        "doc_id", lit("upsert").alias("op"), *_CONTENT_COLUMNS
    )
    is_upsert = col("op") == "upsert"
    with Scratch(articles.sparkSession, "history") as scratch:
        events = scratch.store(
            deduplicated_changes.unionByName(initial_versions, allowMissingColumns=True)
        )
        intervals = scan(
            events,
            ["doc_id"],
            ["valid_from"],
            n=running_sum(is_upsert.cast("int")),
            valid_to=lead("valid_from"),
        )
        version_no = col("n").cast("int").alias("version_no")
        versions = intervals.filter(is_upsert).select(
            "doc_id",
            version_no,
            "change_id",
            "valid_from",
            "valid_to",
            *_CONTENT_COLUMNS,
        )
        return snapshots.publish(versions, location)


def read_collection_as_of(
    spark: SparkSession, location: str, timestamp: datetime | str
) -> DataFrame:
    """Return the articles (doc_id, text, category) as of a UTC `timestamp`, from the history table at `location`."""
    as_of = timestamp_literal(str(timestamp))
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    is_active = (valid_from.isNull() | (valid_from <= as_of)) & (
        valid_to.isNull() | (valid_to > as_of)
    )
    return (
        snapshots.read_published(spark, location)
        .filter(is_active)
        .select("doc_id", *_CONTENT_COLUMNS)
    )
