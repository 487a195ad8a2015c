"""Approximate aggregations and samples for cases where exact results are too expensive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from shelfwise.functions import not_null
from shelfwise.functions.numeric import is_finite, is_measurement
from shelfwise.operators import sampling, sketches
from shelfwise.operators.deadline import estimate_totals
from shelfwise.sources.tables import read_table
from shelfwise.workspace import publishing, store


def approx_distinct_readers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct readers per (day, zip code), then merge the stored sketches for daily and overall counts."""
    views = read_table(spark, data_dir, "page_views").filter(
        not_null("user_id", "zip_code")
    )
    keys = ["day", "zip_code"]
    sketch_df = sketches.distinct_sketches(
        views.withColumn("day", col("arrived_at").cast("date")), keys, "user_id"
    )
    with publishing(spark, output, "distinct-readers") as output_dir:
        stored = store(sketch_df, output_dir, "sketches")
    level = lit(["day_zip", "day", "all"])[col("rolled_up")].alias("level")
    return sketches.roll_up_distinct(stored, keys).select(
        level, *keys, "n_rows", col("estimate").alias("users")
    )


def approx_dwell_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles and tail percentiles of dwell time per zip code, within `rank_error`."""
    views = read_table(spark, data_dir, "page_views").filter(is_measurement("dwell"))
    return sketches.approximate_quantiles(
        views, ["zip_code"], "dwell", [25, 50, 75, 95, 99], rank_error
    )


def approx_view_frequencies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the view count of each article from a stored, fixed-size Count-Min sketch."""
    sketch = sketches.CountMin(error=0.001, confidence=0.99)
    sketch_df = sketch.summarize(read_table(spark, data_dir, "page_views"), "doc_id")
    with publishing(spark, output, "view-frequencies") as output_dir:
        stored = store(sketch_df, output_dir, "count_min")
    articles = read_table(spark, data_dir, "articles").select("doc_id")
    return sketch.estimate(stored, articles, "doc_id").withColumnRenamed(
        "total", "total_views"
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, support: float = 0.01
) -> DataFrame:
    """Find heavy hitters among readers, articles and zip codes, using `support` as the view share threshold."""
    views = read_table(spark, data_dir, "page_views")
    return sketches.frequent_values(views, ["user_id", "doc_id", "zip_code"], support)


def approx_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute an approximate histogram of the regression target with adaptive bins."""
    points = read_table(spark, data_dir, "labeled_points").filter(is_finite("target"))
    return sketches.adaptive_histogram(points, "target", bins)


def approx_totals_within_deadline(
    spark: SparkSession, data_dir: str, seconds: float = 10, confidence: float = 0.95
) -> DataFrame:
    """Estimate count, sum and mean of dwell time with confidence bounds, using data read within `seconds`."""
    views = read_table(spark, data_dir, "page_views").filter(is_measurement("dwell"))
    return estimate_totals(views, "dwell", seconds, confidence)


def stratified_sample(
    spark: SparkSession,
    data_dir: str,
    fractions: Mapping[int, float] | None = None,
    seed: int = 42,
) -> DataFrame:
    """Return a deterministic stratified sample of the labelled points, with a sampling fraction per class."""
    points = read_table(spark, data_dir, "labeled_points").select(
        "point_id", "class_label", "target"
    )
    return sampling.sample_by_class(
        points, ["point_id"], "class_label", fractions or {0: 0.1, 1: 0.6, 2: 0.3}, seed
    )


def sample_with_replacement(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of page views drawn with replacement, e.g. for bootstrapping."""
    views = read_table(spark, data_dir, "page_views").select("msg_id", "user_id")
    return sampling.resample_rows(views, ["msg_id"], fraction, seed)


def exact_size_sample(
    spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42
) -> DataFrame:
    """Return a deterministic uniform sample of exactly `n` page views, e.g. for a fixed labelling budget."""
    views = read_table(spark, data_dir, "page_views").select("msg_id", "user_id", "url")
    return sampling.sample_exactly(views, ["msg_id"], n, seed)


def reader_bucket_sample(
    spark: SparkSession, data_dir: str, bucket: int = 1, out_of: int = 8
) -> DataFrame:
    """Count all views and reviews for a sample of readers, using the same `user_id` bucket in all three tables."""

    def sample_table(table_name: str) -> DataFrame:
        valid_rows = read_table(spark, data_dir, table_name).filter(not_null("user_id"))
        return sampling.sample_bucket(valid_rows, ["user_id"], bucket, out_of)

    readers = sample_table("readers").select("user_id", "country")
    for table, alias in (("page_views", "n_views"), ("reviews", "n_reviews")):
        readers = readers.join(
            sample_table(table).groupBy("user_id").agg(count("*").alias(alias)),
            "user_id",
            "left",
        )
    return readers.fillna(0, ["n_views", "n_reviews"])


def random_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    weights: Mapping[str, float] | None = None,
    seed: int = 7,
) -> DataFrame:
    """Randomly split the labelled points, write them partitioned by split, and return each point's assignment."""
    points = read_table(spark, data_dir, "labeled_points")
    assigned = sampling.assign_split(
        points, ["point_id"], weights or {"train": 0.7, "test": 0.3}, seed
    )
    with publishing(spark, output, "split") as output_dir:
        return store(assigned, output_dir, "points", partition_by=["split"]).select(
            "point_id", "split"
        )
