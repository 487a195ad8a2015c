"""Statistical analysis of the labelled points, and pattern mining on reader tags and events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array_position, col, lit, row_number, size

from shelfwise.functions import not_null
from shelfwise.functions.numeric import is_finite, is_positive
from shelfwise.ml import patterns, statistics
from shelfwise.sources.tables import N_FEATURES, read_complete_points, read_table
from shelfwise.workspace import publishing, store


def weighted_vector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted and unweighted summary statistics per feature, over points with positive weight."""
    return statistics.summarize_vectors(
        read_complete_points(spark, data_dir).filter(is_positive("weight")), "weight"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear correlation, rank correlation and cosine similarity for each pair of features."""
    return statistics.correlate_features(
        read_complete_points(spark, data_dir), "point_id", N_FEATURES
    )


def chi_square_tests(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = ("segment", "hour_of_day"),
) -> DataFrame:
    """Run chi-square tests on the categorical features and flag the one most significantly associated with the class.

    The lowest independence-test p-value is selected, with ties broken by order in `features`.
    """
    tests = statistics.chi_square(
        read_table(spark, data_dir, "labeled_points"), features, "class_label"
    )
    feature_order = array_position(lit(list(features)), col("feature"))
    p_value_window = Window.partitionBy("test").orderBy("p_value", feature_order)
    return tests.withColumn(
        "selected",
        (col("test") == "independence") & (row_number().over(p_value_window) == 1),
    )


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test on each feature against the standard normal distribution."""
    return statistics.kolmogorov_smirnov(read_complete_points(spark, data_dir))


def kernel_density(
    spark: SparkSession,
    data_dir: str,
    bandwidth: float = 3.0,
    eval_points: Sequence[float] = range(-20, 31),
) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate of the regression target at `eval_points`."""
    points = read_table(spark, data_dir, "labeled_points").filter(is_finite("target"))
    return statistics.gaussian_density(points, "target", bandwidth, eval_points)


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.2
) -> DataFrame:
    """Mine frequent itemsets from readers' interest tags."""
    itemsets = patterns.find_itemsets(
        read_table(spark, data_dir, "readers"), "interests", min_support
    )
    return itemsets.select(
        col("items").alias("tags"), size("items").alias("size"), "baskets", "support"
    )


def association_rules(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_support: float = 0.2,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Mine association rules from readers' tags, saving the rules and each reader's tag recommendations."""
    readers = read_table(spark, data_dir, "readers")
    itemsets = patterns.find_itemsets(readers, "interests", min_support)
    with publishing(spark, output, "rules") as output_dir:
        rules = store(
            patterns.find_rules(itemsets, min_confidence), output_dir, "rules"
        )
        store(
            patterns.suggest_items(readers, "user_id", "interests", rules),
            output_dir,
            "suggestions",
        )
    return rules


def frequent_sequences(
    spark: SparkSession, data_dir: str, min_support: float = 0.5, max_items: int = 5
) -> DataFrame:
    """Mine frequent sequential patterns from users' event types, grouped by day."""
    events = read_table(spark, data_dir, "events").filter(
        not_null("user_id", "ts", "event_type")
    )
    events_with_day = events.withColumn("day", col("ts").cast("date"))
    sequences = patterns.find_sequences(
        events_with_day, "user_id", "day", "event_type", min_support, max_items
    )
    return sequences.withColumnRenamed("actors", "users")
