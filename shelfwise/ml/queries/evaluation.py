"""Evaluation reports for simple baseline predictors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, col, get, try_divide

from shelfwise.functions import not_null
from shelfwise.functions.numeric import is_finite
from shelfwise.ml import metrics
from shelfwise.plans.accounts import with_inviter_interests
from shelfwise.sources.tables import N_FEATURES, read_complete_points, read_table


def binary_score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary classification metrics at each threshold, using the fourth feature as the score."""
    points = read_table(spark, data_dir, "labeled_points").withColumn(
        "score", get("features", 3)
    )
    valid_points = points.filter(is_finite("score") & col("label").isin(0, 1))
    return metrics.threshold_curves(valid_points, "score", positive=col("label") == 1)


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that predicts the class as the argmax of the first three features."""
    class_scores = F.slice("features", 1, 3)
    points = read_complete_points(spark, data_dir).filter(
        col("class_label").between(0, 2)
    )
    predictions = points.withColumn(
        "prediction", array_position(class_scores, array_max(class_scores)) - 1
    )
    return metrics.class_report(predictions, "class_label", "prediction", 3)


def multilabel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that predicts each reader has the same interests as their inviter."""
    readers = read_table(spark, data_dir, "readers").select(
        "user_id", "invited_by", "interests"
    )
    return metrics.label_set_report(
        with_inviter_interests(readers).dropna(), "interests", "inviter_interests"
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that predicts each rating as the article's leave-one-out mean rating."""
    reviews = read_table(spark, data_dir, "reviews").filter(
        col("doc_id").isNotNull() & col("rating").between(1, 5)
    )
    # Pre-aggregate by rating so each article's window partition has at most five rows.
    rating = col("rating")
    count = col("count")
    doc_window = Window.partitionBy("doc_id")
    loo_mean = try_divide(
        F.sum(rating * count).over(doc_window) - rating,
        F.sum(count).over(doc_window) - 1,
    )
    predictions = (
        reviews.groupBy("doc_id", "rating")
        .count()
        .withColumn("prediction", loo_mean)
        .dropna()
    )
    return metrics.regression_report(predictions, "rating", "prediction", copies=count)


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores, treating class labels as cluster assignments."""
    points = read_complete_points(spark, data_dir).filter(not_null("class_label"))
    return metrics.silhouette_report(points, "class_label", N_FEATURES)
