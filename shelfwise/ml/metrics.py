"""Classification, regression and clustering metrics. Division by zero returns 0 unless otherwise noted."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from shelfwise.functions.arrays import sorted_set
from shelfwise.functions.numeric import ratio_or_zero
from shelfwise.ml.linalg import to_numpy
from shelfwise.operators.ordered import group_sum, row_number, running_sum, scan
from shelfwise.operators.tiles import compare_in_tiles
from shelfwise.workspace import materialize

# Maximum cluster summaries to ship in a task closure. Larger sets stay in a DataFrame, in blocks of up to this size.
CLUSTERS_PER_BLOCK = 5_000


def _f1(precision: Column, recall: Column) -> Column:
    return ratio_or_zero(2 * precision * recall, precision + recall)


def threshold_curves(df: DataFrame, score_col: str, positive: Column) -> DataFrame:
    """Compute binary classification metrics at each distinct score threshold, along with ROC AUC."""
    score_counts = df.groupBy(col(score_col).alias("threshold")).agg(
        count_if(positive).alias("hits"), count_if(~positive).alias("misses")
    )
    cumulative_counts = scan(
        materialize(score_counts, "scores").withColumn("falling", -col("threshold")),
        [],
        ["falling"],
        tp=running_sum("hits"),
        fp=running_sum("misses"),
        positives=group_sum("hits"),
        negatives=group_sum("misses"),
    )
    cumulative_counts = materialize(cumulative_counts, "curve")
    tp, fp = col("tp"), col("fp")
    precision = tp / (tp + fp)
    recall = ratio_or_zero(tp, "positives")
    trapezoid_area = ratio_or_zero("misses", "negatives") * ratio_or_zero(
        tp - col("hits") / 2, "positives"
    )
    # With no negatives, the ROC curve rises to (0, 1), so the final segment to (1, 1) gives an AUC of 1.
    roc_auc = cumulative_counts.agg(
        when(F.max("negatives") == 0, 1.0).otherwise(F.sum(trapezoid_area))
    ).scalar()
    return cumulative_counts.select(
        "threshold",
        "tp",
        "fp",
        precision.alias("precision"),
        recall.alias("recall"),
        ratio_or_zero(fp, "negatives").alias("fp_rate"),
        _f1(precision, recall).alias("f1"),
        roc_auc.alias("roc_area"),
    )


def class_report(
    df: DataFrame, label_col: str, prediction_col: str, n_classes: int
) -> DataFrame:
    """Compute the confusion matrix row, precision, recall and F1 per 0-based class, plus overall metrics."""
    classes = range(n_classes)
    cells = df.groupBy(
        (col(label_col) * n_classes + col(prediction_col)).cast("int").alias("cell")
    ).count()
    counts = cells.agg(
        map_from_entries(collect_list(struct("cell", "count"))).alias("counts")
    )

    def build_class_metrics(label: int) -> Column:
        row = [
            zeroifnull(col("counts")[label * n_classes + other]) for other in classes
        ]
        column = [
            zeroifnull(col("counts")[other * n_classes + label]) for other in classes
        ]
        return struct(
            lit(label).alias(label_col),
            sum(row).alias("support"),
            array(*row).alias("confusion"),
            ratio_or_zero(row[label], sum(column)).alias("precision"),
            ratio_or_zero(row[label], sum(row)).alias("recall"),
            ratio_or_zero(2 * row[label], sum(row) + sum(column)).alias("f1"),
        )

    def weighted_by_support(metric: str) -> Column:
        class_stats = [col("classes")[label] for label in classes]
        weighted_sum = sum(stats[metric] * stats["support"] for stats in class_stats)
        return ratio_or_zero(
            weighted_sum, sum(stats["support"] for stats in class_stats)
        )

    return counts.select(
        array(*map(build_class_metrics, classes)).alias("classes")
    ).select(
        inline("classes"),
        weighted_by_support("recall").alias("accuracy"),
        weighted_by_support("f1").alias("weighted_f1"),
    )


def label_set_report(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return one row of multilabel metrics, treating the label and prediction arrays as sets."""
    label_sets = df.select(
        sorted_set(label_col).alias("actual"),
        sorted_set(prediction_col).alias("predicted"),
    )
    n_labels = label_sets.select(explode("actual")).distinct().agg(count("*")).scalar()
    n_actual = size("actual")
    n_predicted = size("predicted")
    tp = size(array_intersect("actual", "predicted"))
    n_errors = n_actual + n_predicted - 2 * tp
    report = label_sets.agg(
        count("*").alias("n"),
        avg(ratio_or_zero(tp, n_predicted)).alias("precision"),
        avg(ratio_or_zero(tp, n_actual)).alias("recall"),
        avg(ratio_or_zero(2 * tp, n_actual + n_predicted)).alias("f1"),
        avg(ratio_or_zero(tp, n_actual + n_predicted - tp)).alias("accuracy"),
        try_divide(F.sum(tp), F.sum(n_predicted)).alias("micro_precision"),
        try_divide(F.sum(tp), F.sum(n_actual)).alias("micro_recall"),
        avg((n_errors == 0).cast("int")).alias("subset_accuracy"),
        avg(n_errors).alias("mean_wrong"),
    )
    return (
        report.withColumn("hamming_loss", try_divide(col("mean_wrong"), n_labels))
        .drop("mean_wrong")
        .fillna(0)
    )


def regression_report(
    df: DataFrame, label_col: str, prediction_col: str, copies: Column | int = 1
) -> DataFrame:
    """Return one row of regression metrics, using `copies` as a frequency weight. Undefined metrics are null."""
    predictions = df.select(label_col, prediction_col, lit(copies)).toDF(
        "actual", "predicted", "copies"
    )

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(value * col("copies")), F.sum("copies"))

    error = col("predicted") - col("actual")
    label_mean = col("center")
    return predictions.withColumn(
        "center", predictions.agg(weighted_mean(col("actual"))).scalar()
    ).agg(
        zeroifnull(F.sum("copies")).alias("n"),
        weighted_mean(error**2).alias("mse"),
        sqrt(weighted_mean(error**2)).alias("rmse"),
        weighted_mean(F.abs(error)).alias("mae"),
        (
            1
            - try_divide(
                weighted_mean(error**2),
                weighted_mean((col("actual") - label_mean) ** 2),
            )
        ).alias("r2"),
        weighted_mean((col("predicted") - label_mean) ** 2).alias("explained_variance"),
    )


def silhouette_report(
    points: DataFrame, cluster_col: str, dim: int, per_block: int = CLUSTERS_PER_BLOCK
) -> DataFrame:
    """Compute each cluster's size, mean silhouette score and cost, plus the overall silhouette score.

    Uses squared Euclidean distance, so a point's mean distance to a cluster can be derived from the centroid
    and total variance without a pairwise self-join. Silhouette scores are null if there is only one cluster.
    """
    feature_cols = [col("features")[i] for i in range(dim)]
    points = points.select(col(cluster_col).alias("cluster"), "features")
    cluster_stats = points.groupBy("cluster").agg(
        count("*").alias("n"),
        array(*map(avg, feature_cols)).alias("mean"),
        sum(map(var_pop, feature_cols)).alias("spread"),
    )
    cluster_stats = materialize(cluster_stats, "clusters")
    intra, inter = col("own"), col("other")
    score = when(
        inter.isNotNull(), zeroifnull(try_divide(inter - intra, greatest(intra, inter)))
    )
    scores = (
        _mean_distances(points, cluster_stats, per_block)
        .groupBy("cluster")
        .agg(avg(score).alias("silhouette"))
    )
    report = materialize(cluster_stats.join(scores, "cluster"), "silhouette")
    overall_score = report.agg(
        F.sum(col("n") * col("silhouette")) / F.sum("n")
    ).scalar()
    cost = col("n") * col("spread")
    return report.select(
        "cluster",
        "n",
        "silhouette",
        cost.alias("cost"),
        overall_score.alias("overall_silhouette"),
    )


def _mean_distances(
    points: DataFrame, cluster_stats: DataFrame, per_block: int
) -> DataFrame:
    """Return each point's cluster and its mean intra-cluster (`own`) and nearest-cluster (`other`) distances.

    Undefined distances are null.
    """
    n_blocks = math.ceil(cluster_stats.count() / per_block)
    if n_blocks <= 1:
        block = cluster_stats.toArrow()
        return points.mapInArrow(
            lambda batches: (
                _distances_to_block(batch, block, "cluster") for batch in batches
            ),
            f"{points.select('cluster').schema.toDDL()}, own double, other double",
        )
    points_with_ids = materialize(
        points.withColumn("point", monotonically_increasing_id()), "points"
    )
    indexed_clusters = scan(cluster_stats, [], ["cluster"], place=row_number())
    distances = compare_in_tiles(
        points_with_ids.withColumn("wanted", sequence(lit(0), lit(n_blocks - 1))),
        "point",
        indexed_clusters.withColumn("block", col("place") % n_blocks),
        lambda batch, block: _distances_to_block(batch, block, "point", "cluster"),
        f"point bigint, cluster {points.schema['cluster'].dataType.simpleString()}, own double, other double",
    )
    return distances.groupBy("point", "cluster").agg(
        F.max("own").alias("own"), F.min("other").alias("other")
    )


def _distances_to_block(
    points: pa.Table | pa.RecordBatch, block: pa.Table, *id_cols: str
) -> pa.Table | pa.RecordBatch:
    labels = to_numpy(points["cluster"])
    vectors = to_numpy(points["features"])
    intra, inter = np.full((2, len(labels)), np.nan)
    for label, n, centroid, variance in zip(
        *(to_numpy(block[name]) for name in ("cluster", "n", "mean", "spread"))
    ):
        distance = ((vectors - centroid) ** 2).sum(axis=1) + variance
        in_cluster = labels == label
        inter[~in_cluster] = np.fmin(inter, distance)[~in_cluster]
        if n > 1:
            intra[in_cluster] = distance[in_cluster] * n / (n - 1)
    result = points.select(id_cols).append_column(
        "own", pa.array(intra, from_pandas=True)
    )
    return result.append_column("other", pa.array(inter, from_pandas=True))
