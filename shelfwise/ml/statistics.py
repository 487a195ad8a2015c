"""Summary statistics, correlations and hypothesis tests for feature vectors. Feature indices are 1-based."""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    avg,
    col,
    count,
    count_distinct,
    exp,
    explode,
    greatest,
    lit,
    posexplode,
    sqrt,
    try_divide,
    var_pop,
    var_samp,
    when,
    zeroifnull,
)

from shelfwise.functions import not_null
from shelfwise.functions.distributions import chi_square_tail, normal_cdf
from shelfwise.ml.linalg import Moments
from shelfwise.ml.preprocessing import explode_features
from shelfwise.operators.quantiles import distribution
from shelfwise.operators.skew import salted_join
from shelfwise.session import create_small_dataframe
from shelfwise.workspace import materialize

# Two-sided critical value of the Kolmogorov distribution at the 5% significance level.
_KOLMOGOROV_CRITICAL = 1.358


def summarize_vectors(df: DataFrame, weight_col: str) -> DataFrame:
    """Return each feature's weighted mean and unbiased variance, plus unweighted statistics. Weights must be > 0."""
    vectors = array_to_vector(col("features"))
    weighted = Summarizer.metrics("mean", "variance").summary(vectors, col(weight_col))
    unweighted = Summarizer.metrics(
        "count", "mean", "numNonZeros", "min", "max", "normL1", "normL2"
    ).summary(vectors)
    # Group by a constant so that empty input returns no rows instead of raising an error.
    summary = df.groupBy(lit(True)).agg(
        weighted.alias("weighted"), unweighted.alias("plain")
    )
    metrics = {
        "weighted_mean": "weighted.mean",
        "weighted_variance": "weighted.variance",
        "mean": "plain.mean",
        "nonzeros": "plain.numNonZeros",
        "min_value": "plain.min",
        "max_value": "plain.max",
        "norm_l1": "plain.normL1",
        "norm_l2": "plain.normL2",
    }
    feature_stats = arrays_zip(
        *(vector_to_array(col(field)).alias(name) for name, field in metrics.items())
    )
    return (
        summary.select(col("plain.count").alias("n"), posexplode(feature_stats))
        .select((col("pos") + 1).alias("feature"), "n", "col.*")
        .withColumn("nonzeros", col("nonzeros").cast("bigint"))
    )


def correlate_features(df: DataFrame, id_col: str, n_features: int) -> DataFrame:
    """Return the Pearson and Spearman correlations and cosine similarity of each feature pair; null if undefined."""
    values = Moments.of(df, "features", n_features)
    ranks = Moments.of(_mean_ranks(df, id_col, n_features), "ranks", n_features)
    gram_matrices = (
        values.scatter,
        ranks.scatter,
        values.scatter + values.n * np.outer(values.mean, values.mean),
    )
    rows = [
        (i + 1, j + 1, *(_cosine(gram, i, j) for gram in gram_matrices))
        for i, j in itertools.combinations(range(n_features), 2)
    ]
    schema = (
        "feature_a int, feature_b int, pearson double, spearman double, cosine double"
    )
    return create_small_dataframe(df.sparkSession, rows, schema)


def _cosine(gram: np.ndarray, i: int, j: int) -> float | None:
    if min(gram[i, i], gram[j, j]) <= 0:
        return None
    return float(
        np.clip(gram[i, j] / math.sqrt(gram[i, i]) / math.sqrt(gram[j, j]), -1, 1)
    )


def _mean_ranks(df: DataFrame, id_col: str, n_features: int) -> DataFrame:
    """Return each row's vector of feature `ranks`, assigning tied values their mean rank."""
    exploded = explode_features(df, id_col)
    rank = (col("at_or_below") - (col("count") - 1) / 2).alias("rank")
    ranks = distribution(exploded, ["feature"], "x").select(
        "feature", col("value").alias("x"), rank
    )
    rank_vector = array(
        *(F.max(when(col("feature") == i + 1, col("rank"))) for i in range(n_features))
    )
    ranked = (
        salted_join(exploded, ranks, ["feature", "x"])
        .groupBy(id_col)
        .agg(rank_vector.alias("ranks"))
    )
    return materialize(ranked.select("ranks"), "ranks")


def score_features(df: DataFrame, label_col: str) -> DataFrame:
    """Return each feature's sample `variance`, exact `distinct_values` count and ANOVA `f_value` across classes."""
    exploded = explode_features(df, label_col)
    class_stats = exploded.groupBy("feature", label_col).agg(
        count("*").alias("n"),
        avg("x").alias("mean"),
        (var_pop("x") * count("*")).alias("within"),
    )
    n = col("n")
    feature_window = Window.partitionBy("feature")
    overall_mean = F.sum(n * col("mean")).over(feature_window) / F.sum(n).over(
        feature_window
    )
    mean_square_between = try_divide(F.sum("between"), count("*") - 1)
    mean_square_within = try_divide(F.sum("within"), F.sum(n) - count("*"))
    anova = (
        class_stats.withColumn("between", n * (col("mean") - overall_mean) ** 2)
        .groupBy("feature")
        .agg(try_divide(mean_square_between, mean_square_within).alias("f_value"))
    )
    feature_stats = exploded.groupBy("feature").agg(
        var_samp("x").alias("variance"), count_distinct("x").alias("distinct_values")
    )
    return feature_stats.join(anova, "feature")


def chi_square(df: DataFrame, feature_cols: Sequence[str], label_col: str) -> DataFrame:
    """Run Pearson's chi-square tests on each categorical feature: 'independence' from the label and 'uniform' fit."""
    results = functools.reduce(
        DataFrame.union,
        (_chi_square_statistics(df, name, label_col) for name in feature_cols),
    )
    is_testable = (col("n") > 0) & (col("degrees_of_freedom") > 0)
    p_value = chi_square_tail(col("statistic"), col("degrees_of_freedom"))
    return results.withColumns(
        {
            "statistic": when(is_testable, col("statistic")).otherwise(0.0),
            "degrees_of_freedom": when(
                is_testable, col("degrees_of_freedom")
            ).otherwise(0),
            "p_value": when(is_testable, F.round(p_value, 6)).otherwise(1.0),
        }
    )


def _chi_square_statistics(
    df: DataFrame, feature_col: str, label_col: str
) -> DataFrame:
    contingency = (
        df.filter(not_null(feature_col, label_col))
        .groupBy(feature_col, label_col)
        .count()
    )
    contingency = materialize(contingency, "contingency")
    class_totals = contingency.groupBy(label_col).agg(F.sum("count").alias("in_class"))
    counts = contingency.agg(
        zeroifnull(F.sum("count")),
        count_distinct(feature_col),
        count_distinct(label_col),
    )
    n, n_values, n_classes = counts.first()
    value_total = col("in_value")
    class_fraction = col("in_class") / n
    expected = value_total * class_fraction
    expected_uniform = n / max(n_values, 1)
    # An empty cell contributes exactly its expected count to the statistic.
    empty_cell_term = value_total * ((n - F.sum("in_class")) / n)
    per_value = (
        contingency.join(class_totals, label_col)
        .withColumn("in_value", F.sum("count").over(Window.partitionBy(feature_col)))
        .groupBy(feature_col, "in_value")
        .agg(
            (F.sum((col("count") - expected) ** 2 / expected) + empty_cell_term).alias(
                "dependence"
            )
        )
    )
    statistics = per_value.agg(
        F.sum("dependence").alias("independence"),
        F.sum((value_total - expected_uniform) ** 2 / expected_uniform).alias(
            "uniform"
        ),
    ).unpivot([], None, "test", "statistic")
    degrees_of_freedom = when(col("test") == "uniform", n_values - 1).otherwise(
        (n_values - 1) * (n_classes - 1)
    )
    return statistics.select(
        lit(feature_col).alias("feature"),
        "test",
        lit(n).cast("bigint").alias("n"),
        "statistic",
        degrees_of_freedom.cast("bigint").alias("degrees_of_freedom"),
    )


def kolmogorov_smirnov(df: DataFrame) -> DataFrame:
    """Run a Kolmogorov-Smirnov test of each feature against the standard normal distribution at the 5% level."""
    n = col("n")
    cumulative_count = col("at_or_below")
    expected_cdf = col("normal")
    deviation = greatest(
        cumulative_count / n - expected_cdf,
        expected_cdf - (cumulative_count - col("count")) / n,
    )
    return (
        distribution(explode_features(df), ["feature"], "x")
        .withColumn("normal", normal_cdf(col("value")))
        .groupBy("feature", "n")
        .agg(F.max(deviation).alias("statistic"))
        .withColumn("rejected", col("statistic") * sqrt(n) > _KOLMOGOROV_CRITICAL)
    )


def gaussian_density(
    df: DataFrame, value_col: str, bandwidth: float, eval_points: Sequence[float]
) -> DataFrame:
    """Return (x, density), a column's Gaussian kernel density estimate at `eval_points`, computed in one pass."""
    if bandwidth <= 0:
        raise ValueError("bandwidth must be above 0")
    grid = explode(array_distinct(lit(list(eval_points)))).alias("x")
    kernel = exp(-0.5 * ((col("x") - col("_value")) / bandwidth) ** 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    densities = (
        df.select(col(value_col).alias("_value"), grid)
        .groupBy("x")
        .agg(avg(kernel).alias("density"))
    )
    return df.sparkSession.range(1).select(grid).join(densities, "x", "left")
