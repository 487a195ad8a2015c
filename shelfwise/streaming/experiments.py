"""Streaming A/B testing: Welch's t-test computed from incrementally updated moments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    nullifzero,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from shelfwise.functions.distributions import student_two_sided
from shelfwise.streaming.jobs import BatchLog, JobPaths, StreamJob

SIGNIFICANCE_LEVEL = 0.05


def running_welch_test(observations: DataFrame, paths: JobPaths) -> StreamJob:
    """Compare `value` between the control and test groups (split by `in_test`), cumulatively through each `day`.

    The state holds a count, mean and variance per day and group. The full results are published after each batch.
    """
    spark = observations.sparkSession
    log = BatchLog(spark, paths.output)
    daily_moments = observations.groupBy("day").agg(
        _moments(when(~col("in_test"), col("value"))).alias("control"),
        _moments(when(col("in_test"), col("value"))).alias("test"),
    )

    def publish_batch(moments: DataFrame, batch_id: int) -> None:
        log.append(_run_cumulative_test(moments), batch_id)

    def read_results() -> DataFrame:
        return log.read_last(_run_cumulative_test(daily_moments).schema)

    return StreamJob(
        spark,
        paths,
        daily_moments.writeStream.outputMode("complete").foreachBatch(publish_batch),
        read_results,
    )


def _moments(value: Column) -> Column:
    sum_of_squares = count(value) * var_pop(value)
    return struct(
        count(value).alias("n"),
        avg(value).alias("mean"),
        sum_of_squares.alias("squares"),
    )


def _compute_cumulative_stats(daily_moments: DataFrame) -> DataFrame:
    """Compute the cumulative count (`n`), `mean` and squared standard error (`error`) for each day and group."""
    cumulative_window = Window.partitionBy("group").orderBy("day")
    unpivoted = daily_moments.unpivot(
        "day", ["control", "test"], "group", "moments"
    ).select("day", "group", "moments.*")
    # Center the daily means on the first one to avoid catastrophic cancellation in the variance.
    unpivoted = unpivoted.withColumn(
        "origin", first("mean", ignorenulls=True).over(cumulative_window)
    )
    n = col("n")
    offset = col("mean") - col("origin")
    total_n = F.sum(n).over(cumulative_window)
    mean_offset = try_divide(F.sum(n * offset).over(cumulative_window), total_n)
    sum_of_squares = (
        F.sum(col("squares") + n * offset**2).over(cumulative_window)
        - total_n * mean_offset**2
    )
    pooled = struct(
        total_n.alias("n"),
        (col("origin") + mean_offset).alias("mean"),
        try_divide(sum_of_squares, total_n * (total_n - 1.0)).alias("error"),
    )
    return unpivoted.select("day", "group", pooled.alias("pooled"))


def _run_cumulative_test(daily_moments: DataFrame) -> DataFrame:
    group_stats = [
        F.max(when(col("group") == name, col("pooled"))).alias(name)
        for name in ("control", "test")
    ]
    control, test = col("control"), col("test")
    diff_variance = nullifzero(control["error"] + test["error"])
    t_statistic = (test["mean"] - control["mean"]) / sqrt(diff_variance)
    dof_denominator = sum(
        try_divide(group["error"] ** 2, group["n"] - 1) for group in (control, test)
    )
    dof = try_divide(diff_variance**2, dof_denominator)
    pivoted = _compute_cumulative_stats(daily_moments).groupBy("day").agg(*group_stats)
    results = pivoted.select(
        "day",
        control["n"].alias("n_control"),
        control["mean"].alias("mean_control"),
        test["n"].alias("n_test"),
        test["mean"].alias("mean_test"),
        t_statistic.alias("t_statistic"),
        dof.alias("degrees_of_freedom"),
        F.round(student_two_sided(t_statistic, dof), 6).alias("p_value"),
    )
    return results.withColumn("significant", col("p_value") < SIGNIFICANCE_LEVEL)
