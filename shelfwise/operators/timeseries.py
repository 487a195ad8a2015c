"""Smoothing, trend fitting and resampling of per-key time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lead,
    lit,
    regr_slope,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from shelfwise.functions.temporal import (
    MICROSECOND,
    micros_between,
    slot_start,
    time_bucket,
)
from shelfwise.operators.ordered import BLOCK, Blocks, split_into_blocks
from shelfwise.operators.skew import HotKeys


def exponential_mean(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    value_col: str,
    smoothing: float,
) -> DataFrame:
    """Add `smoothed`, the exponentially weighted moving average per key, with weight (1 - smoothing)^k at lag k.

    No window function expresses the recurrence, so pandas computes it per block. Earlier blocks contribute
    a single weighted sum, which decays at the same rate. Values must not be null.
    """
    if not 0 < smoothing < 1:
        raise ValueError("smoothing must lie between 0 and 1")
    decay = 1 - smoothing
    keys = list(group_cols)
    sort_order = [(name, "ascending") for name in (*group_cols, *order)]

    def smooth_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(sort_order, null_placement="at_start")
        pdf = block.select([*keys, BLOCK, value_col]).to_pandas(
            integer_object_nulls=True
        )
        series = pdf[value_col].groupby(
            pdf.groupby([*keys, BLOCK], dropna=False, sort=False).ngroup()
        )
        with_steps = block.append_column("_steps", pa.array(series.cumcount() + 1))
        return with_steps.append_column(
            "_mean", pa.array(series.ewm(alpha=smoothing).mean().to_numpy())
        )

    def sum_weights(steps: Column) -> Column:
        return (1 - F.pow(decay, steps)) / smoothing

    blocks = split_into_blocks(df, group_cols, order)
    new_fields = [StructField("_steps", LongType()), StructField("_mean", DoubleType())]
    partial = blocks.rows.groupBy(BLOCK).applyInArrow(
        smooth_block, StructType(blocks.rows.schema.fields + new_fields)
    )
    steps = col("_steps")
    weighted_sum = col("_mean") * sum_weights(steps) + col("_earlier_sum") * F.pow(
        decay, steps
    )
    smoothed = coalesce(
        weighted_sum / sum_weights(steps + col("_earlier_rows")), col("_mean")
    )
    with_prefix_sums = blocks.attach(partial, _decayed_sums(blocks, value_col, decay))
    return with_prefix_sums.select(*df.columns, smoothed.alias("smoothed"))


def _decayed_sums(blocks: Blocks, value_col: str, decay: float) -> DataFrame:
    """For each block of a split key, return the count of preceding rows and their decayed sum as of the last one."""
    lag = row_number().over(blocks.within(backward=True)) - 1
    block_sums = (
        blocks.rows.where(blocks.is_split)
        .withColumn("faded", col(value_col) * F.pow(decay, lag))
        .groupBy(*blocks.by, BLOCK)
        .agg(count("*").alias("rows"), F.sum("faded").alias("sum"))
    )
    preceding = blocks.across().rowsBetween(Window.unboundedPreceding, -1)
    prefix_sum = aggregate(
        collect_list(struct("rows", "sum")).over(preceding),
        lit(0.0),
        lambda acc, block: acc * F.pow(decay, block["rows"]) + block["sum"],
    )
    return block_sums.select(
        *blocks.by,
        BLOCK,
        F.sum("rows").over(preceding).alias("_earlier_rows"),
        prefix_sum.alias("_earlier_sum"),
    )


def rolling_summary(window_values: Column, n: int) -> dict[str, Column]:
    """Return the mean, min, max, median and sample standard deviation of an array; all null unless its size is `n`."""
    values = [window_values[i] for i in range(n)]
    mean = sum(values) / n
    sorted_values = sort_array(window_values)
    summary = {
        "mean": mean,
        "min": array_min(window_values),
        "max": array_max(window_values),
        "median": (sorted_values[(n - 1) // 2] + sorted_values[n // 2]) / 2,
        "std": sqrt(
            try_divide(sum((value - mean) ** 2 for value in values), lit(n - 1))
        ),
    }
    return {
        name: when(size(window_values) == n, statistic)
        for name, statistic in summary.items()
    }


def fit_trends(
    df: DataFrame, group_cols: Sequence[str], ts_col: str, value_col: str
) -> DataFrame:
    """Fit a least-squares line of `value_col` over time per key, adding `n`, `slope` (per day) and `fitted`.

    Time is measured from each key's first timestamp to preserve precision when timestamps are close together.
    If all of a key's timestamps are equal, the slope is 0 and the fitted value is the mean.
    """
    start_times = df.groupBy(*group_cols).agg(F.min(ts_col).alias("_start"))
    hot_keys = HotKeys.for_join(df, group_cols, start_times)
    with_start = hot_keys.join(df, start_times, group_cols)
    with_days = with_start.withColumn(
        "_days", micros_between("_start", ts_col) / (timedelta(days=1) / MICROSECOND)
    )
    trends = with_days.groupBy(*group_cols).agg(
        count("*").alias("n"),
        coalesce(regr_slope(value_col, "_days"), lit(0.0)).alias("slope"),
        avg("_days").alias("_mean_days"),
        avg(value_col).alias("_mean_value"),
    )
    fitted = col("_mean_value") + col("slope") * (col("_days") - col("_mean_days"))
    return hot_keys.join(with_days, trends, group_cols).select(
        *df.columns, "n", "slope", fitted.alias("fitted")
    )


def resample(
    df: DataFrame,
    group_cols: Sequence[str],
    ts_col: str,
    step: timedelta,
    *measures: Column,
) -> DataFrame:
    """Resample each key to one row per period, from its first period to its last, labelled by `period_start`.

    `measures` are aggregated per period and are null for periods without rows.
    """
    periods = df.groupBy(*group_cols, time_bucket(ts_col, step).alias("_slot")).agg(
        *measures
    )
    measure_cols = periods.columns[len(group_cols) + 1 :]
    gap_end = lead("_slot").over(Window.partitionBy(*group_cols).orderBy("_slot")) - 1
    filled = periods.withColumn("_until", coalesce(gap_end, "_slot")).withColumn(
        "_period", explode(sequence("_slot", "_until"))
    )
    measure_exprs = [
        when(col("_period") == col("_slot"), col(name)).alias(name)
        for name in measure_cols
    ]
    return filled.select(
        *group_cols, slot_start("_period", step).alias("period_start"), *measure_exprs
    )
