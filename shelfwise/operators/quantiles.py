"""Exact quantiles and ranks for groups of any size.

Spark's exact `percentile` collects all distinct values of a group in one task. This module instead counts
each distinct value and computes cumulative counts block by block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, min_by, struct, when

from shelfwise.functions.numeric import truncated_divide
from shelfwise.operators.ordered import fill_forward, group_sum, running_sum, scan
from shelfwise.workspace import materialize


def distribution(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute the cumulative frequency distribution of `value_col` per group.

    Returns one row per group and distinct non-null `value`, with its `count`, the cumulative count `at_or_below`
    and the group's non-null count `n`. Aggregate it with `quantile_discrete`, `quantile_continuous` or `mode`.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, col(value_col).alias("value"))
        .count()
    )
    totals = {"at_or_below": running_sum("count"), "n": group_sum("count")}
    return scan(materialize(counts, "value-counts"), group_cols, ["value"], **totals)


def _value_at(position: Column) -> Column:
    """Return an aggregate for the value at a 0-based `position` in ascending order."""
    return F.min(when(col("at_or_below") > position, col("value")))


def quantile_discrete(percent: int) -> Column:
    """Return an aggregate for the smallest value with at least `percent`% of the rows at or below it."""
    return F.min(when(col("at_or_below") * 100 >= col("n") * percent, col("value")))


def quantile_continuous(percent: int) -> Column:
    """Return an aggregate for the linearly interpolated value at position `percent` / 100 * (n - 1)."""
    scaled_pos = (col("n") - 1) * percent
    lower = _value_at(truncated_divide(scaled_pos, 100))
    upper = _value_at(truncated_divide(scaled_pos + 99, 100))
    return lower + (upper - lower) * F.max(scaled_pos % 100) / 100


def mode() -> Column:
    """Return an aggregate for the most frequent value, choosing the smallest on ties."""
    return min_by("value", struct(-col("count"), "value"))


def rank_rows(
    df: DataFrame, group_cols: Sequence[str], sort_expr: Column, id_col: str
) -> DataFrame:
    """Rank the rows of each group by ascending `sort_expr`, matching SQL's ranking window functions.

    Adds `row_no` (ties broken by `id_col`), `rank`, `dense_rank`, `percent_rank`, `cume_dist` and `group_size`.
    A header row holds the count of each distinct value, so even tied rows can be split across blocks.
    """
    rows = df.withColumn("_value", sort_expr)
    headers = rows.groupBy(*group_cols, "_value").agg(count("*").alias("_announced"))
    is_data_row = col("_announced").isNull()
    scanned = scan(
        rows.unionByName(headers, allowMissingColumns=True).withColumn(
            "_is_row", is_data_row
        ),
        group_cols,
        ["_value", "_is_row", id_col],
        row_no=running_sum(is_data_row.cast("int")),
        dense_rank=running_sum((~is_data_row).cast("int")),
        group_size=group_sum("_announced"),
        _through_peers=running_sum("_announced"),
        _peers=fill_forward("_announced"),
    )
    n_preceding = col("_through_peers") - col("_peers")
    return scanned.filter(is_data_row).select(
        *df.columns,
        "row_no",
        (n_preceding + 1).alias("rank"),
        "dense_rank",
        (n_preceding / greatest(col("group_size") - 1, lit(1))).alias("percent_rank"),
        (col("_through_peers") / col("group_size")).alias("cume_dist"),
        "group_size",
    )


def tile(row_no: Column, group_size: Column, n_buckets: int) -> Column:
    """Return a row's 1-based bucket, as SQL's `ntile` does: sizes are as equal as possible, larger buckets first."""
    base_size = truncated_divide(group_size, n_buckets)
    n_large_buckets = group_size % n_buckets
    in_large_bucket = row_no <= n_large_buckets * (base_size + 1)
    index = when(
        in_large_bucket, truncated_divide(row_no - 1, base_size + 1)
    ).otherwise(truncated_divide(row_no - 1 - n_large_buckets, base_size))
    return (index + 1).cast("int")
