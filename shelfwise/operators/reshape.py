"""Reshape tables between long and wide formats."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when


def to_long(
    df: DataFrame,
    ids: Sequence[str],
    measures: Sequence[str],
    name_col: str,
    value_col: str,
    keep_nulls: bool = False,
) -> DataFrame:
    """Unpivot `measures` into `name_col` and `value_col`, dropping null values unless `keep_nulls` is set."""
    long_df = df.unpivot(list(ids), list(measures), name_col, value_col)
    return long_df if keep_nulls else long_df.filter(col(value_col).isNotNull())


def crosstab(
    df: DataFrame,
    group_cols: Sequence[str],
    pivot_col: str,
    labels: Mapping[object, str],
    other_label: str = "other",
) -> DataFrame:
    """Count rows per group, with one column per `pivot_col` value in `labels` and `other_label` for all others.

    Explicit pivot values keep the output schema stable and avoid an extra pass to discover them.
    """
    cases = [when(col(pivot_col) == value, label) for value, label in labels.items()]
    count_cols = [*labels.values(), other_label]
    labelled = df.withColumn("_heading", coalesce(*cases, lit(other_label)))
    return (
        labelled.groupBy(*group_cols)
        .pivot("_heading", count_cols)
        .count()
        .fillna(0, count_cols)
    )
