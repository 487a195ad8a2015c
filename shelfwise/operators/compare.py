"""Table comparison: reconciliation, set operations and membership tests.

Rows are counted per key before any join, so duplicates never cause fan-out and hot keys cause no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, when


def reconcile(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the null-safe full outer join of two tables that each have one row per key."""
    joined = left.alias("l").join(
        right.alias("r"),
        [col(f"l.{key}").eqNullSafe(col(f"r.{key}")) for key in keys],
        "full",
    )
    value_cols = [name for name in (*left.columns, *right.columns) if name not in keys]
    return joined.select(
        *(coalesce(f"l.{key}", f"r.{key}").alias(key) for key in keys), *value_cols
    )


def set_algebra(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute all six SQL set operations in one shuffle, returning each distinct row's `copies` per `operation`.

    Comparison is null-safe. A row that isn't in an operation's result is omitted for that operation.
    """
    tagged = left.withColumn("_is_left", lit(True)).unionByName(
        right.withColumn("_is_left", lit(False))
    )
    counts = tagged.groupBy(*left.columns).agg(
        count_if("_is_left").alias("_left"), count_if(~col("_is_left")).alias("_right")
    )
    left_count = col("_left")
    right_count = col("_right")
    copies = {
        "union_all": left_count + right_count,
        "union": lit(1),
        "intersect_all": least(left_count, right_count),
        "intersect": (left_count > 0) & (right_count > 0),
        "except_all": left_count - right_count,
        "except": right_count == 0,
    }
    wide = counts.select(
        *left.columns,
        *(count.cast("bigint").alias(name) for name, count in copies.items()),
    )
    return wide.unpivot(left.columns, list(copies), "operation", "copies").filter(
        col("copies") > 0
    )


def with_match_count(
    df: DataFrame, key: str, other: DataFrame, other_key: str, count_col: str
) -> DataFrame:
    """Add `count_col`: the number of rows in `other` whose `other_key` equals this row's `key`, or 0 if none do."""
    counts = other.groupBy(col(other_key).alias(key)).agg(F.count("*").alias(count_col))
    return df.join(counts, key, "left").fillna(0, [count_col])


def is_in_subquery(match_count: Column, other: DataFrame, other_key: str) -> Column:
    """Evaluate SQL `IN` for a non-null key: true if it matched, else null if `other_key` has a null, else false.

    Spark evaluates the subquery form by broadcasting all of `other`; this needs only one flag from it.
    """
    has_null = other.filter(col(other_key).isNull()).exists()
    return when(match_count > 0, True).when(~has_null, False)
