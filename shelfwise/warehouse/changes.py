"""MERGE, DELETE and UPDATE for plain Parquet tables. Each operation computes the table's next version."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    first,
    lit,
    raise_error,
    struct,
    when,
)

from shelfwise.operators.topk import latest_per_key

# The latest timestamp takes precedence, with ties broken by the highest change ID, regardless of arrival order.
CHANGE_ORDER = ("changed_at", "change_id")


def _rejection_reason() -> Column:
    return (
        when(col("doc_id").isNull(), "no_article")
        .when(col("changed_at").isNull(), "no_time")
        .when(col("op").isNull() | ~col("op").isin("upsert", "delete"), "unknown_op")
    )


def get_invalid_changes(change_feed: DataFrame) -> DataFrame:
    """Return the invalid rows of an article change feed, with a rejection `reason`."""
    return change_feed.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )


def get_valid_changes(change_feed: DataFrame) -> DataFrame:
    """Return the valid rows of an article change feed."""
    return change_feed.filter(_rejection_reason().isNull())


def get_latest_changes(change_feed: DataFrame) -> DataFrame:
    """Return the latest valid change for each article."""
    return latest_per_key(
        get_valid_changes(change_feed), ["doc_id"], CHANGE_ORDER
    ).drop("versions")


def merge_rows(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    deletes: Column,
    assigns: Sequence[str],
    action_column: str | None = "action",
) -> DataFrame:
    """Merge `changes` into `target` on `key`.

    A change matching `deletes` deletes its target row. Any other change upserts the `assigns` columns, leaving the
    remaining columns null on insert. Multiple changes for the same key are ambiguous and fail the job.
    If set, `action_column` labels each output row as 'updated', 'inserted' or 'kept'.
    """
    change_struct = struct(deletes.alias("deletes"), struct(*assigns).alias("values"))
    duplicate_key_error = raise_error(
        concat(lit(f"several changes for {key} "), col(key).cast("string"))
    )
    unique_changes = changes.groupBy(key).agg(
        when(count("*") > 1, duplicate_key_error)
        .otherwise(first(change_struct))
        .alias("_change")
    )
    joined_df = target.withColumn("_existed", lit(True)).join(
        unique_changes, key, "full"
    )

    is_unchanged = col("_change").isNull()
    assignments = {
        name: when(is_unchanged, col(name)).otherwise(col("_change.values")[name])
        for name in assigns
    }
    action = (
        when(is_unchanged, "kept")
        .when(col("_existed"), "updated")
        .otherwise("inserted")
    )
    merged_df = delete_rows(joined_df, col("_change.deletes")).withColumns(assignments)
    return merged_df.select(
        *target.columns, *([action.alias(action_column)] if action_column else [])
    )


def delete_rows(table: DataFrame, condition: Column) -> DataFrame:
    """Return `table` without the rows matching `condition`. As in SQL, rows where it evaluates to null are kept."""
    return table.filter(~condition.eqNullSafe(True))


def update_rows(
    table: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Return `table` with `assignments` applied to the rows matching `condition`."""
    return table.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )
