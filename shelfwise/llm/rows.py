"""Helpers for building corpus row keys and joining per-row results back to documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    spark_partition_id,
    struct,
    xxhash64,
)

from shelfwise.operators.ordered import row_number, scan
from shelfwise.operators.skew import salted_join
from shelfwise.workspace import materialize

ROW_KEY_DDL = "row struct<doc_id bigint, text_hash bigint>"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")


def row_key() -> Column:
    """What tells rows apart even if ids are null or repeat. Structs compare their null fields as equal."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return (row, text) for every document."""
    return docs.select(row_key().alias("row"), text_or_empty().alias("text"))


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose their block and shard counts."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def struct_of(fields: Mapping[str, Column]) -> Column:
    """Build a struct from a mapping of field names to columns."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add every field of a struct as a column, computing the struct once."""
    temp_name = unique_column_name(df, "_record")
    with_struct = df.withColumn(temp_name, struct_col)
    return with_struct.withColumns(
        {
            name: col(temp_name)[name]
            for name in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def stash_columns(docs: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Add `working_cols` and give the original columns temporary names to avoid collisions. See `restore_columns`."""
    combined = docs.select("*", *working_cols)
    return combined.toDF(
        *(f"_aside_{i}" for i in range(len(docs.columns))),
        *combined.columns[len(docs.columns) :],
    )


def restore_columns(
    docs: DataFrame, stashed: DataFrame, *added_names: str
) -> DataFrame:
    """Restore the columns of `docs` from `stashed` and keep `added_names`, which replace columns of the same name."""
    added_cols = {name.lower(): col(name) for name in added_names}
    restored_cols = [
        added_cols.pop(name.lower(), col(f"_aside_{i}").alias(name))
        for i, name in enumerate(docs.columns)
    ]
    return stashed.select(*restored_cols, *added_cols.values())


def attach(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results`, which must have at most one row per `row` key. Unmatched documents get nulls.

    `results` should be materialized; otherwise adaptive query execution cannot split a heavily skewed row key.
    """
    joined = stash_columns(docs, row_key().alias("row")).join(results, "row", "left")
    return restore_columns(docs, joined, *results.drop("row").columns)


def attach_salted(
    docs: DataFrame, results: DataFrame, rows_from: DataFrame | None = None
) -> DataFrame:
    """Like `attach`, but salt hot keys across tasks. `rows_from` is a cheaper source of the same `row` keys."""
    keyed_docs = stash_columns(
        docs, row_key().alias("row"), spark_partition_id().alias("_origin")
    )
    joined = salted_join(
        keyed_docs, results, ["row"], "left", keys_from=rows_from, spread_by=["_origin"]
    )
    return restore_columns(docs, joined, *results.drop("row").columns)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose `row` key is not in `rejected`, using a salted anti join."""
    keyed_docs = stash_columns(
        docs, row_key().alias("row"), spark_partition_id().alias("_origin")
    )
    return restore_columns(
        docs,
        salted_join(
            keyed_docs,
            rejected.select("row"),
            ["row"],
            "left_anti",
            spread_by=["_origin"],
        ),
    )


def number_rows(
    df: DataFrame, partition_by: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Add `number`, the zero-based row number within each group. Supports very large groups and duplicate rows."""
    # Identical rows need a tiebreaker. Materialize the generated id so that it is stable across retries.
    with_ids = materialize(
        df.withColumn("_place", monotonically_increasing_id()), "numbered-rows"
    )
    numbered = scan(with_ids, partition_by, [*order, "_place"], number=row_number())
    return numbered.withColumn("number", col("number") - 1).drop("_place")
