"""Tests for schema evolution on stored tables, checked against hand-computed rows."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from shelfwise.session import create_small_dataframe
from shelfwise.warehouse.catalog import Namespace
from shelfwise.warehouse.evolution import (
    Add,
    Comment,
    Drop,
    EvolvingTable,
    Move,
    Rename,
    Widen,
)
from tests.support import assert_rows_equal, physical_plan

SCHEMA = "id int, rating int, text string, home struct<city string>"


@pytest.fixture
def table(spark):
    df = create_small_dataframe(
        spark, [(1, 5, "old", {"city": "Oslo"}), (2, None, "older", None)], SCHEMA
    )
    return EvolvingTable.create(Namespace.open(spark), "Reviews", df)


def read_data_file_bytes(table: EvolvingTable) -> dict[str, bytes]:
    return {
        uri: Path(urlparse(uri).path).read_bytes() for uri in table.read().inputFiles()
    }


def test_migration_preserves_values_and_files_without_restoring_dropped_columns(
    spark, table
):
    original_files = read_data_file_bytes(table)
    table.alter(
        [
            Rename("RATING", "stars"),
            Widen("Stars", "bigint"),
            Drop("text"),
            Drop("home"),
        ]
    )
    table.alter(
        [
            Add("text", "string"),
            Move("text", after="id"),
            Comment("stars", "the reader's {1..5}"),
        ]
    )
    renamed_table = table.rename("ratings")
    renamed_table.append(
        create_small_dataframe(
            spark, [(2**40, "new", 3)], "STARS bigint, text string, id smallint"
        )
    )

    assert_rows_equal(
        renamed_table.read(), [(1, None, 5), (2, None, None), (3, "new", 2**40)]
    )
    assert original_files.items() <= read_data_file_bytes(renamed_table).items()
    assert (
        spark.catalog.listColumns(renamed_table.full_name)[2].description
        == "the reader's {1..5}"
    )
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        table.read()


def test_filter_pushdown_uses_current_column_when_name_is_reused(spark, table):
    table.alter(
        [
            Drop("text"),
            Add("text", "string"),
            Rename("id", "x"),
            Rename("rating", "id"),
            Rename("x", "rating"),
        ]
    )
    other_session = spark.newSession()
    assert (
        other_session.sql(f"SELECT * FROM {table.full_name} WHERE text IS NULL").count()
        == 2
    )
    assert_rows_equal(
        filtered_df := other_session.sql(
            f"SELECT rating FROM {table.full_name} WHERE id = 5"
        ),
        [(1,)],
    )
    assert "EqualTo(field_2,5)" in physical_plan(filtered_df)


def test_alter_supports_nested_struct_fields(spark, table):
    table.alter([Rename("home.city", "town"), Add("HOME.city", "string")])
    table.append(
        create_small_dataframe(
            spark, [(3, {"city": "Rome"})], "id int, home struct<city string>"
        )
    )
    expected = [(1, "Oslo", None), (2, None, None), (3, None, "Rome")]
    assert_rows_equal(table.read().select("id", "home.town", "home.city"), expected)
    assert_rows_equal(table.read().select("home.town"), [row[1:2] for row in expected])


def test_append_matches_columns_by_name_when_field_ids_differ(spark, table):
    target_table = EvolvingTable.create(
        table.namespace, "other", table.read().select("home", "rating", "id").limit(0)
    )
    target_table.append(table.read().drop("text"))
    assert_rows_equal(
        target_table.read().select("id", "rating", "home.city"),
        [(1, 5, "Oslo"), (2, None, None)],
    )


def test_existing_files_are_readable_after_type_widening(spark):
    schema = "a tinyint, b int, c float, d date, e decimal(4,2), f bigint, g array<int>"
    row = (1, 2, 0.5, date(2024, 3, 10), Decimal("12.34"), 2**62, [7])
    table = EvolvingTable.create(
        Namespace.open(spark), "narrow", create_small_dataframe(spark, [row], schema)
    )
    wider_types = (
        "int",
        "double",
        "double",
        "timestamp_ntz",
        "decimal(20,3)",
        "decimal(20,0)",
        "array<bigint>",
    )
    table.alter(
        [Widen(name, data_type) for name, data_type in zip("abcdefg", wider_types)]
    )
    filtered_df = table.read().filter(
        "b > 1.5 AND c = 0.5 AND d > TIMESTAMP_NTZ'2024-03-09' AND e > 12 AND f > 0"
    )
    assert_rows_equal(
        filtered_df,
        [(1, 2.0, 0.5, datetime(2024, 3, 10), Decimal("12.340"), 2**62, [7])],
    )


def test_rejected_changes_leave_table_unchanged(spark, table):
    original_schema = table.read().schema
    changes_by_error = {
        "unknown column": [
            Drop("missing"),
            Move("id", after="missing"),
            Drop("id.part"),
            Comment("rating", "gone"),
        ],
        "name in use": [Add("TEXT", "int"), Rename("id", "Stars")],
        "cannot widen": [
            Widen("stars", "smallint"),
            Widen("text", "int"),
            Widen("stars", "decimal(9,0)"),
        ],
        "only column": [Drop("home.city")],
    }
    for error_message, changes in changes_by_error.items():
        for change in changes:
            with pytest.raises(ValueError, match=error_message):
                table.alter([Rename("rating", "stars"), change])
    for schema in ("rating bigint", "stars int"):
        with pytest.raises(ValueError):
            table.append(create_small_dataframe(spark, [(1,)], schema))
    assert table.read().schema == original_schema and table.read().count() == 2


def test_dropping_non_empty_database_requires_with_tables(spark, table):
    files = read_data_file_bytes(table)
    with pytest.raises(ValueError, match="still has tables"):
        table.namespace.drop()
    assert table.read().count() == 2
    table.namespace.drop(with_tables=True)
    assert not spark.catalog.databaseExists(table.namespace.name)
    assert all(Path(urlparse(uri).path).exists() for uri in files)
