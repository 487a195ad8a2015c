"""Catalog utilities for managing databases, tables and their metadata."""

from __future__ import annotations

import functools
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, when
from pyspark.sql.types import StructType

from shelfwise.session import create_small_dataframe
from shelfwise.workspace import new_scratch_folder


def _validate_identifier(name: str) -> str:
    """Return `name` if it is a plain identifier that is safe to interpolate into SQL, else raise ValueError."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


@dataclass(frozen=True)
class Namespace:
    """A database in the session catalog."""

    spark: SparkSession
    name: str

    @classmethod
    def open(cls, spark: SparkSession, name: str | None = None) -> Namespace:
        """Get or create the database `name`. If no name is given, create a new database in scratch space."""
        if name:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {_validate_identifier(name)}")
        else:
            name = f"shelfwise_{uuid.uuid4().hex[:12]}"
            spark.sql(
                f"CREATE DATABASE {name} LOCATION {{folder}}",
                folder=new_scratch_folder(spark, "database"),
            )
        return cls(spark, name)

    def table(self, name: str) -> str:
        """Return the qualified name of a table or view in this database."""
        return f"{self.name}.{_validate_identifier(name)}"

    def folder(self, name: str) -> str:
        """Return the path of `name` under this database's location."""
        return f"{self.spark.catalog.getDatabase(self.name).locationUri}/{name}"

    def drop(self, with_tables: bool = False) -> None:
        """Drop the database from the catalog. Raises ValueError if it has tables or views, unless `with_tables` is set.

        The database directory, including external table files, is left for the storage retention policy to expire.
        """
        table_names = [
            table.name
            for table in self.spark.catalog.listTables(self.name)
            if not table.isTemporary
        ]
        if table_names and not with_tables:
            raise ValueError(
                f"the database {self.name} still has tables: {', '.join(table_names)}"
            )
        # DROP DATABASE deletes everything under the database location, so point it at an unused directory first.
        placeholder_dir = new_scratch_folder(self.spark, "dropped-database")
        self.spark.sql(
            f"ALTER DATABASE {_validate_identifier(self.name)} SET LOCATION {{folder}}",
            folder=placeholder_dir,
        )
        self.spark.sql(
            f"DROP DATABASE {self.name} {'CASCADE' if with_tables else 'RESTRICT'}"
        )

    def describe(self) -> DataFrame:
        """Return one row per column of every table and view: object_name, object_type, column_name, data_type."""
        catalog = self.spark.catalog
        rows = [
            (table.name, table.tableType, column.name, column.dataType)
            for table in catalog.listTables(self.name)
            if not table.isTemporary
            for column in catalog.listColumns(self.table(table.name))
        ]
        schema = "object_name string, object_type string, column_name string, data_type string"
        return create_small_dataframe(self.spark, rows, schema)


def compute_table_statistics(
    spark: SparkSession, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Compute table and column statistics for the optimizer and return them as reported by the catalog."""
    spark.sql(
        f"ANALYZE TABLE {table_name} COMPUTE STATISTICS FOR COLUMNS {', '.join(map(_validate_identifier, columns))}"
    )
    table_stats = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}").filter(
        col("col_name") == "Statistics"
    )
    n_rows = table_stats.select(
        regexp_extract("data_type", r"(\d+) rows", 1).cast("bigint")
    ).scalar()
    column_stats = [
        spark.sql(f"DESCRIBE TABLE EXTENDED {table_name} {name}").withColumn(
            "column_name", lit(name)
        )
        for name in columns
    ]

    def get_statistic(name: str) -> Column:
        return F.max(when(col("info_name") == name, col("info_value"))).cast("bigint")

    return (
        functools.reduce(DataFrame.union, column_stats)
        .groupBy("column_name")
        .agg(
            get_statistic("num_nulls").alias("nulls"),
            get_statistic("distinct_count").alias("distinct_estimate"),
        )
        .select("column_name", n_rows.alias("n_rows"), "nulls", "distinct_estimate")
    )


def sync_table_metadata(spark: SparkSession, table_name: str, location: str) -> None:
    """Sync a partitioned table's catalog metadata with the files at `location`, without modifying them.

    Adds columns that exist only in newer files and registers new partition directories.
    """
    existing_columns = set(spark.table(table_name).columns)
    merged_schema = spark.read.parquet(location, mergeSchema=True).schema
    new_columns = StructType(
        [field for field in merged_schema if field.name not in existing_columns]
    )
    if new_columns.fields:
        spark.sql(f"ALTER TABLE {table_name} ADD COLUMNS ({new_columns.toDDL()})")
    spark.catalog.recoverPartitions(table_name)
