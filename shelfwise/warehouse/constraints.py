"""Load data into a table with a declared schema, enforcing NOT NULL constraints and applying defaults."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


@dataclass(frozen=True)
class TargetColumn:
    """A column definition for the target table. `default` is a SQL literal used to fill nulls."""

    name: str
    data_type: str
    comment: str
    required: bool = False
    default: str | None = None

    def definition(self) -> str:
        not_null_clause = " NOT NULL" if self.required else ""
        default_clause = f" DEFAULT {self.default}" if self.default else ""
        return f"{self.name} {self.data_type}{not_null_clause}{default_clause} COMMENT {self.comment!r}"

    def value(self, source_columns: Sequence[str]) -> Column:
        """Cast the source column of the same name, using the default if it is missing, null or cannot be cast."""
        source_value = col(self.name) if self.name in source_columns else lit(None)
        return coalesce(
            source_value.try_cast(self.data_type),
            F.expr(self.default or "NULL").cast(self.data_type),
        )


def validate_and_load(
    df: DataFrame, table_name: str, columns: Sequence[TargetColumn], objection: Column
) -> DataFrame:
    """Overwrite the table with the valid rows, creating it if needed, and return the rejected rows with a `reason`.

    Columns are matched by name. A row is rejected if `objection`, a custom rejection reason, is not null,
    or if a required value is missing.
    """
    spark = df.sparkSession
    columns_ddl = ", ".join(column.definition() for column in columns)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) USING parquet")

    column_exprs = {column.name: column.value(df.columns) for column in columns}
    null_checks = [
        when(column_exprs[column.name].isNull(), f"no_{column.name}")
        for column in columns
        if column.required
    ]
    rejection_reason = coalesce(objection, *null_checks)
    valid_df = df.filter(rejection_reason.isNull()).select(
        *(expr.alias(name) for name, expr in column_exprs.items())
    )
    spark.sql(
        f"INSERT OVERWRITE {table_name} BY NAME SELECT * FROM {{accepted}}",
        accepted=valid_df,
    )
    return df.withColumn("reason", rejection_reason).filter(col("reason").isNotNull())
