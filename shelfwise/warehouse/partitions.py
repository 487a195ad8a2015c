"""Partition management for catalog tables. Each operation leaves the files of other partitions untouched."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.session import create_small_dataframe

# Maps each partition column to its value.
PartitionSpec = Mapping[str, object]


@dataclass(frozen=True)
class PartitionedTable:
    """A catalog table that is stored as one folder per partition."""

    spark: SparkSession
    name: str

    def location(self) -> str:
        """Return the table's root folder, which contains the partition folders."""
        table_info = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return [row.data_type for row in table_info if row.col_name == "Location"][-1]

    def discover(self) -> None:
        """Register partition folders that are missing from the catalog."""
        self.spark.catalog.recoverPartitions(self.name)

    def rename(self, old: PartitionSpec, new: PartitionSpec) -> None:
        """Rename a partition from the `old` spec to the `new` one, keeping its rows."""
        self.spark.sql(
            f"ALTER TABLE {self.name} {_build_partition_clause(old)} RENAME TO {_build_partition_clause(new)}"
        )

    def empty(self, partition: PartitionSpec) -> None:
        """Truncate a partition, leaving it registered in the catalog."""
        self.spark.sql(
            f"TRUNCATE TABLE {self.name} {_build_partition_clause(partition)}"
        )

    def partitions(self) -> DataFrame:
        """Return the values of every registered partition, including empty partitions."""
        columns = [
            column
            for column in self.spark.catalog.listColumns(self.name)
            if column.isPartition
        ]
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        values = [
            [unquote(part.partition("=")[2]) for part in row.partition.split("/")]
            for row in partition_rows
        ]
        raw_df = create_small_dataframe(
            self.spark,
            values,
            ", ".join(f"`{column.name}` string" for column in columns),
        )
        return raw_df.select(
            *(
                col(column.name).try_cast(column.dataType).alias(column.name)
                for column in columns
            )
        )


def _build_partition_clause(partition: PartitionSpec) -> str:
    def quote_literal(value: object) -> str:
        return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"

    return f"PARTITION ({', '.join(f'`{name}` = {quote_literal(value)}' for name, value in partition.items())})"
