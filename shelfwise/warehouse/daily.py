"""A catalog table with daily partitions that can be loaded, overwritten and dropped individually."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import scoped_settings


@dataclass(frozen=True)
class DailyPartitionedTable:
    """A catalog table partitioned by the date column `day`."""

    spark: SparkSession
    name: str

    def load(self, rows: DataFrame) -> None:
        """Create or replace the table from `rows`."""
        rows.write.saveAsTable(
            self.name, "parquet", mode="overwrite", partitionBy="day"
        )

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`, leaving all other partitions untouched."""
        # The default static overwrite mode would truncate the whole table first.
        with scoped_settings(
            rows.sparkSession, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            rows.select(*self.read().columns).write.insertInto(
                self.name, overwrite=True
            )

    def drop_day(self, day: date) -> None:
        """Drop the partition for `day` if it exists."""
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION (day = DATE '{day.isoformat()}')"
        )

    def days(self) -> list[date]:
        """Return the sorted partition dates registered in the catalog."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(
            date.fromisoformat(row.partition.removeprefix("day=")) for row in partitions
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)
