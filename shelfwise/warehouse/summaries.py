"""Materialized counts and sums over a `ManifestTable`, refreshed incrementally from changed files.

A summary is published with a manifest of its source files. A refresh adds rows from newly added files and subtracts
rows from removed files, so it handles appends, deletes, updates, merges and restores across any number of versions.
Refreshes are atomic and idempotent: a failed one has no effect, and a retry never double-counts.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.types import DataType, DecimalType, IntegralType, LongType

from shelfwise.sources import filesystem, snapshots
from shelfwise.warehouse.listed import ManifestTable
from shelfwise.warehouse.transforms import column
from shelfwise.warehouse.versions import FILE_COLUMNS, diff_files, signed_rows


@dataclass(frozen=True)
class SummarySpec:
    """A summary grouped on the `by` columns, with `n_rows` plus NAME_count and NAME_sum for each entry in `values`.

    Each value is a SQL expression that depends only on the current row. It must be an integer or a decimal, because
    floating-point sums cannot be reversed exactly. As in SQL, null keys form a group, null values are ignored, and
    the sum of no values is null. A group is dropped when its last row is removed.
    """

    by: Sequence[str]
    values: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        for names in ([*self.by, *self.values], [*self.by, *self._figures]):
            if len({name.lower() for name in names}) < len(names):
                raise ValueError(
                    f"the columns of a summary must have different names: {names}"
                )

    def refresh(
        self, table: ManifestTable, location: str, rebuild: bool = False
    ) -> DataFrame:
        """Refresh the summary at `location` to match this version of `table`, and return it.

        A full recompute happens on the first run, when the summary definition or table schema has changed, or when it
        reads fewer bytes than an incremental refresh. Set `rebuild` if the summary's source files have since expired.
        """
        spark = table.spark
        definition = self._definition(table)
        last_version = (
            None
            if rebuild
            else next(snapshots.committed_versions(spark, location), None)
        )
        files = table.files().select(*FILE_COLUMNS, lit(1).alias("sign"))
        prev_totals = None
        if (
            last_version
            and filesystem.read_text(spark, f"{last_version}/definition.json")
            == definition
        ):
            changed_files = diff_files(
                _read_version_table(table, last_version, "files"), files
            )
            if not (changed_bytes := _sum_file_bytes(changed_files)):
                return _read_version_table(table, last_version, "rows")
            if changed_bytes < _sum_file_bytes(files):
                files = changed_files
                prev_totals = _read_version_table(table, last_version, "rows")
        totals = self._totals(table, files.collect(), prev_totals)
        with snapshots.new_version(spark, location) as folder:
            totals.write.parquet(f"{folder}/rows")
            table.files().select(*FILE_COLUMNS).write.parquet(f"{folder}/files")
            filesystem.write_text(spark, f"{folder}/definition.json", definition)
        return _read_version_table(table, folder, "rows")

    @property
    def _figures(self) -> list[str]:
        return [
            "n_rows",
            *(
                f"{name}_{metric}"
                for name in self.values
                for metric in ("count", "sum")
            ),
        ]

    def _definition(self, table: ManifestTable) -> str:
        source = {"table": table.location, "schema": table.layout.schema.jsonValue()}
        return json.dumps(source | {"by": list(self.by), "values": dict(self.values)})

    def _totals(
        self, table: ManifestTable, files: Sequence[Row], prev_totals: DataFrame | None
    ) -> DataFrame:
        """Compute totals in one aggregation. Each task shuffles one row per group, so hot keys add no extra cost."""
        values = [
            expr(expression).alias(name) for name, expression in self.values.items()
        ]
        signed_df = signed_rows(table, files, struct(*map(column, self.by), *values))
        row = col("row")
        sign = col("sign").cast("bigint")
        delta_columns = [sign]
        for name in self.values:
            value = row[name].cast(
                _sum_type(name, signed_df.schema["row"].dataType[name].dataType)
            )
            delta_columns += [
                when(value.isNull(), 0).otherwise(sign),
                when(sign > 0, value).otherwise(-value),
            ]
        deltas = signed_df.select(
            *(row[name] for name in self.by), *delta_columns
        ).toDF(*self.by, *self._figures)

        def sum_col(name: str) -> Column:
            return F.sum(column(name))

        sums = {
            f"{name}_sum": when(sum_col(f"{name}_count") > 0, sum_col(f"{name}_sum"))
            for name in self.values
        }
        aggregates = (
            sums.get(name, sum_col(name)).alias(name) for name in self._figures
        )
        grouped = (
            deltas if prev_totals is None else deltas.union(prev_totals)
        ).groupBy(*map(column, self.by))
        return grouped.agg(*aggregates).filter("n_rows > 0")


def _sum_type(name: str, kind: DataType) -> DataType:
    """Return an accumulator type for `kind` that does not widen when sums are re-aggregated."""
    if isinstance(kind, IntegralType):
        return LongType()
    if isinstance(kind, DecimalType):
        return DecimalType(38, kind.scale)
    raise ValueError(
        f"{name} is of type {kind.simpleString()}; cast it to an integer or a decimal"
    )


def _read_version_table(table: ManifestTable, version: str, name: str) -> DataFrame:
    return table.spark.read.parquet(filesystem.escape_glob(f"{version}/{name}"))


def _sum_file_bytes(files: DataFrame) -> int:
    return files.agg(F.sum("bytes")).first()[0] or 0
