"""Versioned Parquet tables backed by a file manifest, so that a change rewrites only the affected files.

Each version stores the table layout, its new data files, and a manifest of all current files with their partitions,
sizes and min/max statistics. Commits are atomic (see `sources.snapshots`), so a failed job leaves the table unchanged.
This module never modifies or deletes files; `superseded_files` returns those that a retention policy may expire.

The manifest is itself a table that Spark filters. As with any Parquet scan, the selected paths pass through the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct
from pyspark.sql.types import IntegralType, StructType

from shelfwise.operators.key_ranges import KeyRanges
from shelfwise.operators.skew import salted_join
from shelfwise.sources import filesystem, snapshots
from shelfwise.warehouse.changes import delete_rows, merge_rows, update_rows
from shelfwise.warehouse.transforms import (
    MATCH_ALL,
    Filter,
    Layout,
    PartitionTransform,
    column,
    values,
)
from shelfwise.workspace import Scratch

# Spark ignores folders with a leading underscore, so reading the location as plain Parquet never duplicates rows.
_VERSIONS_FOLDER = "_versions"
_FILE_COLUMN = "_file"


@dataclass(frozen=True)
class ManifestTable:
    """One version of the table at `location`. Each write returns the next version, or fails on a commit conflict.

    `adopts` indicates that external writers add plain Parquet files to the location; see `adopt`.
    """

    spark: SparkSession
    location: str
    layout: Layout
    adopts: bool = False
    version: str | None = None

    @classmethod
    def create(
        cls,
        rows: DataFrame,
        location: str,
        partition_by: Sequence[PartitionTransform] = (),
        tracked: Sequence[str] = (),
    ) -> ManifestTable:
        """Create or replace the table with `rows`. `tracked` columns get min/max statistics for data skipping."""
        table = cls(
            rows.sparkSession,
            location,
            Layout(rows.schema.toNullable(), (*partition_by,), (*tracked,)),
        )
        return table.append(rows)

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, version_number: int | None = None
    ) -> ManifestTable:
        """Open the latest version, or `version_number` if given. Older versions are read-only."""
        if version_number is None:
            version = snapshots.current_version(spark, f"{location}/{_VERSIONS_FOLDER}")
        else:
            version = snapshots.get_version_folder(
                spark, f"{location}/{_VERSIONS_FOLDER}", version_number
            )
        metadata = json.loads(filesystem.read_text(spark, f"{version}/layout.json"))
        transforms = tuple(
            PartitionTransform(**spec) for spec in metadata["transforms"]
        )
        layout = Layout(
            StructType.fromJson(metadata["schema"]),
            transforms,
            tuple(metadata["tracked"]),
        )
        return cls(spark, location, layout, metadata["adopts"], version)

    @classmethod
    def adopt(cls, spark: SparkSession, location: str) -> ManifestTable:
        """Open any Parquet folder, registering its plain files in place, whether Hive-partitioned or not.

        Subsequent calls register any files added since the previous call.
        """
        if not snapshots.is_published(spark, f"{location}/{_VERSIONS_FOLDER}"):
            schema = spark.read.parquet(location, mergeSchema=True).schema
            data_columns = spark.read.parquet(
                location, mergeSchema=True, recursiveFileLookup=True
            ).columns
            transforms = tuple(
                values(name) for name in schema.names if name not in data_columns
            )
            table, known_paths = (
                cls(spark, location, Layout(schema, transforms), adopts=True),
                set(),
            )
        elif (table := cls.open(spark, location)).adopts:
            known_paths = {
                _uri_to_path(file.path)
                for file in table._list().filter("adopted").select("path").collect()
            }
        else:
            return table
        input_files = (
            spark.read.schema(table.layout.schema).parquet(location).inputFiles()
        )
        new_paths = sorted(set(map(_uri_to_path, input_files)) - known_paths)
        if not new_paths:
            return table
        if extra := set(spark.read.parquet(*new_paths, mergeSchema=True).columns) - set(
            table.layout.schema.names
        ):
            raise ValueError(
                f"delivered files have columns that the table lacks: {sorted(extra)}"
            )
        return table._commit(
            lambda _: table._described(table._plain(new_paths), adopted=True)
        )

    @property
    def number(self) -> int:
        """The version number, as accepted by `open` and `restore`."""
        return snapshots.parse_version_number(self.version)

    def versions(self) -> list[str]:
        """Return the folders of all versions up to and including this one, oldest first."""
        committed = snapshots.all_versions(
            self.spark, f"{self.location}/{_VERSIONS_FOLDER}"
        )
        return [version for version in committed if version <= self.version]

    def files(self, where: Filter = MATCH_ALL) -> DataFrame:
        """Return (path, bytes, n_rows, partition_..., range_..., adopted) for files that may contain matching rows."""
        return (
            self._list()
            .filter("current")
            .filter(where.files(self.layout))
            .drop("current")
        )

    def files_with_keys(self, keys: DataFrame, key: str) -> DataFrame:
        """Return the `files` that may contain a non-null value from the `key` column of `keys`.

        Files are pruned by the partitions derived from that column and, for integer keys, by min/max statistics.
        """
        files = self.files()
        key_type = self.layout.type_of(key)
        input_type = keys.select(column(key)).schema[0].dataType
        are_integers = isinstance(key_type, IntegralType) and isinstance(
            input_type, IntegralType
        )
        transforms = [t for t in self.layout.transforms if t.column == key]
        if transforms and (are_integers or input_type == key_type):
            partitions = keys.select(
                *(t.of(column(key), key_type).alias(t.name) for t in transforms)
            ).distinct()
            files = files.join(partitions, partitions.columns, "left_semi").select(
                *map(column, files.columns)
            )
        if are_integers and key in self.layout.ranged:
            bounds = column(f"range_{key}")
            files = files.filter(
                KeyRanges.of(keys, column(key)).overlap(bounds["low"], bounds["high"])
            )
        return files

    def partitions(self, where: Filter = MATCH_ALL) -> DataFrame:
        """Return `n_files`, `bytes` and `n_rows` per partition for the files that may contain matching rows."""
        files = self.files(where)
        partition_columns = files.select(files.colRegex("`partition_.*`")).columns
        totals = (F.sum(name).alias(name) for name in ("bytes", "n_rows"))
        return files.groupBy(*map(column, partition_columns)).agg(
            count("*").alias("n_files"), *totals
        )

    def read(
        self, where: Filter = MATCH_ALL, file_column: str | None = None
    ) -> DataFrame:
        """Read matching rows with file pruning. If set, `file_column` holds each row's source file as (path, bytes)."""
        candidate_files = self.files(where).select("path", "adopted").collect()
        return self.read_files(candidate_files, file_column).filter(
            where.rows(self.layout)
        )

    def read_files(
        self, files: Sequence[Row], file_column: str | None = None
    ) -> DataFrame:
        """Read all rows from `files`, given as (path, adopted) manifest entries."""
        managed, adopted = (
            [_uri_to_path(file.path) for file in files if file.adopted == flag]
            for flag in (False, True)
        )
        columns = ["*", struct(*_file()).alias(file_column)] if file_column else ["*"]
        rows = (
            self.spark.read.schema(self.layout.schema)
            .parquet(*managed)
            .select(*columns)
        )
        return (
            rows.unionByName(self._plain(adopted).select(*columns)) if adopted else rows
        )

    def append(self, rows: DataFrame, file_per: Column | None = None) -> ManifestTable:
        """Append rows using the table layout. Each `file_per` value gets its own files, as if loaded separately."""
        return self.replace_files(
            None, lambda folder: self._write(rows, folder, file_per)
        )

    def overwrite(self, where: Filter, rows: DataFrame) -> ManifestTable:
        """Replace the matching rows with `rows` in a single commit."""
        return self._rewrite(
            where, lambda df, condition: delete_rows(df, condition).unionByName(rows)
        )

    def delete(self, where: Filter) -> ManifestTable:
        """Delete the matching rows."""
        return self._rewrite(where, delete_rows)

    def update(self, where: Filter, assignments: Mapping[str, Column]) -> ManifestTable:
        """Update columns of the matching rows, moving rows whose partition values change."""
        return self._rewrite(
            where, lambda df, condition: update_rows(df, condition, assignments)
        )

    def merge(
        self,
        changes: DataFrame,
        key: str,
        is_delete: Column,
        update_cols: Sequence[str],
    ) -> ManifestTable:
        """Apply one upsert or delete per key, with the semantics of `changes.merge_rows`.

        Only the files from `files_with_keys` are scanned, and only those containing a changed key are rewritten.
        """
        with Scratch(self.spark, "merged-changes") as scratch:
            changes = scratch.store(changes)
            target = self.read_files(
                self.files_with_keys(changes, key).select("path", "adopted").collect(),
                _FILE_COLUMN,
            )
            matched = salted_join(
                target,
                changes.select(key),
                [key],
                "left_semi",
                spread_by=[_FILE_COLUMN],
            )
            return self._rewrite_files(
                matched,
                lambda rows: merge_rows(
                    rows, changes, key, is_delete, update_cols, None
                ),
            )

    def restore(self, version_number: int) -> ManifestTable:
        """Roll back to an earlier version by recommitting its files, which must not have been expired."""
        target = self.open(self.spark, self.location, version_number)
        if target.layout != self.layout:
            raise ValueError(
                f"version {version_number} has another layout than the table has now"
            )
        files_to_add = target.files().join(
            self.files().select("path"), "path", "left_anti"
        )
        # Plan a scan so that a missing file raises an error before anything is committed.
        target.read_files(files_to_add.select("path", "adopted").collect())
        files_to_remove = self.files().join(
            target.files().select("path"), "path", "left_anti"
        )
        return self._commit(
            lambda _: files_to_add.withColumn("current", lit(True)), files_to_remove
        )

    def replace_files(
        self, old_files: DataFrame | None, write: Callable[[str], None]
    ) -> ManifestTable:
        """Replace the files in the `path` column of `old_files` with those that `write` creates in the given folder.

        Each new file must contain all table columns and belong to a single partition.
        """

        def add_files(version: str) -> DataFrame:
            write(f"{version}/data")
            reader = self.spark.read.schema(self.layout.schema).option(
                "recursiveFileLookup", True
            )
            return self._described(
                reader.parquet(filesystem.escape_glob(f"{version}/data")), adopted=False
            )

        return self._commit(add_files, old_files)

    def superseded_files(self) -> DataFrame:
        """Return (path, bytes) for files referenced by earlier versions but no longer current in this one."""
        manifest_paths = (
            filesystem.escape_glob(f"{version}/files")
            for version in self.versions()[:-1]
        )
        previous_files = self.spark.read.schema("path string, bytes bigint").parquet(
            *manifest_paths
        )
        return previous_files.distinct().join(self.files(), "path", "left_anti")

    def _list(self) -> DataFrame:
        return self.spark.read.parquet(filesystem.escape_glob(f"{self.version}/files"))

    def _plain(self, paths: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.layout.schema)
            .option("basePath", self.location)
            .parquet(*paths)
        )

    def _described(self, rows: DataFrame, adopted: bool) -> DataFrame:
        file_stats = rows.groupBy(*_file()).agg(
            count("*").alias("n_rows"), *self.layout.file_summary()
        )
        return file_stats.withColumns({"adopted": lit(adopted), "current": lit(True)})

    def _write(
        self, rows: DataFrame, folder: str, file_per: Column | None = None
    ) -> None:
        """Write partitioned Parquet, rebalancing so small partitions get one file and large ones span several tasks."""
        if unknown := {name.lower() for name in rows.columns} - {
            name.lower() for name in self.layout.schema.names
        }:
            raise ValueError(f"the table has no columns {sorted(unknown)}")
        partition_columns = self.layout.partitions() | (
            {} if file_per is None else {"partition_load": file_per}
        )
        df = rows.to(self.layout.schema).withColumns(partition_columns)
        df.hint("rebalance", *map(column, partition_columns)).write.partitionBy(
            *partition_columns
        ).parquet(folder)

    def _rewrite(
        self, where: Filter, rewrite: Callable[[DataFrame, Column], DataFrame]
    ) -> ManifestTable:
        return self._rewrite_files(
            self.read(where, _FILE_COLUMN),
            lambda rows: rewrite(rows, where.rows(self.layout)),
        )

    def _rewrite_files(
        self, matched: DataFrame, rewrite: Callable[[DataFrame], DataFrame]
    ) -> ManifestTable:
        """Apply `rewrite` to the contents of only those files that contain a `matched` row (copy-on-write)."""
        with Scratch(self.spark, "touched-files") as scratch:
            paths = matched.select(f"{_FILE_COLUMN}.path").distinct()
            affected_files = scratch.store(
                self.files().join(paths, "path", "left_semi").select("path", "adopted")
            )
            rows = rewrite(self.read_files(affected_files.collect()))
            return self.replace_files(
                affected_files, lambda folder: self._write(rows, folder)
            )

    def _commit(
        self, add_files: Callable[[str], DataFrame], old_files: DataFrame | None = None
    ) -> ManifestTable:
        versions_folder = f"{self.location}/{_VERSIONS_FOLDER}"
        with snapshots.new_version(self.spark, versions_folder) as version:
            manifest = add_files(version)
            if self.version:
                manifest = manifest.unionByName(
                    self._list()
                    if old_files is None
                    else _remove_from_manifest(self._list(), old_files)
                )
            manifest.hint("rebalance").write.parquet(f"{version}/files")
            metadata = asdict(self.layout) | {
                "schema": self.layout.schema.jsonValue(),
                "adopts": self.adopts,
            }
            filesystem.write_text(
                self.spark, f"{version}/layout.json", json.dumps(metadata)
            )
            if (
                self.version
                and snapshots.current_version(self.spark, versions_folder)
                != self.version
            ):
                raise RuntimeError(
                    f"the table at {self.location} has changed meanwhile; open it and try again"
                )
        return replace(self, version=version)


def _file() -> list[Column]:
    return [
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_size").alias("bytes"),
    ]


def _remove_from_manifest(manifest: DataFrame, old_files: DataFrame) -> DataFrame:
    """Remove files from the manifest. Adopted files keep a tombstone so that `adopt` does not register them again."""
    flagged = manifest.join(
        old_files.select("path", lit(True).alias("old")), "path", "left"
    )
    return (
        flagged.withColumn("current", expr("current AND old IS NULL"))
        .filter("current OR adopted")
        .drop("old")
    )


def _uri_to_path(uri: str) -> str:
    """Convert a file URI reported by Spark to a decoded, glob-escaped path that Spark readers accept."""
    return filesystem.escape_glob(unquote(uri).replace(":///", ":/", 1))
