"""Version history of a manifest table, and row-level diffs between any two versions.

Data files are immutable, so a file listed in both versions contains no changes and is not read. The cost scales with
the size of the changes rather than the size of the table, and writers do not need to maintain a change log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract, struct

from shelfwise.session import create_small_dataframe
from shelfwise.sources import filesystem, snapshots
from shelfwise.warehouse.listed import ManifestTable

FILE_COLUMNS = ("path", "adopted", "bytes")


def describe_versions(table: ManifestTable) -> DataFrame:
    """Return (version, n_files, n_rows, bytes) for this and every earlier version, reading only the manifests."""
    folders = table.versions()
    reader = table.spark.read.schema("n_rows bigint, bytes bigint, current boolean")
    files = reader.parquet(
        *(filesystem.escape_glob(f"{folder}/files") for folder in folders)
    ).filter("current")
    version = (
        regexp_extract("_metadata.file_path", r"(\d+)/files/[^/]+$", 1)
        .cast("int")
        .alias("version")
    )
    totals = (F.sum(name).alias(name) for name in ("n_rows", "bytes"))
    version_stats = files.groupBy(version).agg(count("*").alias("n_files"), *totals)
    all_versions = create_small_dataframe(
        table.spark,
        [(snapshots.parse_version_number(folder),) for folder in folders],
        "version int",
    )
    return all_versions.join(version_stats, "version", "left").fillna(0)


def diff_rows(
    before: ManifestTable, after: ManifestTable, copies_column: str = "copies"
) -> DataFrame:
    """Return each distinct row whose count differs between `before` and `after`, with the net change in count.

    An updated row appears twice: the old values with -1 and the new values with 1. Rows that only moved to another
    file, as in a compaction, are omitted. The comparison is null-safe and requires no primary key.
    """
    if (before.location, before.layout.schema) != (after.location, after.layout.schema):
        raise ValueError(
            "only versions of one table with the same columns can be compared"
        )
    if copies_column.lower() in (name.lower() for name in after.layout.schema.names):
        raise ValueError(
            f"the table has a column {copies_column}; choose another copies_column"
        )
    changes = signed_rows(
        after, diff_files(before.files(), after.files()).collect(), struct("*")
    )
    net_changes = (
        changes.groupBy("row").agg(F.sum("sign").alias("copies")).filter("copies != 0")
    )
    return net_changes.select("row.*", col("copies").alias(copies_column))


def diff_files(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the files listed in only one of two manifests, with a `sign` of 1 if added and -1 if removed."""
    added, removed = (
        files.select(*FILE_COLUMNS, lit(sign).alias("sign"))
        for files, sign in ((after, 1), (before, -1))
    )
    return (
        added.union(removed)
        .groupBy(*FILE_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


def signed_rows(table: ManifestTable, files: Sequence[Row], row: Column) -> DataFrame:
    """Return (row, sign) for every row of the added and removed files. Only columns referenced by `row` are read."""

    def read_with_sign(sign: int) -> DataFrame:
        df = table.read_files([file for file in files if file.sign == sign])
        return df.select(row.alias("row"), lit(sign).alias("sign"))

    return read_with_sign(1).union(read_with_sign(-1))
