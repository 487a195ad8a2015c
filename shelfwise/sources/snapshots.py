"""Atomic publishing of one or more tables as versioned snapshots.

A writer populates a new version folder and then adds a commit marker; readers use the latest committed version.
A job that fails partway leaves the previous version readable, and a rerun never duplicates rows.
Superseded versions are left for the storage retention policy to expire.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources import filesystem

_COMMIT_MARKER = "_COMMITTED"
_VERSION_PATTERN = re.compile(r"v\d{8}")


def _versions(spark: SparkSession, location: str) -> list[str]:
    return [
        name
        for name in filesystem.list_names(spark, location)
        if _VERSION_PATTERN.fullmatch(name)
    ]


@contextmanager
def new_version(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a new version folder and commit it if the block exits without an error."""
    existing_versions = _versions(spark, location)
    folder = f"{location}/v{int(existing_versions[-1][1:]) + 1 if existing_versions else 1:08d}"
    filesystem.write_text(spark, f"{folder}/_CLAIMED", spark.sparkContext.applicationId)
    yield folder
    filesystem.write_text(spark, f"{folder}/{_COMMIT_MARKER}", "")


def committed_versions(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield the committed version folders, newest first."""
    for name in reversed(_versions(spark, location)):
        if filesystem.exists(spark, f"{location}/{name}/{_COMMIT_MARKER}"):
            yield f"{location}/{name}"


def all_versions(spark: SparkSession, location: str) -> list[str]:
    """Return all committed version folders, oldest first, for callers that need the full history."""
    return filesystem.list_folders_containing(spark, location, _COMMIT_MARKER)


def is_published(spark: SparkSession, location: str) -> bool:
    """Check whether any version has been committed."""
    return any(committed_versions(spark, location))


def current_version(spark: SparkSession, location: str) -> str:
    """Return the folder of the latest committed version."""
    for folder in committed_versions(spark, location):
        return folder
    raise FileNotFoundError(f"nothing has been published at {location}")


def get_version_folder(spark: SparkSession, location: str, version: int) -> str:
    """Return the folder of the given committed version. Versions start at 1, and failed jobs leave gaps."""
    folder = f"{location}/v{version:08d}"
    if not filesystem.exists(spark, f"{folder}/{_COMMIT_MARKER}"):
        raise FileNotFoundError(
            f"no version {version} has been published at {location}"
        )
    return folder


def parse_version_number(folder: str) -> int:
    """Parse the version number from a version folder path."""
    return int(folder.rpartition("/v")[2])


def publish(df: DataFrame, location: str) -> DataFrame:
    """Publish `df` as a new version of the table at `location` and return the stored rows."""
    with new_version(df.sparkSession, location) as folder:
        df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def read_published(spark: SparkSession, location: str) -> DataFrame:
    """Read the current version of a table written by `publish`."""
    return spark.read.parquet(f"{current_version(spark, location)}/rows")
