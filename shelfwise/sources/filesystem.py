"""File and folder operations through the Hadoop FileSystem API, for local disk, HDFS and object stores."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or folder exists at `location`."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI that resolves identically in every process."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that readers treat `location` as a literal path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", location)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly under `folder`, or an empty list if it doesn't exist."""
    fs, path = _resolve(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def list_folders_containing(spark: SparkSession, parent: str, name: str) -> list[str]:
    """Return the sorted direct subfolders of `parent` that contain the file `name`, using a single glob call."""
    fs, pattern = _resolve(spark, f"{escape_glob(parent)}/*/{name}")
    return sorted(
        f"{parent}/{status.getPath().getParent().getName()}"
        for status in fs.globStatus(pattern) or ()
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` and any missing parents."""
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 text file, failing if it already exists."""
    fs, path = _resolve(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 text file."""
    fs, path = _resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, failing if `target` already exists."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def remove_scratch(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch folder that the caller created earlier in this run."""
    fs, path = _resolve(spark, folder)
    fs.delete(path, True)
