"""Lossless table export to common file formats.

An export is a versioned folder (see `snapshots`). Overwriting publishes a new version and appending adds
a batch to the current one, so save modes are consistent across formats and a failed export leaves existing
data intact.
"""

from __future__ import annotations

import uuid
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, struct, to_json

from shelfwise.sources import snapshots

FORMATS = ("parquet", "orc", "json", "csv", "sequence")
SaveMode = Literal["fail", "ignore", "append", "overwrite"]

# RFC 4180 quoting. An explicit record separator preserves line breaks inside values.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "orc": {"compression": "zstd"},
    "json": {"compression": "gzip"},
    "csv": {"compression": "gzip", **_CSV_DIALECT},
}
_SEQUENCE_FILE = {
    "outputFormatClass": "org.apache.hadoop.mapred.SequenceFileOutputFormat",
    "keyClass": "org.apache.hadoop.io.Text",
    "valueClass": "org.apache.hadoop.io.Text",
    "compressionCodecClass": "org.apache.hadoop.io.compress.DefaultCodec",
}


def export_table(
    df: DataFrame, location: str, file_format: str, mode: SaveMode = "fail"
) -> None:
    """Write `df` as compressed files. SequenceFiles use the first column as the key."""
    if file_format not in FORMATS:
        raise ValueError(f"unknown format: {file_format}")
    if mode not in ("fail", "ignore", "append", "overwrite"):
        raise ValueError(f"unknown save mode: {mode}")
    spark = df.sparkSession
    if mode == "overwrite" or not snapshots.is_published(spark, location):
        with snapshots.new_version(spark, location) as version_folder:
            _write_export_batch(df, version_folder, file_format)
    elif mode == "append":
        _write_export_batch(df, snapshots.current_version(spark, location), file_format)
    elif mode == "fail":
        raise FileExistsError(f"{location} already holds an export")


def _write_export_batch(df: DataFrame, version_folder: str, file_format: str) -> None:
    with snapshots.new_version(
        df.sparkSession, f"{version_folder}/loads"
    ) as batch_folder:
        if file_format == "sequence":
            # SequenceFiles require the RDD API. Keys are text because Python integers have no fixed width.
            pairs = df.select(df[0].cast("string"), to_json(struct("*"))).rdd.map(tuple)
            pairs.saveAsHadoopFile(f"{batch_folder}/files", **_SEQUENCE_FILE)
        else:
            df.write.save(
                f"{batch_folder}/files", file_format, **_WRITE_OPTIONS[file_format]
            )


def list_export_folders(spark: SparkSession, location: str) -> list[str]:
    """Return the data folder of each committed batch in the current export."""
    batch_root = f"{snapshots.current_version(spark, location)}/loads"
    return [
        f"{batch_folder}/files"
        for batch_folder in snapshots.committed_versions(spark, batch_root)
    ]


def read_export(
    spark: SparkSession, location: str, file_format: str, schema: str
) -> DataFrame:
    """Read an export written by `export_table`, using an explicit schema."""
    folders = list_export_folders(spark, location)
    if file_format == "sequence":
        records = spark.createDataFrame(
            spark.sparkContext.sequenceFile(",".join(folders)).values(), "string"
        )
        return records.select(
            from_json("value", schema, {"mode": "FAILFAST"}).alias("row")
        ).select("row.*")
    # Quoted empty fields are read as null by default. With a unique nullValue, only unquoted empty fields are.
    csv_options = {**_CSV_DIALECT, "multiLine": True, "nullValue": uuid.uuid4().hex}
    options = csv_options if file_format == "csv" else {}
    return spark.read.load(folders, file_format, schema, mode="FAILFAST", **options)
