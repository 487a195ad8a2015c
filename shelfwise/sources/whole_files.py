"""Read and write folders in which each file is a single record."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    try_url_decode,
    url_encode,
)

from shelfwise.sources import filesystem


def _encode_file_name(file_name: Column) -> Column:
    """Escape path-unsafe characters, and a leading `.` or `_`, which would hide the file from readers."""
    escaped = replace(url_encode(file_name), lit("*"), lit("%2A"))
    return regexp_replace(regexp_replace(escaped, r"^\.", "%2E"), "^_", "%5F")


def _decode_file_name(path: Column) -> Column:
    encoded_name = substring_index(path, "/", -1)
    return coalesce(try_url_decode(encoded_name), encoded_name)


def _concat_file_chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
    """Concatenate consecutive chunks of the same file in a batch into (name, content) pairs."""
    runs = pc.run_end_encode(batch["name"])
    offsets = pa.concat_arrays([pa.array([0], pa.int32()), runs.run_ends])
    contents = pc.binary_join(pa.ListArray.from_arrays(offsets, batch["content"]), b"")
    return zip(
        runs.values.to_pylist(),
        (content.as_buffer() for content in contents),
        strict=True,
    )


def write_files(chunks: DataFrame, folder: str) -> None:
    """Write one file per `file_name`, concatenating its binary `content` chunks in `position` order.

    Tasks stream the chunks to storage, so no file is held in memory. Each file is written to a temporary
    path and renamed once complete, which makes task retries safe.
    """
    spark = chunks.sparkSession
    filesystem.make_folder(spark, folder)
    uri = filesystem.qualify_path(spark, folder).replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        buffers = itertools.chain.from_iterable(map(_concat_file_chunks, batches))
        for name, file_chunks in itertools.groupby(buffers, itemgetter(0)):
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with arrow_fs.open_output_stream(
                temp_path, compression=None, buffer_size=2**16
            ) as stream:
                for _, content in file_chunks:
                    stream.write(content)
            arrow_fs.move(temp_path, f"{root}/{name}")
        yield from ()

    named_chunks = chunks.select(
        _encode_file_name(col("file_name")).alias("name"), "position", "content"
    )
    sorted_chunks = named_chunks.repartition("name").sortWithinPartitions(
        "name", "position"
    )
    sorted_chunks.mapInArrow(write_partition, "name string").write.save(
        format="noop", mode="append"
    )


def build_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name, size, line feed count and SHA-256 digest of every non-empty file in a folder."""
    files = spark.read.load(folder, "binaryFile")
    return files.select(
        _decode_file_name(col("path")).alias("file_name"),
        col("length").alias("n_bytes"),
        regexp_count(decode("content", "ISO-8859-1"), lit("\n"))
        .cast("bigint")
        .alias("n_lines"),
        sha2("content", 256).alias("sha256"),
    )


def read_images(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per readable image in a folder; `pixels` holds row-major bytes in BGR channel order."""
    images = spark.read.load(folder, "image", dropInvalid=True)
    return images.select(
        "image.origin",
        "image.height",
        "image.width",
        col("image.nChannels").alias("channels"),
        col("image.data").alias("pixels"),
    )
