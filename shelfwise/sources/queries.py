"""Jobs that round-trip the input tables through other formats and systems and return the results."""

from __future__ import annotations

import functools
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    lower,
    md5,
    posexplode,
    raise_error,
    when,
    xxhash64,
)

from shelfwise.functions import not_null
from shelfwise.functions.numeric import exact_sum
from shelfwise.session import repartition_to_cores
from shelfwise.sources import (
    codecs,
    csv_lines,
    filesystem,
    formats,
    json_schema,
    whole_files,
)
from shelfwise.sources.sparse_text import read_sparse_text, write_sparse_text
from shelfwise.sources.tables import (
    N_FEATURES,
    SCHEMAS,
    read_complete_points,
    read_table,
)
from shelfwise.sources.topic import Topic
from shelfwise.workspace import materialize, new_scratch_folder, publishing, store

PROPS_SCHEMA = (
    "device string, scroll int, screen struct<w int, h int>, tags array<string>"
)
TIMING_SCHEMA = "configuration string, operation string, seconds double"
REVIEW_RECORD = (
    codecs.Field("review_id", "bigint", nullable=False),
    codecs.Field("rating", "int"),
    codecs.Field("text", "string"),
)


def file_formats_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mode: formats.SaveMode = "overwrite",
) -> DataFrame:
    """Export the articles in every format, read them back, and return a fingerprint per article and format."""
    output = output or new_scratch_folder(spark, "exports")
    articles = repartition_to_cores(read_table(spark, data_dir, "articles"))
    reloaded_dfs = []
    for file_format in formats.FORMATS:
        formats.export_table(articles, f"{output}/{file_format}", file_format, mode)
        reloaded_df = formats.read_export(
            spark, f"{output}/{file_format}", file_format, SCHEMAS["articles"]
        )
        reloaded_dfs.append(reloaded_df.withColumn("format", lit(file_format)))
    return functools.reduce(DataFrame.unionByName, reloaded_dfs).select(
        "format",
        "doc_id",
        "category",
        "featured",
        length("text").cast("bigint").alias("text_chars"),
        md5("text").alias("text_md5"),
    )


def whole_file_inventory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the run log files from their lines and return each file's size and digest."""
    chunks = read_table(spark, data_dir, "run_logs").select(
        "file_name",
        col("line_no").alias("position"),
        concat("line", lit("\n")).cast("binary").alias("content"),
    )
    with publishing(spark, output, "log-files") as folder:
        whole_files.write_files(chunks, f"{folder}/logs")
    return whole_files.build_file_inventory(spark, f"{folder}/logs")


def sparse_vector_text_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the labelled points in LIBSVM format, read them back, and aggregate by label and feature."""
    with publishing(spark, output, "sparse-text") as folder:
        write_sparse_text(
            read_complete_points(spark, data_dir).filter(not_null("label")),
            f"{folder}/points",
        )
    points = read_sparse_text(spark, f"{folder}/points", N_FEATURES)
    return (
        points.select(
            col("label").cast("int"), posexplode("features").alias("at", "value")
        )
        .groupBy("label", (col("at") + 1).alias("feature"))
        .agg(
            count("*").alias("points"),
            count_if(col("value") != 0).alias("nonzeros"),
            F.sum(F.abs("value")).alias("abs_total"),
        )
    )


def binary_record_codec(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each review as Avro and Protocol Buffers messages; return both as hex, with the decoded fields."""
    avro = codecs.Avro(REVIEW_RECORD)
    proto = codecs.ProtocolBuffers(REVIEW_RECORD)
    reviews = repartition_to_cores(
        read_table(spark, data_dir, "reviews").select("review_id", "rating", "text")
    )
    with publishing(spark, output, "messages") as folder:
        messages = store(
            reviews.select(avro.encode().alias("avro"), proto.encode().alias("proto")),
            folder,
            "reviews",
        )
    decoded = proto.decode(
        avro.decode(messages, "avro", "from_avro"), "proto", "from_proto"
    )
    verified_review = when(col("from_avro") == col("from_proto"), col("from_avro"))
    return decoded.withColumn(
        "review", verified_review.otherwise(raise_error("the two encodings disagree"))
    ).select(
        "review.review_id",
        lower(F.hex("avro")).alias("avro_hex"),
        lower(F.hex("proto")).alias("proto_hex"),
        "review.rating",
        "review.text",
    )


def topic_offset_replay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Publish the page views to a topic keyed by user id, and replay it from one day after the first arrival.

    Retries with the same `load_id` are idempotent. It defaults to a fingerprint of the messages.
    """
    views = read_table(spark, data_dir, "page_views")
    topic = Topic(
        spark, output or new_scratch_folder(spark, "topics"), "views", partitions=8
    )
    messages = views.select("user_id", "url", "arrived_at", "msg_id").toDF(
        "key", "value", "sent_at", "message_id"
    )
    first_arrival, fingerprint = messages.agg(
        F.min("sent_at"), exact_sum(xxhash64(*messages.columns))
    ).first()
    topic.append(messages, load_id or str(fingerprint))
    return topic.read(
        start=first_arrival + timedelta(days=1) if first_arrival else "latest"
    )


def csv_line_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schema: str = TIMING_SCHEMA,
    on_bad: str = "keep",
) -> DataFrame:
    """Parse the timing logs as CSV, store valid lines as a typed table and quarantine bad lines.

    `on_bad` controls whether bad lines are kept in the result, dropped from it, or fail the job before it publishes.
    """
    parsed = csv_lines.parse_lines(
        read_table(spark, data_dir, "run_logs"), "line", schema
    ).drop("line")
    parsed = materialize(parsed, "csv-lines")
    state = col("state")
    result = csv_lines.handle_bad_lines(parsed, on_bad)
    with publishing(spark, output, "csv-lines") as folder:
        store(parsed.filter(state.isin(*csv_lines.BAD_STATES)), folder, "quarantine")
        store(
            parsed.filter(state == "ok").drop("state", "corrupt_text"), folder, "rows"
        )
    return result


def json_schema_discovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every JSON path and value type in the page view properties; write the merged schema to schema.json."""
    views = repartition_to_cores(
        read_table(spark, data_dir, "page_views").select("props")
    )
    paths = json_schema.discover_paths(views, "props")
    with publishing(spark, output, "json-schema") as folder:
        filesystem.write_text(
            spark,
            f"{folder}/schema.json",
            json_schema.build_merged_schema(paths).json(),
        )
    return paths
