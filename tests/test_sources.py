"""Tests for file formats, codecs, topics and snapshots, using edge-case values prone to data loss."""

import hashlib
import struct
from datetime import datetime

import pytest
from pyspark.sql.functions import col, raise_error, when

from shelfwise.session import create_small_dataframe
from shelfwise.sources import codecs, formats, queries, snapshots, whole_files
from shelfwise.sources.sparse_text import read_sparse_text, write_sparse_text
from shelfwise.sources.topic import Topic
from tests.support import assert_rows_equal, select, write_tables

# Synthetic strings designed to break naive quoting.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '""',
    '"a", \\"b\\',
    "x\r\ny\rz\n",
    "\r",
    "\\N",
    "null",
    "#é🙂\t",
    "a" * 70_000,
]


@pytest.mark.parametrize("file_format", formats.FORMATS)
def test_exports_round_trip_and_respect_save_modes(spark, tmp_path, file_format):
    schema = "id bigint, text string"
    location = str(tmp_path)
    rows = [(2**40 * i - 1, text) for i, text in enumerate(EDGE_CASE_STRINGS)]
    df = create_small_dataframe(spark, rows, schema)
    single_row_df = create_small_dataframe(spark, [(5, "x")], schema)

    formats.export_table(df, location, file_format)
    with pytest.raises(FileExistsError):
        formats.export_table(single_row_df, location, file_format, "fail")
    formats.export_table(single_row_df, location, file_format, "ignore")
    formats.export_table(single_row_df, location, file_format, "append")
    assert_rows_equal(
        formats.read_export(spark, location, file_format, schema), [*rows, (5, "x")]
    )
    formats.export_table(single_row_df, location, file_format, "overwrite")
    assert_rows_equal(
        formats.read_export(spark, location, file_format, schema), [(5, "x")]
    )


def test_failed_write_preserves_published_table(spark, tmp_path):
    location = str(tmp_path)
    snapshots.publish(spark.range(2), location)
    with pytest.raises(Exception, match="stopped"):
        snapshots.publish(
            spark.range(9).withColumn(
                "id", when(col("id") < 8, 0).otherwise(raise_error("stopped"))
            ),
            location,
        )
    assert_rows_equal(snapshots.read_published(spark, location), [(0,), (1,)])
    snapshots.publish(spark.range(1), location)
    assert_rows_equal(snapshots.read_published(spark, location), [(0,)])


# Synthetic test records, most of them deliberately corrupt.
VALID_JSON = {
    ' {"tags":["x",1,null],"screen":{"h":2,"w":1},"scroll":-0,"device":"t\\u00e9"}\n': (
        "té",
        0,
        1,
        2,
        ["x", "1", None],
    ),
    '{"device":{"a": [1]},"Scroll":"far","scroll":1,"scroll":2,"screen":null}': (
        '{"a":[1]}',
        2,
        None,
        None,
        None,
    ),
    '{"_corrupt_record":"x"}': (None,) * 5,
}
CORRUPT_JSON = [
    '{"device":"cut',
    '{"scroll":"57"}',
    '{"scroll":1.5}',
    '{"scroll":3000000000}',
    '{"screen":{"w":"wide"}}',
    '{"screen":[]}',
    '{"tags":"none"}',
    "{'device':'x'}",
    '{"other":NaN}',
    "{} {}",
    "{},{}",
    "{}] }",
    "[{}]",
    "null",
    "7",
]
MISSING_JSON = [None, "", " \t\n"]


@pytest.fixture
def props_dir(tmp_path):
    payloads = [*VALID_JSON, *CORRUPT_JSON, *MISSING_JSON]
    return write_tables(
        tmp_path,
        page_views=[
            {"msg_id": i, "props": payload} for i, payload in enumerate(payloads)
        ],
    )


def encode_varint(number):
    number %= 2**64
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + encode_varint(number // 128)
    )


def encode_avro_message(review_id, rating, text):
    def encode_zigzag(number):
        return encode_varint(2 * number if number >= 0 else -2 * number - 1)

    return (
        encode_zigzag(review_id)
        + (b"\0" if rating is None else b"\2" + encode_zigzag(rating))
        + (
            b"\0"
            if text is None
            else b"\2" + encode_zigzag(len(text.encode())) + text.encode()
        )
    )


def encode_proto_message(review_id, rating, text):
    return (
        (b"\x08" + encode_varint(review_id))
        + (b"" if rating is None else b"\x10" + encode_varint(rating))
        + (
            b""
            if text is None
            else b"\x1a" + encode_varint(len(text.encode())) + text.encode()
        )
    )


def test_binary_codecs_match_reference_encoders(spark, data_dir, tmp_path):
    # Examples from the Avro and Protocol Buffers specifications.
    assert (
        encode_avro_message(-64, 64, "foo").hex() == "7f" + "028001" + "0206666f6f"
        and encode_proto_message(150, None, None).hex() == "089601"
    )
    edge_cases = [
        (-(2**63), -(2**31), "\0"),
        (2**63 - 1, 2**31 - 1, None),
        (0, 0, ""),
        (-1, None, "é" * 9000),
    ]
    records = edge_cases + select(
        data_dir, "SELECT review_id, rating, text FROM reviews"
    )
    input_dir = write_tables(
        tmp_path,
        reviews=[
            dict(zip(("review_id", "rating", "text"), record)) for record in records
        ],
    )
    expected = [
        (
            record[0],
            encode_avro_message(*record).hex(),
            encode_proto_message(*record).hex(),
            *record[1:],
        )
        for record in records
    ]
    assert_rows_equal(queries.binary_record_codec(spark, input_dir), expected)


@pytest.mark.parametrize(
    ("codec", "digits"),
    [
        (codecs.Avro, "0200020666"),
        (codecs.Avro, "80"),
        (codecs.ProtocolBuffers, "08012001"),
    ],
)
def test_decode_fails_on_schema_mismatch(spark, codec, digits):
    messages = create_small_dataframe(
        spark, [(bytes.fromhex(digits),)], "message binary"
    )
    with pytest.raises(Exception, match="doesn't fit the schema"):
        codec(queries.REVIEW_RECORD).decode(messages, "message", "record").collect()


def test_file_names_preserve_special_characters(spark, tmp_path):
    names = ["_hidden", ".dot", "a:b/../c d+%41*.gz", "é.log"]
    chunks = [
        (name, position, content)
        for name in names
        for position, content in [(2, b"\xff\n"), (1, b"a\r\n")]
    ]
    output_dir = str(tmp_path / "some files")
    whole_files.write_files(
        create_small_dataframe(
            spark, chunks, "file_name string, position int, content binary"
        ),
        output_dir,
    )
    digest = hashlib.sha256(b"a\r\n\xff\n").hexdigest()
    assert_rows_equal(
        whole_files.build_file_inventory(spark, output_dir),
        [(name, 5, 2, digest) for name in names],
    )


def test_unreadable_images_are_dropped(spark, tmp_path):
    header = struct.pack(
        "<2sIIIIiiHHIIiiII", b"BM", 58, 0, 54, 40, 1, 1, 1, 24, 0, 4, 0, 0, 0, 0
    )
    (tmp_path / "dot.bmp").write_bytes(header + b"\1\2\3\0")
    (tmp_path / "notes.bmp").write_bytes(b"not an image")
    assert_rows_equal(
        whole_files.read_images(spark, str(tmp_path)).drop("origin"),
        [(1, 1, 3, b"\1\2\3")],
    )


def test_sparse_text_preserves_full_precision(spark, tmp_path):
    rows = [
        (1, [0.0, 0.1 + 0.2, -5e-324]),
        (0, [0.0, 0.0, 0.0]),
        (-1, [1e300, 0.0, 0.0]),
    ]
    output_dir = str(tmp_path / "points")
    write_sparse_text(
        create_small_dataframe(spark, rows, "label int, features array<double>"),
        output_dir,
    )
    assert_rows_equal(
        spark.read.text(output_dir),
        [("1 2:0.30000000000000004 3:-4.9E-324",), ("0",), ("-1 1:1.0E300",)],
    )
    assert_rows_equal(read_sparse_text(spark, output_dir, 3), rows, tolerance=0)


def test_topic_offsets_continue_across_appends_and_reads_respect_bounds(
    spark, tmp_path
):
    schema = "key bigint, value string, sent_at timestamp_ntz, message_id int"
    earlier_ts = datetime(2024, 3, 10, 2, 30)
    later_ts = datetime(2024, 3, 10, 3)
    topic = Topic(spark, str(tmp_path), "views", partitions=2)
    topic.append(
        create_small_dataframe(
            spark,
            [
                (-1, "b", earlier_ts, 2),
                (1, "a", earlier_ts, 1),
                (None, "x", earlier_ts, 3),
            ],
            schema,
        )
    )
    topic.append(create_small_dataframe(spark, [(3, "c", later_ts, 0)], schema))

    def read(*bounds):
        return topic.read(*bounds).select("partition_no", "offset_no", "message_value")

    assert_rows_equal(read(), [(0, 0, "x"), (1, 0, "a"), (1, 1, "b"), (1, 2, "c")])
    assert_rows_equal(read(later_ts), [(1, 2, "c")])
    assert_rows_equal(read({0: 1, 1: 1}, later_ts), [(1, 1, "b")])
    assert_rows_equal(read("latest"), [])
