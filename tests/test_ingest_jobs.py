"""Tests for CSV ingestion, JSON schema inference, SQL scripts, overwrites and partitions, using hand-computed rows."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import from_json, raise_error
from pyspark.sql.types import StructType

from shelfwise.cli import main
from shelfwise.session import create_small_dataframe
from shelfwise.sources import snapshots
from shelfwise.sources.json_schema import discover_paths, build_merged_schema
from shelfwise.sources.queries import csv_line_ingest, json_schema_discovery
from shelfwise.warehouse.listed import ManifestTable
from shelfwise.warehouse.queries import audited_table_load, partition_upkeep
from shelfwise.warehouse.scripts import run_script, split_statements
from shelfwise.warehouse.transforms import MATCH_ALL, Where
from tests.support import assert_rows_equal, read_published_table, write_tables

# Synthetic CSV lines, some deliberately malformed.
CSV_LINES = {
    '"a,""b""", c ," -1.5e2 "\r': ("ok", 'a,"b"', " c ", -150.0),
    ',"",': ("ok", None, None, None),
    "\r": ("blank", None, None, None),
    " ": ("malformed", None, None, None),
    'a"b,c,1': ("malformed", None, None, None),
    '"a" ,c,1': ("malformed", None, None, None),
    "a,b,1,2": ("malformed", None, None, None),
    "a,b,.5": ("bad_number", "a", "b", None),
    "a,b,1e999": ("bad_number", "a", "b", None),
    "a,b,1\r\r": ("bad_number", "a", "b", None),
}


def test_csv_ingest_applies_each_bad_record_policy(spark, tmp_path):
    input_dir = write_tables(tmp_path, run_logs=[{"line": line} for line in CSV_LINES])
    output_dir = tmp_path / "out"
    expected = [
        (*row, None if row[0] in ("ok", "blank") else line)
        for line, row in CSV_LINES.items()
    ]
    with pytest.raises(ValueError, match="CSV line"):
        csv_line_ingest(spark, input_dir, str(output_dir), on_bad="fail")
    assert not snapshots.is_published(spark, str(output_dir))
    assert_rows_equal(
        csv_line_ingest(spark, input_dir, str(output_dir)).drop("file_name", "line_no"),
        expected,
    )
    assert [
        read_published_table(spark, output_dir, name).count()
        for name in ("rows", "quarantine")
    ] == [2, 7]
    four_fields_df = csv_line_ingest(
        spark, input_dir, schema="a string, b string, c int, d int", on_bad="drop"
    )
    assert_rows_equal(four_fields_df.select("state", "d"), [("ok", 2), ("blank", None)])


def test_json_discovery_infers_paths_types_and_merged_schema(spark, tmp_path):
    records = [
        '{"n": "first", "n": 1, "a.[\\\\": {"\\u0041": [1.0, null, -0]}, "": [], "mixed": {"x": true}}',
        ' {"n": 9223372036854775808, "mixed": [[1e2]], "none": null} ',
        '{"n": -9223372036854775808}',
        *['{"n": 1} {}', '{"n": NaN}', "{'n': 1}", '{"n": 1', "[1]", "", None],
    ]
    input_dir = write_tables(tmp_path, page_views=[{"props": text} for text in records])
    output_dir = str(tmp_path / "out")
    escaped_path = "$.a\\.\\[\\\\"
    assert_rows_equal(
        json_schema_discovery(spark, input_dir, output_dir),
        [
            ("$.n", "bigint", 2, "double"),
            ("$.n", "double", 1, "double"),
            (escaped_path, "struct", 1, "struct"),
            (f"{escaped_path}.A", "array", 1, "array"),
            *(
                (f"{escaped_path}.A[]", data_type, 1, "double")
                for data_type in ("double", "null", "bigint")
            ),
            ("$.", "array", 1, "array"),
            *(("$.mixed", data_type, 1, "string") for data_type in ("struct", "array")),
            ("$.mixed.x", "boolean", 1, "boolean"),
            ("$.mixed[]", "array", 1, "array"),
            ("$.mixed[][]", "double", 1, "double"),
            ("$.none", "null", 1, "string"),
        ],
    )
    stored_schema = json.loads(
        Path(snapshots.current_version(spark, output_dir), "schema.json").read_text()
    )
    expected = "struct<:array<string>,a.[\\:struct<A:array<double>>,mixed:string,n:double,none:string>"
    assert StructType.fromJson(stored_schema).simpleString() == expected


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = "SELECT ';\\'', `a;b` /* ; */; -- it's; nothing\n; SELECT r'\\';SELECT \";\" -- end"
    assert split_statements(script) == [
        "SELECT ';\\'', `a;b` /* ; */",
        "SELECT r'\\'",
        'SELECT ";" -- end',
    ]


def test_run_script_cleans_up_views_on_success_and_failure(spark, tmp_path):
    tables = {
        "region": f"{write_tables(tmp_path, region=[{'r_regionkey': n} for n in range(4)])}/region.parquet"
    }
    script = """CREATE GLOBAL TEMP VIEW high AS SELECT * FROM region WHERE r_regionkey > :least;
        SELECT count(*) AS n FROM global_temp.high JOIN global_temp.region USING (r_regionkey)"""
    spark.range(1).createOrReplaceTempView("region")
    with pytest.raises(AnalysisException):
        run_script(spark, script, tables, str(tmp_path / "out"), {"least": 1})
    assert_rows_equal(
        run_script(
            spark,
            script,
            tables,
            str(tmp_path / "out"),
            {"least": 1},
            share_tables=True,
        ),
        [(2,)],
    )
    assert spark.sql("SHOW VIEWS IN global_temp").filter("namespace != ''").isEmpty()
    assert spark.table("region").columns == ["id"] and spark.catalog.dropTempView(
        "region"
    )


def test_sql_command_runs_parameterized_script(spark, tmp_path, capsys):
    write_tables(tmp_path, region=[{"r_name": "north"}])
    (tmp_path / "job.sql").write_text(
        "SELECT concat(r_name, :suffix) AS name FROM places;"
    )
    options = ["--table", f"places={tmp_path}/region.parquet", "--set", "suffix=ern"]
    main(["sql", str(tmp_path / "job.sql"), str(tmp_path / "out"), *options])
    assert "northern" in capsys.readouterr().out


def test_overwrite_is_atomic_and_empty_input_deletes_matching_rows(spark, tmp_path):
    df = create_small_dataframe(spark, [(1,), (2,), (None,)], "n int")
    location = str(tmp_path)
    table = ManifestTable.create(df, location)
    with pytest.raises(Exception, match="stopped"):
        table.overwrite(
            MATCH_ALL, df.select(raise_error("stopped").cast("int").alias("n"))
        )
    assert_rows_equal(
        ManifestTable.open(spark, location)
        .overwrite(Where("n > 1"), df.limit(0))
        .read(),
        [(1,), (None,)],
    )


def test_audit_metrics_count_only_written_rows(spark, tmp_path):
    min_ts = datetime(2024, 3, 10, 2, 30, 0, 1)
    max_ts = datetime(2024, 3, 11)
    page_views = [
        {"ts": min_ts, "dwell": 2.5, "user_id": 1},
        {"ts": max_ts, "dwell": float("nan")},
        {"ts": max_ts},
        {"dwell": -1.0},
    ]
    assert_rows_equal(
        audited_table_load(spark, write_tables(tmp_path, page_views=page_views)),
        [(4, 1, 3, 2, 1, 2.5, min_ts, max_ts)],
    )


def test_partition_upkeep_loads_and_archives_single_day(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, reviews=[{"review_id": 5, "arrived_at": datetime(2024, 3, 9, 23, 59)}]
    )
    assert_rows_equal(
        partition_upkeep(spark, input_dir), [("archive", date(2024, 3, 9), 1, 5, 5)]
    )


def test_object_with_high_cardinality_keys_is_inferred_as_map(spark):
    records = [
        (json.dumps({"size": {"w": i}, "seen": [{f"id.{i}": {"n": i}}]}),)
        for i in range(50)
    ]
    df = create_small_dataframe(spark, records, "props string")
    schema = build_merged_schema(discover_paths(df, "props"), max_fields=20)
    assert (
        schema.simpleString()
        == "struct<seen:array<map<string,string>>,size:struct<w:bigint>>"
    )
    assert df.select(from_json("props", schema)).first()[0].seen == [
        {"id.0": '{"n":0}'}
    ]
