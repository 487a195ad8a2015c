"""Tests for timing logs and access logs. All log lines are synthetic, and several are deliberately malformed."""

from datetime import datetime

import pytest

from shelfwise.logs.access import ingest_requests, read_day, rollup_requests
from shelfwise.logs.timer import megabytes
from shelfwise.logs.timings import combine_timings, read_log_folder
from shelfwise.session import create_small_dataframe
from shelfwise.sources.snapshots import current_version
from tests.support import assert_rows_equal, physical_plan, read_published_table


def test_timing_logs_merge_into_one_quoted_csv(spark, tmp_path):
    (tmp_path / "run 1+%-99.5.log").write_text(
        '"a-b-c-4cores-2048mb","build index","1.5"\r\n\n"a-b","x","1"\n'
    )
    (tmp_path / "run-100.log").write_text(
        "a-b-c-8cores-1mb,x,slow\na-b-c-8cores-1mb,x,2,extra"
    )
    (tmp_path / "run-latest.log").write_text("a-b-c-8cores-1mb,x,2\n")
    for _ in range(2):
        merged_df = combine_timings(
            read_log_folder(spark, str(tmp_path)), str(tmp_path)
        )
        assert_rows_equal(
            merged_df.select("file_name", "line_no", "output_name"),
            [
                ("run 1+%-99.5.log", 1, "combined-99-100.csv"),
                ("run-100.log", 2, "combined-99-100.csv"),
            ],
        )
    lines_df = spark.read.text(
        f"{current_version(spark, f'{tmp_path}/combined')}/combined-99-100.csv"
    ).distinct()
    assert_rows_equal(
        lines_df,
        [
            ('"configuration","operation","stamp","cores","memory","seconds"',),
            ('"a-b-c-4cores-2048mb","buildindex","99.5","4","2048","1.5"',),
            ('"a-b-c-8cores-1mb","x","100","8","1","2.0"',),
        ],
    )
    quarantine_df = read_published_table(
        spark, tmp_path / "combined", "quarantine"
    ).select("problem")
    assert_rows_equal(
        quarantine_df,
        [("bad_configuration",)] * 2 + [("bad_seconds",), ("no_time_in_file_name",)],
    )


@pytest.mark.parametrize(
    ("size", "expected"), [("4g", 4096), ("512MB", 512), ("2048k", 2), ("300", 300)]
)
def test_converts_memory_sizes_to_megabytes(size, expected):
    assert megabytes(size) == expected


def make_access_log_line(
    user='"ann"',
    time="10/Mar/2024:08:00:00 +0530",
    size="5000000000",
    rest='"-" "agent" extra',
):
    return f'10.0.0.1 - {user} [{time}] "GET /"x" $1" 200 {size} {rest}'


@pytest.fixture
def access_lines(spark):
    lines = [
        make_access_log_line(),
        make_access_log_line(user="-", time="09/Mar/2024:23:00:00 -0000", size="-"),
        make_access_log_line(user='"-"', time="30/Feb/2024:00:00:00 +0000", size="7"),
        make_access_log_line(rest='"" "agent"'),
        "",
    ]
    return create_small_dataframe(spark, [(line,) for line in lines], "line string")


def test_rollup_groups_anonymous_and_malformed_lines_under_null_key(access_lines):
    request = 'GET /"x" $1'
    expected = [
        ("10.0.0.1", '"ann"', request, 1, 5_000_000_000),
        ("10.0.0.1", "-", request, 1, 0),
        (None, None, None, 3, 7),
    ]
    assert_rows_equal(rollup_requests(access_lines), expected)


def test_ingest_quarantines_invalid_lines_and_is_idempotent(
    spark, access_lines, tmp_path
):
    ingest_requests(access_lines, str(tmp_path))
    result = ingest_requests(access_lines, str(tmp_path))
    assert_rows_equal(result.counts, [(5, 2, 3)])
    assert_rows_equal(
        result.quarantine.select("reason"),
        [("bad_time",), ("malformed",), ("malformed",)],
    )
    assert result.quarantine.select("line").exceptAll(access_lines).isEmpty()
    day_df = read_day(spark, str(tmp_path), "2024-03-10")
    assert_rows_equal(
        day_df.select("user_name", "ts", "referer"),
        [("ann", datetime(2024, 3, 10, 2, 30), None)],
    )
    assert "PartitionFilters: [isnotnull(day" in physical_plan(day_df)
