"""Tests for partition transforms, copy-on-write updates and compaction in manifest tables."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import assert_true, col, lit, nullif, when

from shelfwise.cli import main
from shelfwise.session import create_small_dataframe
from shelfwise.warehouse import compaction, transforms
from shelfwise.warehouse.listed import ManifestTable
from shelfwise.warehouse.queries import derived_partition_lookup, small_file_compaction
from shelfwise.warehouse.transforms import IsNull, IsIn, Where, InRange
from tests.support import (
    assert_rows_equal,
    physical_plan,
    collect_rows,
    select,
    to_sorted_pandas,
)

# The fourth timestamp falls in the session time zone's daylight saving gap.
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59),
    datetime(2023, 12, 31, 23),
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 3),
    datetime(2024, 3, 11),
    None,
]


def make_timestamp_df(spark, timestamps):
    return create_small_dataframe(
        spark, enumerate(timestamps), "n int, ts timestamp_ntz"
    )


def get_file_paths(table: ManifestTable) -> set[str]:
    return {path for (path,) in collect_rows(table.files().select("path"))}


@pytest.mark.parametrize(
    "unit, n_partitions, n_opened",
    [("years", 4, 1), ("months", 5, 2), ("days", 6, 2), ("hours", 7, 2)],
)
def test_timestamp_filter_prunes_partitions(
    spark, tmp_path, unit, n_partitions, n_opened
):
    partition_spec = [getattr(transforms, unit)("ts")]
    table = ManifestTable.create(
        make_timestamp_df(spark, TIMESTAMPS),
        f"{tmp_path}/odd [name] 100%",
        partition_spec,
    )
    in_range_df = table.read(InRange("ts", date(2024, 1, 1), "2024-03-10 03:00:00"))
    assert_rows_equal(in_range_df, [(2, TIMESTAMPS[2]), (3, TIMESTAMPS[3])])
    assert (table.partitions().count(), len(in_range_df.inputFiles())) == (
        n_partitions,
        n_opened,
    )
    null_or_earliest_df = table.read(IsNull("ts") | IsIn("ts", [TIMESTAMPS[0]]))
    assert_rows_equal(null_or_earliest_df, [(0, TIMESTAMPS[0]), (6, None)])
    assert len(null_or_earliest_df.inputFiles()) == 2


def test_append_uses_existing_bucket_spec(spark, tmp_path):
    first_batch_df = spark.range(400).select(
        nullif("id", lit(0)).alias("user_id"), lit("first").alias("load")
    )
    ManifestTable.create(
        first_batch_df, str(tmp_path), [transforms.buckets("user_id", 4)]
    )
    second_batch_df = first_batch_df.select(
        lit("second").alias("load"), col("user_id").cast("int")
    )
    table = ManifestTable.open(spark, str(tmp_path)).append(second_batch_df)

    assert all(
        n_files == 2 and 150 < n_rows < 250
        for n_files, n_rows in collect_rows(
            table.partitions().select("n_files", "n_rows")
        )
    )
    for predicate, user_id in ((IsIn("user_id", [7]), 7), (IsNull("user_id"), None)):
        assert_rows_equal(
            filtered_df := table.read(predicate),
            [(user_id, "first"), (user_id, "second")],
        )
        assert len(filtered_df.inputFiles()) == 2
    assert (
        table.read(InRange("user_id", 10, 20) & Where("load = 'first'")).count() == 10
    )
    assert not table.read(IsIn("user_id", [])).inputFiles()
    with pytest.raises(ValueError, match="no columns"):
        table.append(first_batch_df.withColumn("extra", lit(1)))
    with pytest.raises(ValueError, match="cannot partition"):
        ManifestTable.create(first_batch_df, str(tmp_path), [transforms.hours("load")])


def test_changes_rewrite_only_files_with_matching_rows(spark, tmp_path):
    start = datetime(2024, 3, 1)
    timestamps = [start + timedelta(hours=12 * i) for i in range(8)]
    original = ManifestTable.create(
        make_timestamp_df(spark, timestamps),
        str(tmp_path),
        [transforms.days("ts")],
        tracked=["n"],
    )
    overwritten = original.overwrite(
        InRange("ts", timestamps[3], timestamps[4]),
        make_timestamp_df(spark, [timestamps[3]]),
    )
    assert len(get_file_paths(original) & get_file_paths(overwritten)) == 3
    assert {
        path for path, _ in collect_rows(overwritten.superseded_files())
    } == get_file_paths(original) - get_file_paths(overwritten)

    assert overwritten.files(IsIn("n", [7])).count() == 1
    latest = overwritten.update(
        Where("n = 7"), {"ts": col("ts") - lit(timedelta(days=3))}
    ).delete(IsIn("n", [4, 99]))
    assert len(get_file_paths(overwritten) & get_file_paths(latest)) == 2
    assert_rows_equal(
        latest.read(InRange("ts", end=timestamps[2])).select("n"), [(0,), (1,), (7,)]
    )
    assert_rows_equal(latest.read().select("n"), [(n,) for n in (0, 1, 2, 0, 5, 6, 7)])
    assert original.read().count() == 8
    with pytest.raises(RuntimeError, match="changed meanwhile"):
        original.append(make_timestamp_df(spark, timestamps))
    assert ManifestTable.open(spark, str(tmp_path)).version == latest.version


def test_lookups_match_sql_filters_and_prune_partitions(spark, awkward_dir, empty_dir):
    period_filter = "ts >= '2024-03-09 22:30:00' AND ts < '2024-03-10 02:00:00'"
    reader_filter = "user_id = 7"
    conditions = {
        "period": period_filter,
        "reader": reader_filter,
        "both": f"{period_filter} AND {reader_filter}",
        "undated": "ts IS NULL",
    }
    metrics_sql = (
        "count(*), count(DISTINCT doc_id), min(msg_id), max(msg_id) FROM page_views"
    )
    result = derived_partition_lookup(spark, awkward_dir).toArrow()
    statements = (
        f"SELECT '{name}', {metrics_sql} WHERE {condition}"
        for name, condition in (conditions | {"all": "true"}).items()
    )
    assert_rows_equal(
        result.drop_columns("partitions_read"),
        select(awkward_dir, " UNION ALL ".join(statements)),
    )
    partitions_read = dict(collect_rows(result.select(["lookup", "partitions_read"])))
    n_hours = len(
        select(awkward_dir, "SELECT DISTINCT date_trunc('hour', ts) FROM page_views")
    )
    assert (
        4 < partitions_read["period"] <= 16
        and partitions_read["both"] <= 4
        and 0 < partitions_read["undated"] <= 4
    )
    assert partitions_read["reader"] <= n_hours < partitions_read["all"]
    assert {
        row[1:] for row in collect_rows(derived_partition_lookup(spark, empty_dir))
    } == {(0, 0, None, None, 0)}


@given(st.lists(st.integers(1, 49)))
def test_bin_pack_respects_capacity_and_leaves_no_mergeable_bins(sizes):
    bin_totals = Counter()
    for bin_id, size in zip(compaction.bin_pack(sizes, 100), sizes, strict=True):
        bin_totals[bin_id] += size
    assert all(total <= 100 for total in bin_totals.values())
    assert all(a + b > 100 for a, b in combinations(bin_totals.values(), 2))


def test_compaction_merges_whole_small_files_within_day_partitions(
    spark, awkward_dir, empty_dir
):
    result_df = small_file_compaction(spark, awkward_dir)
    expected = select(
        awkward_dir, "SELECT msg_id, arrived_at::DATE, user_id, url FROM page_views"
    )
    assert_rows_equal(result_df.select("msg_id", "day", "user_id", "url"), expected)
    files_pdf = to_sorted_pandas(result_df.drop("msg_id", "user_id", "url").distinct())
    (target_bytes,), is_small = (
        set(files_pdf.target_bytes),
        2 * files_pdf.bytes_before < files_pdf.target_bytes,
    )
    assert (
        files_pdf.file_before.is_unique
        and 2 * files_pdf.file_after.nunique() <= len(files_pdf)
    )
    assert (
        not is_small.all()
        and (files_pdf.file_before == files_pdf.file_after)[~is_small].all()
    )
    for _, day_pdf in files_pdf[is_small].groupby("day"):
        bin_totals = day_pdf.groupby("file_after").bytes_before.sum()
        assert bin_totals.max() <= target_bytes and all(
            a + b > target_bytes for a, b in combinations(bin_totals, 2)
        )
    assert small_file_compaction(spark, empty_dir).isEmpty()


def test_parquet_directory_compaction_survives_failure_and_allows_later_appends(
    spark, tmp_path, monkeypatch
):
    location = str(tmp_path / "plain")
    original_merged_rows = compaction.merged_rows
    df = spark.range(60, numPartitions=3).withColumn(
        "kind", when(col("id") % 2 == 0, "a:b/c")
    )
    df.write.partitionBy("kind").parquet(location)

    def failing_merged_rows(table, files):
        return original_merged_rows(table, files).where(
            assert_true(col("id") != 7, "stopped").isNull()
        )

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(compaction, "merged_rows", failing_merged_rows)
        compaction.compact(spark, location)
    uncompacted = ManifestTable.open(spark, location)
    assert_rows_equal(uncompacted.read(), collect_rows(df))
    assert "Exchange" not in physical_plan(
        original_merged_rows(uncompacted, uncompacted.files().collect())
    )

    compacted = compaction.compact(spark, location)
    assert (len(get_file_paths(uncompacted)), len(get_file_paths(compacted))) == (6, 2)
    assert compaction.compact(spark, location).version == compacted.version
    df.write.partitionBy("kind").parquet(location, mode="append")
    main(["compact", location])
    table = ManifestTable.open(spark, location)
    assert (
        len(get_file_paths(table)) == 2
        and table.read(IsIn("kind", ["a:b/c"])).count() == 60
    )
    for stored_df in (table.read(), spark.read.parquet(location)):
        assert_rows_equal(stored_df, collect_rows(df) * 2)


def test_merge_rewrites_only_files_with_changed_keys(spark, tmp_path):
    df = create_small_dataframe(
        spark,
        [(key, key // 2, "old") for key in range(6)],
        "key int, part int, value string",
    )
    table = ManifestTable.create(df, str(tmp_path), [transforms.values("part")])
    changes = [
        (0, 0, "new", False),
        (2, None, None, True),
        (8, None, None, True),
        (9, 2, "added", False),
    ]
    changes = create_small_dataframe(
        spark, changes, "key int, part int, value string, gone boolean"
    )
    merged = table.merge(changes, "key", col("gone"), ["part", "value"])
    assert_rows_equal(
        merged.read(),
        [
            (0, 0, "new"),
            *((key, key // 2, "old") for key in (1, 3, 4, 5)),
            (9, 2, "added"),
        ],
    )
    assert get_file_paths(table) & get_file_paths(merged) == {
        table.files(IsIn("part", [2])).first().path
    }

    with pytest.raises(Exception, match="several changes for key"):
        merged.merge(changes.union(changes), "key", col("gone"), ["value"])
    assert ManifestTable.open(spark, str(tmp_path)).version == merged.version
