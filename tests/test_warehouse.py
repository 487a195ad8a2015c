"""Tests for table maintenance: idempotency, partitions, constraints and storage layouts."""

from datetime import date, datetime
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfwise.session import create_small_dataframe
from shelfwise.sources import filesystem, snapshots
from shelfwise.sources.tables import read_table
from shelfwise.warehouse import changes, layouts, queries
from shelfwise.warehouse.catalog import Namespace
from shelfwise.warehouse.daily import DailyPartitionedTable
from tests.support import assert_rows_equal, physical_plan, collect_rows, select


@pytest.fixture
def namespace(spark):
    return Namespace.open(spark)


@pytest.mark.parametrize(
    "job",
    [
        queries.partition_overwrite,
        queries.constrained_table_load,
        queries.multi_table_insert,
        queries.bucketed_table_join,
        queries.schema_evolution_read,
        queries.catalog_table_statistics,
    ],
)
def test_job_is_idempotent(spark, data_dir, namespace, job):
    first_run_rows = collect_rows(job(spark, data_dir, namespace.name))
    assert_rows_equal(job(spark, data_dir, namespace.name), first_run_rows)


def test_change_feed_merge_is_idempotent(spark, data_dir, tmp_path):
    merged = queries.article_merge(spark, data_dir, str(tmp_path)).drop("action")
    feed = changes.get_latest_changes(read_table(spark, data_dir, "article_changes"))
    remerged = changes.merge_rows(
        merged, feed, "doc_id", col("op") == "delete", ["text", "category"]
    )
    assert_rows_equal(remerged.drop("action"), collect_rows(merged))
    invalid_filter = "(doc_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('upsert', 'delete')) IS NOT TRUE"
    quarantine = snapshots.read_published(spark, f"{tmp_path}/quarantine").select(
        "change_id"
    )
    assert_rows_equal(
        quarantine,
        select(
            data_dir, f"SELECT change_id FROM article_changes WHERE {invalid_filter}"
        ),
    )


def test_merge_fails_on_duplicate_source_keys(spark):
    df = create_small_dataframe(spark, [(1, "a"), (1, "b")], "id int, text string")
    with pytest.raises(Exception, match="several changes for id 1"):
        changes.merge_rows(df.limit(1), df, "id", lit(False), ["text"]).collect()


def test_partition_overwrite_preserves_other_partitions(spark, namespace):
    day1, day2, day3 = (date(2024, 3, day) for day in (8, 9, 10))
    table = DailyPartitionedTable(spark, namespace.table("daily"))
    table.load(
        create_small_dataframe(
            spark, [(day1, 1), (day2, 2), (day3, 3)], "day date, n int"
        )
    )
    unchanged_files = {name for name in table.read().inputFiles() if str(day2) in name}
    for _ in range(2):
        table.replace_days(
            create_small_dataframe(spark, [(day3, 30)], "day date, n int")
        )
    table.drop_day(day1)
    assert_rows_equal(table.read(), [(2, day2), (30, day3)])
    assert unchanged_files and unchanged_files < set(table.read().inputFiles())
    partition_dirs = [
        name
        for name in filesystem.list_names(spark, namespace.folder("daily"))
        if name.startswith("day=")
    ]
    assert (
        partition_dirs
        == [f"day={day}" for day in table.days()]
        == [f"day={day2}", f"day={day3}"]
    )


def test_every_account_is_loaded_or_quarantined(spark, data_dir, namespace):
    accepted = queries.constrained_table_load(spark, data_dir, namespace.name)
    rejected = snapshots.read_published(spark, namespace.folder("accounts_quarantine"))
    assert_rows_equal(
        accepted.select("user_id").union(rejected.select("user_id")),
        select(data_dir, "SELECT user_id FROM readers"),
    )
    assert {reason for (reason,) in collect_rows(rejected.select("reason"))} <= {
        "no_handle",
        "too_few_details",
    }

    table = namespace.table("accounts")
    assert all(column.description for column in spark.catalog.listColumns(table))
    spark.sql(f"INSERT INTO {table} (handle, user_id) VALUES ('new', -1)")
    assert_rows_equal(
        spark.table(table).filter("user_id = -1"),
        [(-1, "new", None, "unknown", None, 0)],
    )


def test_catalog_statistics(spark, awkward_dir, namespace):
    rows = collect_rows(
        queries.catalog_table_statistics(spark, awkward_dir, namespace.name)
    )
    assert len(rows) == 5
    for column, *stats in rows:
        ((n_rows, n_nulls, n_distinct),) = select(
            awkward_dir,
            f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM orders",
        )
        assert stats == [n_rows, n_nulls, pytest.approx(n_distinct, rel=0.2)]
    assert_rows_equal(
        namespace.describe().select("object_name", "object_type").distinct(),
        [("orders", "MANAGED"), ("order_totals", "VIEW")],
    )


def test_rejects_sql_injection_in_namespace_name(spark):
    with pytest.raises(ValueError):
        Namespace.open(spark, "x; DROP DATABASE y")


def test_sorted_files_have_disjoint_ranges_and_support_pagination(
    spark, data_dir, tmp_path
):
    location = str(tmp_path)
    queries.global_sort(spark, data_dir, location)
    file_ranges = (
        snapshots.read_published(spark, location)
        .groupBy("_metadata.file_name")
        .agg(F.min("position"), F.max("position"))
    )
    assert all(
        previous[2] < current[1]
        for previous, current in pairwise(sorted(collect_rows(file_ranges)))
    )
    page_rows = select(
        data_dir,
        "SELECT msg_id FROM page_views ORDER BY ts NULLS LAST, msg_id LIMIT 5 OFFSET 100",
    )
    assert_rows_equal(
        layouts.read_page(spark, location, offset=100, limit=5).select("msg_id"),
        page_rows,
    )
    hour_rows = select(
        data_dir,
        "SELECT msg_id FROM page_views WHERE date_trunc('hour', ts) = '2024-03-10 02:00'",
    )
    assert_rows_equal(
        layouts.read_time_range(
            spark, location, "ts", datetime(2024, 3, 10, 2), datetime(2024, 3, 10, 3)
        ).select("msg_id"),
        hour_rows,
    )


def test_bucketed_tables_join_without_a_shuffle(spark, namespace, without_broadcast):
    for name in ("a", "b"):
        layouts.save_bucketed(spark.range(1000), namespace.table(name), "id", buckets=4)
    counts = layouts.aggregate_buckets(
        spark.table(namespace.table("a")), "id", count("*")
    )
    assert "Exchange" not in physical_plan(
        spark.table(namespace.table("b")).join(counts, "id")
    )
