"""Tests for computing key ranges and using them for data skipping."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfwise.operators.key_ranges import KeyRanges
from shelfwise.session import create_small_dataframe
from shelfwise.warehouse import transforms
from shelfwise.warehouse.listed import ManifestTable
from tests.support import assert_rows_equal


@given(
    st.sets(st.integers(-100, 100), min_size=1, max_size=9).map(sorted),
    st.integers(1, 4),
)
def test_ranges_cover_keys_with_minimal_total_width(keys, max_ranges):
    bounds = KeyRanges.covering([(key, key) for key in keys], max_ranges).bounds
    assert len(bounds) <= max_ranges and all(
        any(low <= key <= high for low, high in bounds) for key in keys
    )
    candidate_splits = combinations(range(1, len(keys)), min(max_ranges, len(keys)) - 1)
    widths = (
        sum(
            keys[end - 1] - keys[start]
            for start, end in pairwise([0, *splits, len(keys)])
        )
        for splits in candidate_splits
    )
    assert sum(high - low for low, high in bounds) == min(widths)


def test_ranges_cover_all_keys_when_keys_outnumber_buckets(spark):
    min_key, max_key = -(2**63), 2**63 - 1
    keys_df = create_small_dataframe(
        spark,
        [(key,) for key in (None, min_key, max_key, *[5] * 500, *range(-500, 500))],
        "key bigint",
    )
    assert KeyRanges.of(keys_df, col("key"), 3, 256).bounds == (
        (min_key, min_key),
        (-500, 499),
        (max_key, max_key),
    )
    empty_ranges = KeyRanges.of(keys_df.filter("key IS NULL"), col("key"))
    assert keys_df.filter(empty_ranges.hold(col("key"))).isEmpty()


def test_range_filter_skips_data_in_sorted_file(spark, tmp_path):
    spark.range(1_000_000, numPartitions=1).write.parquet(f"{tmp_path}/sorted")
    lookup_keys = [(3,), (500_001,), (999_999,)]
    ranges = KeyRanges.of(
        create_small_dataframe(spark, lookup_keys, "id bigint"), col("id")
    )
    filtered_df = spark.read.parquet(f"{tmp_path}/sorted").filter(
        ranges.hold(col("id"))
    )
    assert sorted(filtered_df.collect()) == lookup_keys
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 3 <= scan.metrics().apply("numOutputRows").value() < 100_000


@pytest.mark.parametrize(
    "partition_by, tracked, most_opened",
    [
        ([transforms.values("part")], ["key"], 2),
        ([transforms.buckets("key", 10)], [], 3),
    ],
)
def test_merge_prunes_files_by_key(spark, tmp_path, partition_by, tracked, most_opened):
    df = spark.range(1000).selectExpr(
        "id AS key", "id DIV 100 AS part", "'old' AS value"
    )
    table = ManifestTable.create(df, str(tmp_path), partition_by, tracked)
    changes = [
        (150, "new", False),
        (850, None, True),
        (5000, "added", False),
        (None, "keyless", False),
    ]
    changes = create_small_dataframe(
        spark, changes, "key int, value string, gone boolean"
    )
    assert (
        table.files().count() == 10
        and table.files_with_keys(changes, "key").count() <= most_opened
    )

    unchanged_rows = [(key, "old") for key in range(1000) if key not in (150, 850)]
    merged_df = (
        table.merge(changes, "key", col("gone"), ["value"])
        .read()
        .select("key", "value")
    )
    assert_rows_equal(
        merged_df, [*unchanged_rows, (150, "new"), (5000, "added"), (None, "keyless")]
    )
