"""Tests for exact-size and bucket sampling, checked against full-table reference results."""

import pytest
from pyspark.sql.functions import col

from shelfwise.operators.sampling import sample_bucket, sample_exactly, uniform_draw
from shelfwise.plans.estimates import exact_size_sample, reader_bucket_sample
from tests.support import assert_rows_equal, physical_plan, collect_rows, select

QUARTILES_SQL = (
    "SELECT msg_id, user_id, url, ntile(4) OVER (ORDER BY msg_id) FROM page_views"
)


@pytest.mark.parametrize(
    "n, max_waiting",
    [(0, 50), (1, 50), (7000, 2000), (7000, 3), (19_999, 50), (30_000, 50)],
)
def test_exact_sample_selects_rows_with_lowest_draws(spark, n, max_waiting):
    df = spark.range(20_000, numPartitions=5)
    sample = sample_exactly(df, ["id"], n, seed=3, max_waiting=max_waiting)
    assert "Exchange" not in physical_plan(sample)
    assert_rows_equal(sample, collect_rows(df.orderBy(uniform_draw(["id"], 3)))[:n])


def test_duplicate_keys_give_exact_size_unless_waitlist_overflows(spark):
    df = spark.range(3000).select((col("id") % 100).alias("key"))
    assert sample_exactly(df, ["key"], 1000, seed=1, max_waiting=200).count() == 1000
    with pytest.raises(ValueError, match="tells rows apart"):
        sample_exactly(df, ["key"], 1000, seed=1, max_waiting=20)


def test_sampled_views_are_uniform_across_quartiles(spark, data_dir):
    quartile_by_row = {row[:-1]: row[-1] for row in select(data_dir, QUARTILES_SQL)}
    sample = collect_rows(exact_size_sample(spark, data_dir))
    assert len(set(sample)) == len(sample) == 1000
    assert all(
        200 < [quartile_by_row[row] for row in sample].count(quartile) < 300
        for quartile in (1, 2, 3, 4)
    )


def test_buckets_are_disjoint_exhaustive_and_consistent_across_tables(
    spark, awkward_dir
):
    count_subqueries = (
        f"(SELECT count(*) FROM {table} WHERE user_id = r.user_id)"
        for table in ("page_views", "reviews")
    )
    expected = select(
        awkward_dir,
        f"SELECT user_id, country, {', '.join(count_subqueries)} FROM readers r",
    )
    samples = [
        collect_rows(reader_bucket_sample(spark, awkward_dir, bucket, out_of=3))
        for bucket in (1, 2, 3)
    ]
    assert (
        sorted(sum(samples, [])) == sorted(expected)
        and min(map(len, samples)) > len(expected) / 4
    )
    eighth, quarter = (
        set(collect_rows(sample_bucket(spark.range(400), ["id"], 1, num_buckets)))
        for num_buckets in (8, 4)
    )
    assert set() < eighth < quarter
