"""Tests that block-wise scans match Spark's native window functions and split skewed groups."""

import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    cume_dist,
    dense_rank,
    first,
    greatest,
    lag,
    last,
    lead,
    lit,
    nth_value,
    ntile,
    percent_rank,
    rank,
    row_number,
)

from shelfwise.operators import ordered, quantiles
from shelfwise.operators.timeseries import exponential_mean
from shelfwise.session import create_small_dataframe
from tests.support import assert_rows_equal, collect_rows, to_sorted_pandas

SCHEMA = "id bigint, key string, ts timestamp_ntz, value bigint"


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with a hot key on half the rows, duplicate or null timestamps and long runs of null values."""
    rng = random.Random(0)
    start = datetime(2024, 3, 10, 1, 59)
    keys = ["hot"] * 20 + [None] * 5 + [str(i) for i in range(15)]
    timestamps = [None] * 10 + [
        start + timedelta(minutes=step, microseconds=step) for step in range(30)
    ]
    records = [
        (i, rng.choice(keys), rng.choice(timestamps), rng.choice([None] * 25 + [-3, 8]))
        for i in range(400)
    ]
    return create_small_dataframe(spark, records, SCHEMA)


@pytest.mark.parametrize("by", [["key"], []])
def test_scan_matches_native_window_functions(rows, by):
    result_df = ordered.scan(
        rows,
        by,
        ["ts", "id"],
        place=ordered.row_number(),
        so_far=ordered.running_sum("value"),
        peak=ordered.running_max("value"),
        total=ordered.group_sum("value"),
        previous=ordered.lag("value"),
        following=ordered.lead("value"),
        forward=ordered.fill_forward("value"),
        backward=ordered.fill_backward("value"),
        behind=ordered.trailing("id", 40),
        ahead=ordered.leading("id", 3),
        third=ordered.nth_non_null("value", 3),
    )
    window = Window.partitionBy(*by).orderBy("ts", "id")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expected_cols = [
        row_number().over(window),
        F.sum("value").over(window),
        F.max("value").over(window),
        F.sum("value").over(unbounded_window),
        lag("value").over(window),
        lead("value").over(window),
        last("value", True).over(window),
        first("value", True).over(window.rowsBetween(0, Window.unboundedFollowing)),
        collect_list("id").over(window.rowsBetween(-39, 0)),
        collect_list("id").over(window.rowsBetween(0, 2)),
        nth_value("value", 3, True).over(unbounded_window),
    ]
    assert_rows_equal(result_df, collect_rows(rows.select("*", *expected_cols)))


def test_splits_skewed_group_with_identical_timestamps(spark):
    skewed_df = spark.range(30_000).select(
        "id", greatest(col("id") - 15_000, lit(0)).alias("key"), lit(5).alias("at")
    )
    blocks_df = ordered.split_into_blocks(skewed_df, ["key"], ["at", "id"]).rows
    assert (
        blocks_df.groupBy("key", ordered.BLOCK).count().agg(F.max("count")).first()[0]
        < 30_000 / 8
    )


def test_scan_on_empty_input(rows):
    assert_rows_equal(
        ordered.scan(rows.limit(0), ["key"], ["id"], place=ordered.row_number()), []
    )


def test_ranks_match_native_window_functions(rows):
    ranked_df = quantiles.rank_rows(
        rows.select("id", "key", "ts"), ["key"], col("ts"), "id"
    )
    window = Window.partitionBy("key").orderBy("ts")
    tiebreak_window = Window.partitionBy("key").orderBy("ts", "id")
    expected_df = rows.select(
        "id",
        "key",
        "ts",
        row_number().over(tiebreak_window),
        *(
            rank_fn().over(window)
            for rank_fn in (rank, dense_rank, percent_rank, cume_dist)
        ),
        ntile(11).over(tiebreak_window),
    )
    result_df = ranked_df.withColumn(
        "group_size", quantiles.tile(col("row_no"), col("group_size"), 11)
    )
    assert_rows_equal(result_df, collect_rows(expected_df))


def test_exponential_mean_with_small_alpha_matches_pandas_across_blocks(rows):
    series_df = rows.withColumn("value", (col("id") % 17).cast("double"))
    result = to_sorted_pandas(
        exponential_mean(series_df, ["key"], ["id"], "value", smoothing=0.01), "id"
    )
    expected = result.groupby("key", dropna=False).value.transform(
        lambda values: values.ewm(alpha=0.01).mean()
    )
    pd.testing.assert_series_equal(
        result.smoothed, expected, check_names=False, rtol=1e-12
    )
