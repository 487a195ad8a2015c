"""Tests for salted, as-of and interval joins on small hand-written datasets."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from shelfwise.operators.asof import MatchSpec, asof_join
from shelfwise.operators.compare import is_in_subquery, with_match_count
from shelfwise.operators.intervals import (
    activity_after,
    count_overlaps,
    trailing_counts,
)
from shelfwise.operators.sessions import session_pieces
from shelfwise.operators.skew import SALT, HotKeys, salted_join
from shelfwise.session import create_small_dataframe
from tests.support import assert_rows_equal, collect_rows

HOUR = timedelta(hours=1)


def minute(number: float) -> datetime:
    return datetime(2024, 3, 10, 1) + timedelta(minutes=number)


@pytest.fixture(scope="module")
def skewed(spark):
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 500)
    return spark.range(6000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, without_broadcast, how):
    lookup_df = create_small_dataframe(
        spark, [(7, "a"), (7, "b"), (8, "c"), (None, "d")], "key int, name string"
    )
    assert_rows_equal(
        salted_join(skewed, lookup_df, ["key"], how),
        collect_rows(skewed.join(lookup_df, ["key"], how)),
    )


def test_hot_and_null_keys_are_spread_across_salt_buckets(skewed):
    bucket_counts_df = (
        HotKeys.find(skewed, ["key"])
        .scatter(skewed, ["key"])
        .groupBy("key", SALT)
        .count()
    )
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 6000 / 12


def test_hot_keys_are_found_when_most_shuffle_partitions_are_empty(spark):
    uncoalesced_session = spark.newSession()
    uncoalesced_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    df = uncoalesced_session.range(0, 900, numPartitions=1).select(
        least("id", lit(600)).alias("key")
    )
    assert len(HotKeys.find(df, ["key"]).hashes) == 1
    assert HotKeys.find(df.filter("key < 0"), ["key"]).hashes == ()


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError):
        salted_join(skewed, skewed, ["key"], "full")


def test_asof_join_ties_tolerance_and_nulls(spark):
    schema = "id bigint, key int, at int"
    left_df = create_small_dataframe(
        spark,
        [(1, 1, 10), (2, 1, 15), (3, 1, 26), (4, None, 10), (5, 1, None), (6, 2, 10)],
        schema,
    )
    right_df = create_small_dataframe(
        spark,
        [
            (70, 1, 5),
            (81, 1, 10),
            (80, 1, 10),
            (90, 1, 20),
            (60, None, 10),
            (61, 1, None),
        ],
        schema,
    )
    joined_df = asof_join(
        left_df,
        right_df,
        by=["key"],
        on="at",
        left_id="id",
        right_id="id",
        tolerance=5,
        before=MatchSpec("backward"),
        strictly_before=MatchSpec("backward", strict=True),
        after=MatchSpec("forward"),
        strictly_after=MatchSpec("forward", strict=True),
        nearest=MatchSpec("nearest"),
    )
    unmatched = [(row_id, *[None] * 5) for row_id in (3, 4, 5, 6)]
    assert_rows_equal(
        joined_df.drop("key", "at"),
        [(1, 81, 70, 80, None, 81), (2, 81, 81, 90, 90, 81), *unmatched],
    )


def test_adjacent_intervals_do_not_overlap(spark):
    rows = [
        (1, "a", 0, 5),
        (2, "a", 5, 9),
        (3, "a", 4, 6),
        (4, "a", 4, 6),
        (5, "b", 0, 9),
    ]
    intervals_df = create_small_dataframe(
        spark, rows, "id int, key string, start int, end int"
    )
    overlap_counts_df = count_overlaps(
        intervals_df, ["key"], "id", "start", "end"
    ).select("id", "overlapping")
    assert_rows_equal(overlap_counts_df, [(1, 2), (2, 2), (3, 3), (4, 3), (5, 0)])


def test_trailing_window_bounds_are_inclusive(spark):
    df = create_small_dataframe(
        spark, enumerate(map(minute, [0, 60, 60, 60.5])), "id int, ts timestamp_ntz"
    )
    assert_rows_equal(
        trailing_counts(df, [], "ts", "id", HOUR, {"n": lit(True)}).drop("ts"),
        [(0, 1), (1, 3), (2, 3), (3, 3)],
    )


def test_activity_after_trigger_counts_distinct_actors(spark):
    starts = [0, 1, 30, 60, 61, 125, 200]
    visits = [(0, 1), (59, 1), (60, 1), (60, 2), (61, None), (121, 1), (124, 2)]
    summary_df = activity_after(
        create_small_dataframe(
            spark,
            [(1, start, minute(start)) for start in starts],
            "key int, id int, start timestamp_ntz",
        ),
        create_small_dataframe(
            spark,
            [(1, minute(offset), actor) for offset, actor in visits],
            "key int, ts timestamp_ntz, who int",
        ),
        by=["key"],
        trigger_id="id",
        start="start",
        ts="ts",
        actor="who",
        span=HOUR,
    )
    expected = []
    for start in starts:
        window_visits = [
            (offset, actor) for offset, actor in visits if start <= offset < start + 60
        ]
        expected.append(
            (
                start,
                len(window_visits),
                len({actor for _, actor in window_visits} - {None}),
                minute(window_visits[0][0]) if window_visits else None,
            )
        )
    assert_rows_equal(summary_df.drop("key", "start"), expected)


def test_gap_equal_to_timeout_does_not_start_new_session(spark):
    views_df = create_small_dataframe(
        spark,
        [(1, minute(offset)) for offset in (55, 65, 75.001)],
        "key int, ts timestamp_ntz",
    )
    segments_df = session_pieces(views_df, ["key"], "ts", timedelta(minutes=10)).select(
        "first_ts", "session_no"
    )
    assert_rows_equal(
        segments_df, [(minute(55), 1), (minute(65), 1), (minute(75.001), 2)]
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [([1], [True, False]), ([1, None], [True, None]), ([], [False, False])],
)
def test_in_subquery_uses_three_valued_logic(spark, values, expected):
    subquery_df = create_small_dataframe(
        spark, [(value,) for value in values], "member bigint"
    )
    match_counts_df = with_match_count(
        spark.range(1, 3), "id", subquery_df, "member", "n"
    )
    assert_rows_equal(
        match_counts_df.select("id", is_in_subquery(col("n"), subquery_df, "member")),
        enumerate(expected, start=1),
    )
