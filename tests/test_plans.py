"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from shelfwise.plans import histories, matching, traffic
from shelfwise.plans.sales import revenue
from shelfwise.search import queries as search
from shelfwise.sources.tables import read_table
from tests.support import physical_plan


@pytest.mark.parametrize(
    "query",
    [
        histories.rolling_statistics,
        matching.asof_join_reviews_views,
        traffic.window_rankings,
    ],
)
def test_windows_run_per_block_or_over_block_summaries(spark, data_dir, query):
    windows = re.findall(r"- Window .*", physical_plan(query(spark, data_dir)))
    assert windows and all("_block" in window for window in windows)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = physical_plan(traffic.top_articles_per_zip(spark, data_dir))
    assert (
        "IsNotNull(zip_code)" in plan
        and "ReadSchema: struct<doc_id:bigint,zip_code:int>" in plan
    )


@pytest.mark.parametrize(
    "query", [matching.skewed_join_totals, revenue.promotion_share]
)
def test_skewed_join_is_salted_only_when_not_broadcast(
    spark, awkward_dir, request, query
):
    assert "_salt" not in physical_plan(query(spark, awkward_dir))
    request.getfixturevalue("without_broadcast")
    plan = physical_plan(query(spark, awkward_dir))
    assert "_salt" in plan and "Broadcast" not in plan


def test_null_aware_membership_avoids_nested_loop_join(
    spark, data_dir, without_broadcast
):
    assert not re.search(
        "NestedLoop|Cartesian|Broadcast",
        physical_plan(matching.null_aware_membership(spark, data_dir)),
    )
