"""Compare each query with its reference SQL, if it has one, on tables with hot keys and edge-case rows.

Broadcast joins are disabled so that the tests exercise the plans used for large tables.
"""

import pytest

from shelfwise.expected import load_expected_sql, has_expected_sql
from shelfwise.registry import find_queries
from tests.support import assert_matches_sql

QUERIES = {
    name: query for name, query in find_queries().items() if has_expected_sql(name)
}
# These queries must return rows even for empty input, or include a step that could fail on it.
EMPTY_INPUT_SENSITIVE_QUERIES = (
    "search_job_end_to_end",
    "column_profile",
    "custom_aggregate_grouping_sets",
    "brand_size_revenue",
    "small_quantity_revenue",
    "correlation_matrix",
    "kernel_density",
    "multiclass_metrics",
    "multilabel_metrics",
    "regression_metrics",
    "partition_overwrite",
    "partition_upkeep",
    "audited_table_load",
    "conditional_overwrite",
    "topic_offset_replay",
    "stream_word_count_seeded",
    "stream_page_counts",
    "table_column_changes",
    "article_version_history",
    "article_merge_changes",
    "rolling_rating_totals",
    "user_aggregate_price_frontier",
    "user_window_trimmed_mean",
    "stream_stalled_feed",
)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_expected_sql(spark, awkward_dir, without_broadcast, name):
    result = QUERIES[name](spark, awkward_dir).toArrow()
    assert len(result), "two empty results would agree whatever the query does"
    assert_matches_sql(result, awkward_dir, load_expected_sql(name))


@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_QUERIES)
def test_query_matches_expected_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), empty_dir, load_expected_sql(name)
    )
