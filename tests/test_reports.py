"""Tests for the traffic, history and matching reports, with hand-computed results for ties, nulls and boundaries."""

import math
from datetime import date, datetime, timedelta

import pytest

from shelfwise.plans import histories, matching, traffic
from tests.support import assert_rows_equal, write_tables

HOUR = 3600


def at(seconds):
    """Return the timestamp `seconds` after midnight on 2024-03-10, or None if `seconds` is None."""
    return (
        None if seconds is None else datetime(2024, 3, 10) + timedelta(seconds=seconds)
    )


def make_event(seconds=0, user=1, doc=1, **extra_cols):
    return {"ts": at(seconds), "user_id": user, "doc_id": doc, **extra_cols}


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a report and asserts its output. View and review IDs are assigned from 1."""

    def run(query, expected, views=(), reviews=(), **tables):
        tables["page_views"] = [
            {"msg_id": msg_id, **view} for msg_id, view in enumerate(views, 1)
        ]
        tables["reviews"] = [
            {"review_id": review_id, **review}
            for review_id, review in enumerate(reviews, 1)
        ]
        assert_rows_equal(query(spark, write_tables(tmp_path, **tables)), expected)

    return run


def test_activity_summary_skips_null_urls_and_statuses(check):
    views = [
        make_event(0, status=500),
        make_event(0, url="b", status=200),
        make_event(0, url="a"),
        make_event(23 * HOUR, status=200),
    ]
    views += [
        make_event(HOUR, user=2),
        make_event(None, url="z"),
        make_event(user=None),
    ]
    expected = [
        (1, 4, "b", "a", [200, 500], False, True, 2**23 + 1),
        (2, 1, None, None, [], None, None, 2),
    ]
    check(histories.reader_activity_summary, expected, views)


def test_window_offsets_keep_nulls_and_fills_ignore_nulls(check):
    views = [
        make_event(0, doc=None),
        make_event(0, doc=7),
        make_event(1.0009, doc=None),
        make_event(3, doc=8),
        make_event(1, user=2, doc=9),
    ]
    expected = [
        (1, 1, None, 7, None, None, 7, 8),
        (2, 1, None, None, 0, 7, 7, 8),
        (3, 1, 7, 8, 1000, 7, 8, 8),
        (4, 1, None, None, 1999, 8, 8, 8),
        (5, 2, None, None, None, 9, 9, None),
    ]
    check(histories.window_offsets_and_fill, expected, views)


def test_trailing_hour_includes_both_bounds_and_crosses_midnight(check):
    views = [
        make_event(-1800, status=400),
        make_event(1800, status=399),
        make_event(1800),
        make_event(1800.000001, status=503),
    ]
    check(
        histories.trailing_hour_totals,
        [(1, 1, 1, 1), (2, 1, 3, 1), (3, 1, 3, 1), (4, 1, 3, 1)],
        views,
    )


def test_moving_average_ignores_invalid_dwell_times(check):
    views = [
        make_event(0, dwell=dwell) for dwell in (10, -1, math.inf, math.nan, None, 0, 4)
    ]
    check(
        histories.exponential_moving_average,
        [(1, 1, 10), (6, 1, 7 / 1.7), (7, 1, 8.9 / 2.19)],
        views,
    )


def test_gap_of_exactly_ten_minutes_continues_session(check):
    views = [
        make_event(1200.000001, url="c"),
        make_event(0),
        make_event(0, url="a"),
        make_event(600, url="b"),
    ]
    last_ts = at(1200.000001)
    check(
        histories.visit_sessions,
        [(1, 1, at(0), at(600), 3, None, "b"), (1, 2, last_ts, last_ts, 1, "c", "c")],
        views,
    )


def test_trend_slope_is_zero_for_identical_timestamps(check):
    reviews = [
        make_event(0, rating=1),
        make_event(12 * HOUR, rating=4),
        make_event(24 * HOUR, rating=4),
        make_event(-HOUR, rating=6),
    ]
    reviews += [make_event(5, user=2, rating=2), make_event(5, user=2, rating=5)]
    expected = [
        (1, 1, 3, 3, 1.5),
        (2, 1, 3, 3, 3),
        (3, 1, 3, 3, 4.5),
        (5, 2, 2, 0, 3.5),
        (6, 2, 2, 0, 3.5),
    ]
    check(histories.group_trend_fit, expected, reviews=reviews)


def test_latest_rating_is_selected_by_timestamp_then_id(check):
    reviews = [
        make_event(9, rating=1),
        make_event(9),
        make_event(None, rating=3),
        make_event(None, doc=2, rating=9),
        make_event(user=None),
    ]
    check(
        matching.latest_rating_per_pair,
        [(1, 1, 2, at(9), None, 3), (1, 2, 4, None, 9, 1)],
        reviews=reviews,
    )


def test_reconciliation_matches_null_join_keys(check):
    views = [make_event(5, None, None), make_event(None, None, None), make_event(1)]
    reviews = [make_event(7, None, None), make_event(None, 2)]
    expected = [
        (None, None, 2, 1, "both", at(5), at(7)),
        (1, 1, 1, 0, "views_only", at(1), None),
        (2, 1, 0, 1, "reviews_only", None, None),
    ]
    check(matching.outer_join_reconcile, expected, views, reviews)


def test_only_multiset_operations_count_duplicates(check):
    views = [make_event(user=None)] * 3 + [make_event(user=None, doc=2)] * 2
    reviews = [make_event(user=None)] * 2 + [make_event(user=5)]
    counts = {
        "union_all": 7,
        "union": 2,
        "intersect_all": 2,
        "intersect": 1,
        "except_all": 3,
        "except": 1,
    }
    expected = [(name, None, n) for name, n in counts.items()] + [
        ("union_all", 5, 1),
        ("union", 5, 1),
    ]
    check(matching.set_operations, expected, views, reviews)


def test_range_join_excludes_upper_bound(check):
    change_offsets = [(1, 0), (1, 0), (2, HOUR), (3, 2 * HOUR), (4, None)]
    changes = [
        {"change_id": key, "doc_id": 1, "changed_at": at(seconds)}
        for key, seconds in change_offsets
    ]
    views = [
        make_event(-0.000001),
        make_event(0),
        make_event(5),
        make_event(9, user=None),
        make_event(HOUR, user=2),
        make_event(5, doc=2),
    ]
    expected = [(1, 1, 3, 1, at(0)), (2, 1, 1, 1, at(HOUR)), (3, 1, 0, 0, None)]
    check(
        matching.range_join_views_after_change, expected, views, article_changes=changes
    )


def test_adjacent_intervals_do_not_overlap(check):
    views = [
        make_event(0, dwell=10.0004),
        make_event(10, dwell=5),
        make_event(9.999, dwell=0.002),
        make_event(3, dwell=0.0009),
    ]
    views += [make_event(0, doc=2, dwell=86400), make_event(0, doc=2, dwell=86401)]
    expected = [
        (1, 1, at(10), 1),
        (2, 1, at(15), 1),
        (3, 1, at(10.001), 2),
        (5, 2, at(86400), 0),
    ]
    check(matching.interval_overlap_counts, expected, views)


def test_cube_distinguishes_null_values_from_subtotals(check):
    views = [
        make_event(0, status=200, in_test=True),
        make_event(1, status=None),
        make_event(2, user=None, status=None),
    ]
    expected = [
        (grouping_bits + status_bit, day, None, *totals)
        for grouping_bits, day in (
            (0, date(2024, 3, 10)),
            (2, date(2024, 3, 10)),
            (4, None),
            (6, None),
        )
        for status_bit, *totals in (
            (0, 200, 1, 1, 1),
            (0, None, 2, 0, 1),
            (1, None, 3, 1, 1),
        )
    ]
    check(traffic.traffic_cube, expected, views)


def test_crosstab_counts_every_view(check):
    views = [
        make_event(2 * HOUR, status=200),
        make_event(26 * HOUR, status=418),
        make_event(3 * HOUR - 1),
        make_event(None, status=503),
    ]
    check(
        traffic.status_crosstab,
        [(2, 1, 0, 0, 0, 0, 0, 2), (None, 0, 0, 0, 0, 0, 1, 0)],
        views,
    )


def test_percentiles_interpolate_and_mode_ties_use_lowest_value(check):
    views = [
        make_event(dwell=dwell)
        for dwell in (0, 1, 1, 2, 3, 4, 5, 5, 10, 20, -1, math.inf, math.nan)
    ]
    views += [make_event(status=200, dwell=7), make_event(status=404)]
    check(
        traffic.exact_percentiles,
        [(None, 10, 3.5, 11, 19.1, 10, 1), (200, 1, 7, 7, 7, 7, 7)],
        views,
    )


def test_hourly_resampling_forward_fills_dwell_time(check):
    dwells = [(HOUR - 1, None), (HOUR, 2), (HOUR + 1, 4), (3 * HOUR, -5)]
    views = [
        make_event(seconds, zip_code=9, dwell=dwell) for seconds, dwell in dwells
    ] + [make_event(5 * HOUR, dwell=1)]
    hourly_stats = [(1, None, None), (2, 3, 3), (0, None, 3), (1, None, 3)]
    check(
        traffic.resample_hourly,
        [(9, at(hour * HOUR), *values) for hour, values in enumerate(hourly_stats)],
        views,
    )
