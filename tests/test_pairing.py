"""Tests for time-ordered matching, article similarity and personalized PageRank against reference implementations."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from shelfwise.expected import load_expected_sql
from shelfwise.graph.queries import graph_personalized_pagerank
from shelfwise.ml.queries.recommendations import co_rated_articles
from shelfwise.plans.matching import one_to_one_matching, reviews_before_change
from shelfwise.plans.traffic import trending_articles
from tests.support import assert_matches_sql, assert_rows_equal, write_tables


def minute(offset: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(minutes=offset)


def test_each_review_matches_earliest_unmatched_view(spark, tmp_path):
    rng = random.Random(0)
    reviews, views = (
        [
            (rng.choice([1, 1, rng.randrange(60)]), rng.randrange(40), i)
            for i in range(300)
        ]
        for _ in "rv"
    )
    unmatched_views, expected = sorted(views), []
    for user, ts, review_id in sorted(reviews):
        view = next(
            (view for view in unmatched_views if view[0] == user and view[1] <= ts),
            None,
        )
        unmatched_views = [other for other in unmatched_views if other != view]
        expected.append(
            (user, 7, review_id, view and view[2], "both" if view else "review_only")
        )
    expected += [
        (user, 7, None, view_id, "view_only") for user, _, view_id in unmatched_views
    ]

    def make_rows(events, id_col):
        return [
            {id_col: event_id, "user_id": user, "doc_id": 7, "ts": minute(ts)}
            for user, ts, event_id in events
        ] + [{id_col: -1}]

    input_dir = write_tables(
        tmp_path,
        reviews=make_rows(reviews, "review_id"),
        page_views=make_rows(views, "msg_id"),
    )
    assert_rows_equal(one_to_one_matching(spark, input_dir), expected)


def test_excludes_reviews_at_change_timestamp(spark, tmp_path):
    reviews = [
        {"review_id": i, "doc_id": 1, "ts": minute(ts), "rating": i}
        for i, ts in enumerate([1, 2, 2, 3])
    ]
    changes = [{"change_id": 8, "doc_id": 1, "changed_at": minute(3)}] * 2 + [
        {"change_id": 9, "doc_id": 1}
    ]
    result_df = reviews_before_change(
        spark, write_tables(tmp_path, reviews=reviews, article_changes=changes), k=2
    )
    assert_rows_equal(
        result_df, [(8, 1, 1, 2, 2), (8, 1, 2, 1, 1), (9, 1, 0, None, None)]
    )


def test_window_duration_need_not_be_a_multiple_of_slide(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, page_views=[{"ts": minute(ts), "doc_id": 1} for ts in (-0.5, 0, 1)]
    )
    expected = [(minute(-2), minute(1), 1, 1, 0, 2), (minute(0), minute(3), 1, 1, 0, 2)]
    assert_rows_equal(
        trending_articles(spark, input_dir, window_minutes=3, slide_minutes=2), expected
    )
    with pytest.raises(ValueError):
        trending_articles(spark, input_dir, window_minutes=2, slide_minutes=3)


def test_co_rated_articles_matches_sql_on_skewed_ratings(spark, tmp_path):
    rng = random.Random(1)
    pairs = [
        (user, doc)
        for user in range(150)
        for doc in range(80)
        if doc < 2 or rng.random() < 0.9 / (1 + user) ** 1.5
    ]
    reviews = [
        {"review_id": i, "user_id": user, "doc_id": doc, "rating": rng.randint(1, 5)}
        for i, (user, doc) in enumerate(pairs)
    ]
    input_dir = write_tables(tmp_path, reviews=reviews)
    assert_matches_sql(
        co_rated_articles(spark, input_dir),
        input_dir,
        load_expected_sql("co_rated_articles"),
    )


def test_personalized_pagerank(spark, tmp_path):
    adjacency = {1: [1, 2, 3], 2: [4], 4: [5], 5: [6], 7: [1]}
    edges = [
        {"src": src, "dst": dst}
        for src, neighbours in adjacency.items()
        for dst in neighbours
    ] + [{"src": 1, "dst": 2}, {"src": 9}]
    expected = []
    for source in (1, 3):
        ranks = {source: 1.0}
        for _ in range(3):
            ranks, previous_ranks = defaultdict(float, {source: 0.15}), ranks
            for src, rank in previous_ranks.items():
                for dst in adjacency.get(src, []):
                    ranks[dst] += 0.85 * rank / len(adjacency[src])
        expected += [
            (source, vertex, ranks[vertex] / sum(ranks.values()))
            for vertex in range(1, 8)
        ]
    input_dir = write_tables(tmp_path, follow_edges=edges)
    assert_rows_equal(
        graph_personalized_pagerank(spark, input_dir, sources=(1, 3, 9), iterations=3),
        expected,
    )
