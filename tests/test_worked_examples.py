"""Tests for graph, search, ML and streaming queries on small inputs with hand-computed expected results."""

import math
from datetime import datetime, timedelta

from shelfwise.graph import queries as graph
from shelfwise.ml.queries import analysis, evaluation, text
from shelfwise.search import queries as search
from shelfwise.streaming import queries as streaming
from shelfwise.warehouse import queries as warehouse

LEXICON = [{"word": "the", "is_stop": True}, {"word": "cat", "is_stop": False}]


def at(seconds):
    return (
        None if seconds is None else datetime(2024, 3, 10) + timedelta(seconds=seconds)
    )


def make_records(columns: str, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def articles(*texts):
    return make_records("doc_id text", *enumerate(texts, 1))


def make_arrival_event(seconds, **fields):
    return {"arrived_at": at(seconds), "ts": at(seconds), **fields}


def test_pagerank_drops_vertices_without_incoming_edges(check):
    edges = make_records("src dst", (1, 2), (1, 2), (2, 2), (3, 4), (5, None))
    check(graph.graph_pagerank, [(2, 1 + 0.85**10)], follow_edges=edges)


def test_counts_only_strictly_older_followers_with_valid_age(check):
    readers = make_records(
        "user_id age", (1, 0), (2, 30), (3, 120), (4, 121), (5, 30), (6, None)
    )
    edges = make_records(
        "src dst", (2, 1), (2, 1), (3, 1), (4, 1), (6, 1), (9, 1), (5, 2), (1, 2)
    )
    check(
        graph.graph_older_followers,
        [(1, 0, 3, 60)],
        follow_edges=edges,
        readers=readers,
    )


def test_label_propagation_swaps_labels_on_isolated_edge_and_counts_self_loop_twice(
    check,
):
    edges = make_records("src dst", (1, 2), (8, 8), (7, 8), (3, None))
    check(
        graph.graph_label_propagation,
        [(1, 2), (2, 1), (7, 8), (8, 8)],
        follow_edges=edges,
    )


def test_triangle_counts_ignore_self_loops_duplicate_edges_and_direction(check):
    edges = make_records(
        "src dst",
        (1, 2),
        (2, 1),
        (2, 3),
        (1, 3),
        (4, 2),
        (4, 3),
        (3, 3),
        (5, 5),
        (6, None),
    )
    check(
        graph.graph_triangle_counts,
        [(1, 1), (2, 2), (3, 2), (4, 1), (5, 0)],
        follow_edges=edges,
    )


def test_transitive_closure_includes_self_pairs_only_for_cycles(check):
    readers = make_records(
        "user_id invited_by", (1, 2), (2, 1), (3, 2), (4, 9), (5, None)
    )
    expected = [
        (1, 2, 1),
        (2, 1, 1),
        (1, 1, 2),
        (2, 2, 2),
        (2, 3, 1),
        (1, 3, 2),
        (9, 4, 1),
    ]
    check(graph.graph_transitive_closure, expected, readers=readers)


def test_relevance_load_assigns_first_matching_validation_status(check):
    tables = {
        "qrels": make_records(
            "doc_id query_id", (1, 1), (1, 1), (None, 9), (None, 9), (9, 9), (1, 9)
        ),
        "search_queries": [{"query_id": 1}],
    }
    expected = [
        (1, 1, 2, "ok"),
        (None, 9, 2, "null_id"),
        (9, 9, 1, "unknown_article"),
        (1, 9, 1, "unknown_query"),
    ]
    check(search.search_relevance_load, expected, articles=articles(None), **tables)


def test_review_delete_update_skips_null_ratings_and_null_user_ids(check):
    rows = [
        (1, 1, 0, "a"),
        (2, 1, 6, "b"),
        (3, 1, None, "c"),
        (4, 9, 5, "d"),
        (5, None, 1, "e"),
    ]
    reviews = make_records("review_id user_id rating text", *rows)
    expected = [
        (3, 1, None, None, "c"),
        (4, None, None, 5, None),
        (5, None, None, 1, "e"),
    ]
    check(
        warehouse.review_delete_update,
        expected,
        reviews=reviews,
        readers=[{"user_id": 1}],
    )


def test_vocabulary_is_indexed_by_frequency_then_term(check):
    counts = [
        (1, "z", 0, 2),
        (2, "z", 0, 1),
        (1, "a", 1, 1),
        (2, "a", 1, 1),
        (1, "b", 2, 1),
        (2, "b", 2, 1),
    ]
    expected = [(*row, row[-1] * math.log(4 / 3)) for row in counts]
    check(
        text.tf_idf_weights,
        expected,
        articles=articles("z z b a the", "z a b the y y y y", None),
        lexicon=LEXICON,
    )


def test_itemset_support_counts_empty_baskets_and_min_support_is_inclusive(check):
    baskets = [["b", "a", "a", None], ["a", "b"], ["a", "A"], None, *[[]] * 7]
    expected = [(["a"], 1, 3, 0.3), (["b"], 1, 2, 0.2), (["a", "b"], 2, 2, 0.2)]
    check(
        analysis.frequent_itemsets,
        expected,
        readers=make_records("user_id interests", *enumerate(baskets)),
    )


def test_tied_scores_produce_single_curve_point(check):
    scores_and_labels = [(3, 1), (2, 1), (2, 0), (1, 0), (math.nan, 1), (5, 2)]
    points = [
        {"features": [0, 0, 0, score], "label": label}
        for score, label in scores_and_labels
    ]
    curve = [
        (3, 1, 0, 1, 0.5, 0, 2 / 3),
        (2, 2, 1, 2 / 3, 1, 0.5, 0.8),
        (1, 2, 2, 0.5, 1, 1, 2 / 3),
    ]
    check(
        evaluation.binary_score_curves,
        [(*point, 0.875) for point in curve],
        labeled_points=points,
    )


def test_counts_word_in_both_sliding_windows_regardless_of_lateness(check):
    reviews = [
        make_arrival_event(5, text="a "),
        make_arrival_event(9000, ts=at(4.999), text="a"),
        make_arrival_event(7, ts=None, text="a"),
    ]
    counts = [(-5, "a", 1), (0, "a", 2), (5, "a", 1), (0, "", 1), (5, "", 1)]
    expected = [(at(start), at(start + 10), word, n) for start, word, n in counts]
    check(streaming.stream_word_windows, expected, reviews=reviews)


def test_late_event_merges_word_sessions(check):
    reviews = [make_arrival_event(seconds, text="a") for seconds in (0, 20, 30.001)] + [
        make_arrival_event(900, ts=at(10), text="a a")
    ]
    expected = [
        ("a", at(0), at(30), 30_000, 4),
        ("a", at(30.001), at(40.001), 10_000, 1),
    ]
    check(streaming.stream_word_sessions, expected, reviews=reviews)


def test_sentiment_ranking_breaks_ties_by_code_point(check):
    lexicon = make_records(
        "word sentiment", ("good", 2), ("fine", 1), ("bad", -3), ("the", None)
    )
    reviews = [
        make_arrival_event(0, text="good fine Good the"),
        make_arrival_event(4.999, text="fine bad"),
        make_arrival_event(5, text="bad"),
    ]
    ranked = [
        (0, 1, "fine", 2, 2),
        (0, 2, "good", 1, 2),
        (0, 3, "bad", 1, -3),
        (5, 1, "bad", 1, -3),
    ]
    expected = [(at(start), *rest) for start, *rest in ranked]
    check(streaming.stream_happiest_words, expected, reviews=reviews, lexicon=lexicon)


def test_error_rate_of_exactly_five_percent_does_not_alert(check):
    responses = [(1, 200)] * 19 + [(1, 301), (1, None), (2, 500), (None, 500)]
    views = [
        make_arrival_event(0, zip_code=zip_code, status=status)
        for zip_code, status in responses
    ]
    rates = [(1, 20, 1, 0.05, False), (2, 1, 1, 1, True)]
    expected = [(at(start), *rate) for start in range(-28, 1, 2) for rate in rates]
    check(streaming.stream_error_rate_by_zip, expected, page_views=views)


def test_counts_active_users_once_per_window(check):
    views = [
        make_arrival_event(0, user_id=1),
        make_arrival_event(0.5, user_id=1),
        make_arrival_event(1, user_id=2),
        make_arrival_event(1),
    ]
    expected = [(at(-14), 1, 1), *((at(start), 2, 1) for start in range(-12, 1, 2))]
    check(
        streaming.stream_active_users,
        expected,
        page_views=views,
        readers=[{"user_id": 1}],
    )


def test_review_joins_views_from_preceding_ten_minutes(check):
    join_keys = {"user_id": 1, "doc_id": 2}
    views = [
        make_arrival_event(seconds, msg_id=msg_id, **join_keys)
        for msg_id, seconds in enumerate((-0.001, 0, 600, 600.001))
    ]
    reviews = [
        make_arrival_event(600, review_id=1, **join_keys),
        make_arrival_event(600, review_id=2, doc_id=2),
    ]
    reviews += [make_arrival_event(4201, ts=at(600), review_id=3, **join_keys)]
    expected = [(1, 1, 1, 2, 600_000), (1, 2, 1, 2, 0), (2, None, None, 2, None)]
    check(
        streaming.stream_view_review_join, expected, page_views=views, reviews=reviews
    )


def test_gap_of_exactly_ten_seconds_extends_session(check):
    views = [
        make_arrival_event(0, user_id=1, doc_id=5),
        make_arrival_event(10, ts=at(-50), user_id=1, doc_id=5),
        make_arrival_event(15),
    ]
    views += [make_arrival_event(20.001, ts=None, user_id=1)]
    expected = [
        (1, at(0), at(10), 2, at(-50), at(0), 1),
        (1, at(20.001), at(20.001), 1, None, None, 0),
    ]
    check(streaming.stream_reader_sessions, expected, page_views=views)
