"""Cosine similarity of articles with many readers is exact and does not shuffle a row per pair and reader."""

import numpy as np

from shelfwise.ml import cosine
from shelfwise.session import create_small_dataframe
from shelfwise.workspace import materialize
from tests.support import assert_rows_equal, measure_shuffle_rows


def assert_cosine_neighbours(spark, n_articles, n_readers):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 6, (n_articles, n_readers)) * (
        rng.random((n_articles, n_readers)) < 0.3
    )
    rows = [
        (int(user), int(doc), int(matrix[doc, user]))
        for doc, user in zip(*np.nonzero(matrix), strict=True)
    ]
    ratings = materialize(
        create_small_dataframe(
            spark, rows, "user_id bigint, doc_id bigint, rating int"
        ),
        "ratings",
    )
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    overlap = np.sign(matrix) @ np.sign(matrix).T
    cosines = normalized @ normalized.T - 2 * np.eye(n_articles)
    nearest = enumerate(np.argsort(-cosines.round(9), kind="stable")[:, :3].tolist())
    expected = [
        (a, rank, b, cosines[a, b], overlap[a, b])
        for a, row in nearest
        for rank, b in enumerate(row, 1)
    ]
    assert_rows_equal(cosine.top_k_similar_articles(ratings, 3, 0.1), expected)


def test_ratings_are_not_shuffled_once_per_pair(spark, without_broadcast):
    n_pairs, avg_readers = 300 * 299 // 2, 60
    assert (
        measure_shuffle_rows(spark, lambda: assert_cosine_neighbours(spark, 300, 200))
        < n_pairs * avg_readers / 2
    )


def test_neighbours_are_independent_of_block_size(spark, monkeypatch):
    monkeypatch.setattr(cosine, "RATINGS_PER_BLOCK", 100)
    monkeypatch.setattr(cosine, "LOOKUPS_AT_A_TIME", 50)
    assert_cosine_neighbours(spark, 40, 50)
