"""Tests that similarity searches return correct results and scale subquadratically with input size."""

import numpy as np
import pytest

from shelfwise.ml import cosine, similarity
from shelfwise.ml.inner_product import top_k_inner_product
from shelfwise.session import create_small_dataframe
from shelfwise.workspace import Scratch, materialize
from tests.support import assert_rows_equal, collect_rows, to_sorted_pandas


def vectors(spark, id_col, matrix):
    return materialize(
        create_small_dataframe(
            spark, enumerate(matrix.tolist()), f"{id_col} bigint, factors array<double>"
        ),
        id_col,
    )


def test_scored_fraction_decreases_with_input_size_even_for_unit_vectors(spark):
    rng = np.random.default_rng(1)
    scored_fractions = []
    queries = np.vstack((rng.normal(size=(200, 5)), np.zeros(5)))
    for n_candidates in (1000, 16_000):
        candidates = rng.normal(size=(n_candidates, 5))
        candidates = np.vstack(
            (
                candidates / np.linalg.norm(candidates, axis=1, keepdims=True),
                np.zeros(5),
            )
        )
        result = top_k_inner_product(
            vectors(spark, "seeker", queries),
            vectors(spark, "candidate", candidates),
            3,
            50,
        )
        top_k = to_sorted_pandas(result.best, "seeker", "rank")
        np.testing.assert_allclose(
            top_k.score, -np.sort(-queries @ candidates.T)[:, :3].ravel()
        )
        np.testing.assert_allclose(
            top_k.score,
            (queries[top_k.seeker] * candidates[top_k.candidate]).sum(axis=1),
        )
        scored_fractions.append(result.share_scored)
    assert scored_fractions[1] < scored_fractions[0] / 4 and scored_fractions[1] < 0.1


def test_prunes_low_norm_candidates(spark):
    rng = np.random.default_rng(3)
    queries = rng.normal(size=(50, 10))
    candidates = rng.normal(size=(8000, 10)) * rng.lognormal(size=(8000, 1))
    result = top_k_inner_product(
        vectors(spark, "seeker", queries),
        vectors(spark, "candidate", candidates),
        3,
        50,
    )
    top_k = to_sorted_pandas(result.best, "seeker", "rank")
    assert top_k.candidate.tolist() == [
        *np.argsort(-queries @ candidates.T)[:, :3].flat
    ]
    assert result.share_scored < 0.1


def test_empty_candidates_return_no_matches(spark):
    result = top_k_inner_product(
        vectors(spark, "seeker", np.eye(2)),
        vectors(spark, "candidate", np.zeros((0, 2))),
        3,
    )
    assert result.best.isEmpty() and result.share_scored == 0


def make_word_sets(spark, n):
    """Return sets sharing many words, plus near-duplicate ID pairs. Every tenth set is an edit of the previous one."""
    rng, sets = np.random.default_rng(n), []
    for i in range(n):
        random_words = {f"w{word}" for word in (20_000 ** rng.random(120)).astype(int)}
        copied_words = (
            {word for word in sorted(sets[-1]) if rng.random() < 0.7}
            if i % 10 == 9
            else None
        )
        sets.append(
            copied_words | {f"new{i}x{word}" for word in range(20)}
            if copied_words
            else random_words
        )
    sets_df = create_small_dataframe(
        spark, enumerate(map(sorted, sets)), "id bigint, members array<string>"
    )
    return materialize(sets_df, "sets"), {(i - 1, i) for i in range(9, n, 10)}


def test_candidate_pair_count_scales_linearly(spark):
    counts = []
    for n in (500, 5000):
        sets_df, expected_pairs = make_word_sets(spark, n)
        pairs = collect_rows(similarity.candidate_pairs(sets_df, 0.6))
        assert len(pairs) == len(set(pairs)) and len(
            expected_pairs.intersection(pairs)
        ) > 0.95 * len(expected_pairs)
        counts.append(len(pairs))
    assert counts[1] / counts[0] == pytest.approx(10, rel=0.2)


def test_bucket_splitting_preserves_similar_pairs_and_near_duplicate_groups(spark):
    sets_df, expected_pairs = make_word_sets(spark, 300)
    near_duplicates = [
        (i, [*"abcdefghijklmnopqrst", str(i)]) for i in range(1000, 1040)
    ]
    combined_df = sets_df.union(
        create_small_dataframe(
            spark, near_duplicates, "id bigint, members array<string>"
        )
    )
    pairs = collect_rows(
        similarity.similar_pairs(
            combined_df, 0.6, rows_per_band=1, bucket_sets=30
        ).select("id_a", "id_b")
    )
    assert len(pairs) == len(set(pairs)) and len(
        expected_pairs.intersection(pairs)
    ) >= 0.9 * len(expected_pairs)
    assert sum(id_a >= 1000 for id_a, _ in pairs) == 40 * 39 // 2


def make_skewed_ratings(spark, n_articles):
    """Build ratings where two heavy users rate every third article and each article gets up to two other raters."""
    rng = np.random.default_rng(2)
    matrix = np.zeros((n_articles, n_articles), np.int8)
    matrix[::3, :2] = rng.integers(1, 6, size=(n_articles // 3, 2))
    for _ in range(2):
        matrix[np.arange(n_articles), rng.integers(2, n_articles, n_articles)] = (
            rng.integers(1, 6, n_articles)
        )
    rows = [
        (int(user), int(doc), int(matrix[doc, user]))
        for doc, user in zip(*np.nonzero(matrix), strict=True)
    ]
    return (
        materialize(
            create_small_dataframe(
                spark, rows, "user_id bigint, doc_id bigint, rating int"
            ),
            "ratings",
        ),
        matrix,
    )


def test_cosine_search_scales_linearly_and_is_exact_on_skewed_ratings(spark):
    (small_df, matrix), (large_df, _) = make_skewed_ratings(
        spark, 900
    ), make_skewed_ratings(spark, 4500)
    with Scratch(spark, "pairs") as scratch:
        n_pairs_small, n_pairs_large = (
            cosine.candidate_pairs(df, 2, 0.1, scratch).count()
            for df in (small_df, large_df)
        )
    assert n_pairs_large < 6 * n_pairs_small

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = np.round(unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors)), 9)
    nearest = np.argsort(-cosines, kind="stable")[:, :2].tolist()
    expected = [
        (a, rank, b)
        for a, row in enumerate(nearest)
        for rank, b in enumerate(row, 1)
        if cosines[a, b] >= 0.1
    ]
    assert_rows_equal(
        cosine.top_k_similar_articles(small_df, 2, 0.1).select(
            "doc_id", "rank", "neighbour_id"
        ),
        expected,
    )
