"""Mean article vectors are exact and shuffle far less data than one vector per posting."""

import numpy as np

from shelfwise.ml.embeddings import article_vectors
from shelfwise.session import create_small_dataframe
from tests.support import assert_rows_equal, measure_shuffle_bytes

POSTINGS = "doc_id bigint, term string, tf bigint"
VECTORS = "term string, vector array<double>"


def test_vectors_are_shuffled_per_block_not_per_article(spark, without_broadcast):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(40, 100))
    counts = rng.poisson(0.2, size=(5000, 40))
    counts[:, 0] += 1
    rows = [
        (int(doc), f"t{term}", int(counts[doc, term]))
        for doc, term in zip(*np.nonzero(counts), strict=True)
    ]
    vectors = create_small_dataframe(
        spark, [(f"t{i}", vector) for i, vector in enumerate(matrix.tolist())], VECTORS
    )
    means = article_vectors(
        create_small_dataframe(spark, rows, POSTINGS).repartition(4),
        vectors.repartition(2),
    )
    expected = counts @ matrix / counts.sum(axis=1, keepdims=True)
    assert (
        measure_shuffle_bytes(
            spark, lambda: assert_rows_equal(means, enumerate(expected.tolist()))
        )
        < 0.75 * expected.nbytes
    )


def test_null_and_duplicate_keys_follow_join_semantics(spark):
    vectors = create_small_dataframe(
        spark, [("a", [1.0]), ("a", [3.0]), ("b", [8.0]), (None, [9.0])], VECTORS
    )
    postings = create_small_dataframe(
        spark,
        [(None, "a", 1), (None, "b", 1), (1, None, 1), (2, "b", 1), (2, "b", 2)],
        POSTINGS,
    )
    assert_rows_equal(article_vectors(postings, vectors), [(None, [4.0]), (2, [8.0])])
    assert_rows_equal(article_vectors(postings, vectors.limit(0)), [])
