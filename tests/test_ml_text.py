"""Tests for text similarity, embeddings, topic modelling and classification of articles."""

import itertools

import numpy as np
import pytest
from shelfwise.ml.embeddings import article_vectors, nearest_terms
from shelfwise.ml.queries import text
from shelfwise.ml.similarity import similar_pairs
from shelfwise.session import create_small_dataframe
from tests.support import (
    assert_rows_equal,
    read_published_table,
    collect_rows,
    select,
    to_sorted_pandas,
    write_tables,
)


def test_similar_pairs_includes_all_duplicate_sets(spark):
    sets = {i: list("abcdefghij") for i in range(40)} | {
        -1: list("abcdefghiZ"),
        2**40: list("Zihgfedcbaa"),
    }
    sets |= {100: list("xyz"), 101: [], 102: []}
    expected = [
        (a, b, 1 - len(set(sets[a]) & set(sets[b])) / len(set(sets[a]) | set(sets[b])))
        for a, b in itertools.combinations(sorted(sets), 2)
        if set(sets[a]) & set(sets[b])
    ]
    assert_rows_equal(
        similar_pairs(
            create_small_dataframe(
                spark, sets.items(), "id bigint, members array<string>"
            ),
            0.6,
        ),
        expected,
    )


def test_articles_with_the_same_frequent_terms_get_the_same_vector(spark, tmp_path):
    texts = ["red fox " * 5, "The fox, RED; rare", "lone " * 5, "rare", None]
    articles = [{"doc_id": doc_id, "text": body} for doc_id, body in enumerate(texts)]
    input_dir = write_tables(
        tmp_path, articles=articles, lexicon=[{"word": "the", "is_stop": True}]
    )
    vectors = dict(collect_rows(text.article_mean_vectors(spark, input_dir)))
    assert vectors.keys() == {0, 1, 2} and any(vectors[2])
    assert vectors[0] == pytest.approx(vectors[1]) and vectors[0] != pytest.approx(
        vectors[2]
    )


def test_vector_lookups(spark):
    vectors_df = create_small_dataframe(
        spark,
        [("a", [1.0, 0.0]), ("b", [2.0, 2.0]), ("c", [-1.0, 0.0])],
        "term string, vector array<double>",
    )
    assert_rows_equal(nearest_terms(vectors_df, "a", k=1), [("b", 0.5**0.5)])
    assert_rows_equal(nearest_terms(vectors_df, "unknown"), [])
    postings_df = create_small_dataframe(
        spark,
        [(1, "a", 3), (1, "b", 1), (1, "unknown", 9)],
        "doc_id bigint, term string, tf bigint",
    )
    assert_rows_equal(article_vectors(postings_df, vectors_df), [(1, [1.25, 0.5])])


def test_dominant_topics_align_with_categories(spark, data_dir):
    doc_topics = to_sorted_pandas(
        text.article_topics(spark, data_dir), "doc_id", "topic"
    )
    categories = dict(select(data_dir, "SELECT doc_id, category FROM articles"))
    assert (
        len(doc_topics) == 10 * len(categories)
        and (doc_topics.top_terms.map(len) == 3).all()
    )
    np.testing.assert_allclose(doc_topics.groupby("doc_id").share.sum(), 1.0)
    dominant_topics = doc_topics.loc[doc_topics.groupby("doc_id").share.idxmax()]
    topic_category_counts = dominant_topics.groupby(
        ["topic", dominant_topics.doc_id.map(categories)]
    ).size()
    majority_baseline = topic_category_counts.groupby(level=1).sum().max()
    assert topic_category_counts.groupby(level=0).max().sum() > 1.5 * majority_baseline


def test_text_classifier_ranks_featured_articles_higher(spark, data_dir, tmp_path):
    result = to_sorted_pandas(
        text.text_classifier_cross_validated(spark, data_dir, str(tmp_path)), "doc_id"
    )
    unseen_docs_sql = "SELECT doc_id FROM articles WHERE (featured IN (0, 1) AND doc_id % 10 < 7) IS NOT TRUE ORDER BY doc_id"
    assert [(doc_id,) for doc_id in result.doc_id] == select(data_dir, unseen_docs_sql)
    assert (result.prediction == (result.probability > 0.5)).all()
    pos_scores, neg_scores = (
        result.probability[result.featured == label].to_numpy() for label in (1, 0)
    )
    assert (pos_scores[:, None] > neg_scores).mean() >= (
        0.8 if len(pos_scores) + len(neg_scores) >= 2000 else 0.6
    )
    grid_results = to_sorted_pandas(
        read_published_table(spark, tmp_path, "settings"), "mean_roc_area"
    )
    assert len(grid_results) == 6 and (
        result[["slots", "penalty"]] == grid_results.loc[5, ["slots", "penalty"]]
    ).all(axis=None)
