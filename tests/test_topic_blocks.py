"""Tests that topic models are independent of block layout and that training iterations do not shuffle documents."""

from shelfwise.ml import topics
from shelfwise.session import create_small_dataframe
from tests.support import assert_rows_equal, collect_rows, measure_shuffle_rows


def documents(spark, n):
    term_count_expr = "named_struct('term', concat('t', (id * id + 3 * at) % 31), 'tf', 1 + (id + at) % 3)"
    return spark.range(n).selectExpr(
        "id AS doc_id",
        f"transform(sequence(0, id % 9), at -> {term_count_expr}) AS term_counts",
    )


def test_iterations_do_not_shuffle_documents(spark):
    corpus = topics.BlockedCorpus.of(documents(spark, 50_000))
    assert (
        measure_shuffle_rows(spark, lambda: topics.fit_topics(corpus, 3, iterations=2))
        < 25_000
    )


def test_topics_are_independent_of_block_and_chunk_size(spark, monkeypatch):
    def compute_topic_shares():
        corpus = topics.BlockedCorpus.of(documents(spark, 300))
        return topics.topic_shares(
            corpus, topics.fit_topics(corpus, 3, iterations=2), 3
        )

    expected = collect_rows(compute_topic_shares())
    monkeypatch.setattr(topics, "POSTINGS_PER_BLOCK", 70)
    monkeypatch.setattr(topics, "POSTINGS_PER_PIECE", 7)
    assert_rows_equal(compute_topic_shares(), expected)


def test_ignores_out_of_vocabulary_terms(spark):
    term_counts = [
        [("known", 2)],
        [("new", 5), ("known", 2), ("newer", 1)],
        [("new", 1)],
        [],
        None,
    ]
    counts_df = create_small_dataframe(
        spark,
        enumerate(term_counts),
        "doc_id bigint, term_counts array<struct<term string, tf bigint>>",
    )
    model = create_small_dataframe(
        spark,
        [("known", [9.0, 1.0]), ("other", [1.0, 9.0])],
        "term string, weights array<double>",
    )
    shares_df = topics.topic_shares(topics.BlockedCorpus.of(counts_df), model, 2)
    shares = dict(collect_rows(shares_df.filter("topic = 0").drop("topic")))
    assert shares[0] == shares[1] > 0.5 == shares[2] == shares[3] == shares[4]
