"""Tests that word vectors are built from exact co-occurrence counts without shuffling one row per word pair."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import xxhash64

from shelfwise.ml import cooccurrence
from shelfwise.ml.embeddings import learn_word_vectors
from shelfwise.session import create_small_dataframe
from shelfwise.workspace import materialize
from tests.support import measure_shuffle_rows, to_sorted_pandas


def test_word_vectors_match_reference_implementation(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "PAIRS_PER_SHARD", 300)
    rng = np.random.default_rng(0)
    texts = [[f"w{word}" for word in rng.zipf(1.3, i % 40)] for i in range(200)] + [
        ["alone"]
    ] * 5
    documents = create_small_dataframe(
        spark, [(terms,) for terms in [*texts, None]], "terms array<string>"
    )
    result = to_sorted_pandas(
        learn_word_vectors(documents, 3, window=3).withColumn(
            "hashed", xxhash64(xxhash64("term"))
        )
    )
    counts = {
        term: n
        for term, n in Counter(term for terms in texts for term in terms).items()
        if n >= 5
    }
    assert dict(zip(result.term, result.occurrences, strict=True)) == counts

    term_index = {term: i for i, term in enumerate(result.term)}
    associations = np.eye(len(result))
    context_pairs = (
        (term, context)
        for terms in texts
        for i, term in enumerate(terms)
        for context in terms[i + 1 : i + 4]
    )
    for (a, b), n in Counter(
        tuple(sorted(pair)) for pair in context_pairs if set(pair) <= counts.keys()
    ).items():
        ppmi = max(np.log(n * sum(counts.values()) / (6 * counts[a] * counts[b])), 0)
        associations[term_index[a], term_index[b]] += ppmi
        associations[term_index[b], term_index[a]] += ppmi
    sketches = (
        associations
        * np.sign(result.hashed.to_numpy())
        @ np.eye(12)[result.hashed % 12]
    )
    sketches /= np.linalg.norm(sketches, axis=1, keepdims=True)
    expected = sketches @ np.linalg.svd(sketches)[2][:3].T
    vectors = np.stack(result.vector)
    np.testing.assert_allclose(vectors @ vectors.T, expected @ expected.T, atol=1e-9)


def test_shuffles_fewer_rows_than_input_tokens(spark):
    texts = (
        np.random.default_rng(1).integers(1000, size=(500, 200)).astype(str).tolist()
    )
    documents = materialize(
        create_small_dataframe(
            spark, [(terms,) for terms in texts], "terms array<string>"
        ),
        "terms",
    )
    assert (
        measure_shuffle_rows(spark, lambda: learn_word_vectors(documents, 3).toArrow())
        < 500 * 200
    )


def test_returns_no_vectors_when_all_words_are_below_min_count(spark):
    assert learn_word_vectors(
        create_small_dataframe(spark, [(["rare"],), ([],)], "terms array<string>")
    ).isEmpty()
