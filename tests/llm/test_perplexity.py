"""Tests for the n-gram model against the textbook Kneser-Ney recursion, and for perplexity-based quality filtering."""

import math

import pytest

from shelfwise.llm import exchange, kneser_ney
from shelfwise.llm.perplexity import (
    classify_quality,
    drop_high_perplexity,
    score_perplexity,
    trusted_documents,
)
from shelfwise.session import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    TextGenerator,
    assert_extra_columns_untouched,
    documents,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal, to_sorted_pandas


@pytest.mark.parametrize("order, slices", [(3, 1), (2, 2), (4, 3)])
def test_perplexities_match_reference_model(spark, request, monkeypatch, order, slices):
    monkeypatch.setattr(
        exchange, "PASS_BYTES", 1 if slices > 1 else exchange.PASS_BYTES
    )
    if order == 2:
        request.getfixturevalue("several_hops")
    generator = TextGenerator(n_words=400)
    trusted_texts = [generator.text(1 + i * 2) for i in range(80)] + [
        None,
        "Same words",
        "same WORDS",
        "la " * 300,
    ]
    texts = [
        *trusted_texts[::9],
        *trusted_texts[-3:],
        *(generator.text(30) for _ in range(20)),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(generator, long_words=5000)]
    reference = brute_force.KneserNey([*trusted_texts, trusted_texts[9]], order)
    with kneser_ney.train(
        documents(spark, [*enumerate(trusted_texts), (9, trusted_texts[9])]), order
    ) as model:
        scored_df = score_perplexity(documents(spark, rows), model, slices)
    expected = [
        (
            doc_id,
            len(brute_force.split_words(text)),
            reference.perplexity(text),
            reference.without(text).perplexity(text),
        )
        for doc_id, text, *_ in rows
    ]
    assert_rows_equal(
        scored_df.select("doc_id", "n_words", "perplexity", "held_out_perplexity"),
        expected,
        tolerance=1e-9,
    )
    assert_extra_columns_untouched(scored_df)


def test_reference_probabilities_sum_to_one_in_every_context():
    generator = TextGenerator(n_words=60)
    texts = [generator.text(40) for _ in range(30)]
    reference = brute_force.KneserNey(texts, 3)
    for context in [
        ("", ""),
        ("never", "seen"),
        *(ngram[:2] for ngram in reference.grams(texts[0])),
    ]:
        next_words = [*reference.counts[1], ("unknown word",)]
        assert sum(
            reference.probability(context + word) for word in next_words
        ) == pytest.approx(1)


def test_each_language_has_its_own_threshold(spark):
    generators = {"en": TextGenerator(1, 50), None: TextGenerator(2, 900)}
    trusted_rows = [
        (0, generator.text(200)) for generator in generators.values() for _ in range(40)
    ]
    rows = [
        (doc_id, generator.text(150), lang)
        for lang, generator in generators.items()
        for doc_id in range(40)
    ]
    # Add synthetic junk and a text that would pass in the higher-perplexity language.
    rows += [
        (100, "x1 $$$ " * 50, None),
        (101, generators[None].text(150), "en"),
        (102, None, "en"),
        (103, " ", "xx"),
    ]
    model = kneser_ney.train(documents(spark, trusted_rows))
    docs_df = documents(spark, rows)

    classified_pdf = to_sorted_pandas(classify_quality(docs_df, model, margin=6))
    assert sorted(classified_pdf.doc_id[~classified_pdf.kept]) == [
        100,
        101,
        102,
        103,
    ] and set(classified_pdf.row) == {"mine"}

    strict_pdf = to_sorted_pandas(
        classify_quality(docs_df, model, quantile=0.8, margin=0).where(
            "lang = 'en' AND n_words > 0"
        )
    )
    expected_threshold = sorted(strict_pdf.perplexity)[
        math.ceil(0.8 * len(strict_pdf)) - 1
    ]
    assert strict_pdf.threshold.tolist() == pytest.approx(
        [expected_threshold] * len(strict_pdf), rel=2e-3
    )
    assert (strict_pdf.kept == (strict_pdf.perplexity <= strict_pdf.threshold)).all()


def test_many_duplicates_do_not_cause_other_texts_to_be_rejected(spark):
    generator = TextGenerator(n_words=300)
    model = kneser_ney.train(
        documents(spark, [(0, generator.text(300)) for _ in range(30)])
    )
    original = generator.text(300)
    texts = [
        *(generator.text(300) for _ in range(40)),
        *[original] * 100,
        *(generator.edited(original, 1) for _ in range(100)),
    ]
    assert (
        classify_quality(documents(spark, enumerate(texts)), model)
        .where("NOT kept")
        .isEmpty()
    )


def test_keeps_good_unseen_text_when_most_of_corpus_is_trusted(spark):
    generator = TextGenerator(n_words=3000)
    # Two synthetic junk documents: one in the trusted training set and one outside it.
    junk_rows = [(i, " ".join(f"x{i}y{j}" for j in range(200))) for i in (-1, 300)]
    docs_df = documents(
        spark, [*((i, generator.text(200)) for i in range(300)), *junk_rows]
    )
    with kneser_ney.train(docs_df.where("doc_id < 240")) as model:
        filtered_df = drop_high_perplexity(docs_df, model)
    assert_rows_equal(filtered_df.select("doc_id"), [(i,) for i in range(300)])
    assert filtered_df.columns == docs_df.columns


def test_only_high_quality_non_toxic_documents_are_trusted(spark):
    label_rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 1),
        (3, 0, 0),
        (4, None, 0),
        (5, 1, None),
        (None, 1, 0),
    ]
    labels_df = create_small_dataframe(
        spark, label_rows, "doc_id bigint, quality int, toxic int"
    )
    docs_df = documents(
        spark, [(doc_id, "text") for doc_id in (1, 2, 3, 4, 5, 6, None)]
    )
    assert_rows_equal(
        trusted_documents(docs_df, labels_df).select("doc_id"), [(1,), (5,)]
    )


def test_empty_training_set_keeps_all_non_blank_texts(spark):
    classified_df = classify_quality(
        documents(spark, [(1, "a b"), (2, "c"), (3, "")]),
        kneser_ney.train(documents(spark, [])),
    )
    assert_rows_equal(
        classified_df.select("doc_id", "kept"), [(1, True), (2, True), (3, False)]
    )
