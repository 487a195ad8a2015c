"""Handling of a row with more exact duplicates (same id and text) than fit in one block."""

from collections import Counter

import pytest

from shelfwise.llm import kneser_ney
from shelfwise.llm.exchange import BLOCK_BYTES, cap_duplicates
from shelfwise.llm.line_templates import drop_template_lines
from shelfwise.llm.near_copies import drop_near_duplicates, label_near_duplicates
from shelfwise.llm.perplexity import score_perplexity
from shelfwise.llm.repeats import remove_duplicate_substrings
from shelfwise.llm.rows import keyed_texts
from tests.llm import brute_force
from tests.llm.corpora import TextGenerator, documents
from tests.support import assert_rows_equal, collect_rows

TEXT_GENERATOR = TextGenerator(n_words=300)
DUPLICATE_ROW = (None, f"{TEXT_GENERATOR.text(200)}\nAll rights reserved")
OTHER_ROWS = [(i, f"{TEXT_GENERATOR.text(40)}\nAll rights reserved") for i in range(5)]
# The last two rows represent all of the duplicates.
ROWS = [
    *OTHER_ROWS,
    (5, TEXT_GENERATOR.edited(DUPLICATE_ROW[1], 2)),
    (6, None),
    DUPLICATE_ROW,
    DUPLICATE_ROW,
]
N_EXTRA_DUPLICATES = BLOCK_BYTES // len(DUPLICATE_ROW[1])


@pytest.fixture
def docs(spark, without_broadcast):
    return documents(spark, add_duplicates(ROWS))


def add_duplicates(rows: list[tuple]) -> list[tuple]:
    return rows + rows[-1:] * N_EXTRA_DUPLICATES


def test_duplicates_are_capped_only_when_they_exceed_block_size(spark, docs):
    capped_df = cap_duplicates(keyed_texts(docs), copies=2)
    assert Counter(collect_rows(capped_df.select("row.doc_id"))) == Counter(
        row[:1] for row in ROWS
    )
    small_df = keyed_texts(documents(spark, ROWS))
    assert cap_duplicates(small_df) is small_df


def test_scores_perplexity_for_every_duplicate(spark, docs):
    reference_model = brute_force.KneserNey([text for _, text in OTHER_ROWS], 2)
    scored_df = score_perplexity(
        docs, kneser_ney.train(documents(spark, OTHER_ROWS), order=2)
    )
    expected = [(doc_id, reference_model.perplexity(text)) for doc_id, text in ROWS]
    assert_rows_equal(
        scored_df.select("doc_id", "perplexity"),
        add_duplicates(expected),
        tolerance=1e-5,
    )


def test_assigns_component_to_every_duplicate(docs):
    labelled_df = label_near_duplicates(docs).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_rows_equal(
        labelled_df, add_duplicates(brute_force.group_near_duplicates(ROWS))
    )


def test_deduplication_keeps_one_copy(docs):
    deduplicated_df = drop_near_duplicates(docs.filter("doc_id IS DISTINCT FROM 5"))
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [*OTHER_ROWS, (6, None), DUPLICATE_ROW],
    )


def test_duplicate_rows_do_not_create_template_lines(docs):
    cleaned_df = drop_template_lines(docs).select("doc_id", "text", "n_dropped_lines")
    assert_rows_equal(
        cleaned_df,
        add_duplicates(brute_force.remove_template_lines(ROWS, min_documents=5)),
    )


def test_substring_deduplication_empties_duplicate_rows(docs):
    results = brute_force.without_repeats([text for _, text in ROWS], 200)
    expected = [
        (doc_id, kept_bytes) for (doc_id, _), (kept_bytes, _) in zip(ROWS, results)
    ]
    assert expected[-1] == (None, b"")
    assert_rows_equal(
        remove_duplicate_substrings(docs).select("doc_id", "kept_bytes"),
        add_duplicates(expected),
    )
