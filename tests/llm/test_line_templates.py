"""Tests for template line removal, compared with a dictionary-based reference tree."""

import pytest

from shelfwise.llm.line_templates import (
    TemplateTreeConfig,
    drop_template_lines,
    find_recurring_lines,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    TextGenerator,
    assert_extra_columns_untouched,
    documents,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal


def test_replaces_variable_fields_with_wildcards(spark):
    names = ["Ada", "Bo", "Cy"]
    rows = [
        (i, f"Posted by {name} on day {i}\n\nThe story of {name} is {name}ish {name}")
        for i, name in enumerate(names)
    ]
    rows += [(7, "again\nagain\nagain"), (8, "one row"), (8, "one row"), (8, "one row")]
    recurring_df = find_recurring_lines(
        documents(spark, rows), TemplateTreeConfig(min_documents=3)
    )
    assert_rows_equal(
        recurring_df.select("row.doc_id", "line_number", "template", "n_documents"),
        [(i, 0, "Posted by <*> on day <*>", 3) for i in range(3)],
    )


def test_cleaned_texts_match_reference_tree(spark):
    generator = TextGenerator()
    small_vocab_generator = TextGenerator(seed=1, n_words=9)

    def make_text(i: int) -> str:
        lines = [
            generator.text(25),
            small_vocab_generator.text(1 + i % 5),
            "",
            f"Page {i} of 300",
            f"{i} {i % 3}",
            f"{i % 2}",
        ]
        lines += [
            f"Shared by {generator.random.choice(generator.vocabulary)} with  love\r",
            "  All rights reserved",
        ]
        return "\n".join(generator.random.sample(lines, 1 + i % 6))

    rows = [(i, make_text(i)) for i in range(300)] + [
        row[:2] for row in make_edge_case_rows(generator)
    ]
    cleaned_df = drop_template_lines(documents(spark, rows))
    expected = brute_force.remove_template_lines(rows, min_documents=5)
    assert_rows_equal(cleaned_df.select("doc_id", "text", "n_dropped_lines"), expected)
    assert not any(
        "Page" in (text or "") or "love" in (text or "") for _, text, _ in expected
    )
    assert_extra_columns_untouched(cleaned_df)


def make_bylines(n: int) -> list[str]:
    """Generate `n` synthetic bylines from one template, sampling from 300 names and 300 places."""
    generator = TextGenerator(n_words=600)
    names, places = (
        generator.random.choices(generator.vocabulary[offset::2], k=n)
        for offset in range(2)
    )
    return [
        f"Posted by {name} in {place} and filed under general news"
        for name, place in zip(names, places)
    ]


@pytest.mark.parametrize("n_documents", [100, 5000])
def test_detects_template_regardless_of_value_frequency(spark, n_documents):
    assert (
        find_recurring_lines(
            documents(spark, enumerate(make_bylines(n_documents)))
        ).count()
        == n_documents
    )


def test_detects_rare_template_sharing_a_leaf_with_frequent_template(spark):
    rare_lines = [
        f"Posted by our staff on day {day} after careful checks" for day in range(5)
    ]
    prose = "Posted by mistake the letter never reached her old aunt"
    cleaned_df = drop_template_lines(
        documents(spark, enumerate([prose, *rare_lines, *make_bylines(1000)]))
    )
    assert_rows_equal(cleaned_df.filter("text != ''").select("text"), [(prose,)])


def test_drops_long_line_duplicated_exactly_in_two_documents(spark):
    generator = TextGenerator()
    long_line = generator.text(13)
    short_line = generator.text(12)
    single_doc_line = generator.text(60)
    body = generator.text(30)
    duplicate_rows = [
        (1, f"{long_line}\n{short_line}\n{single_doc_line}\n{single_doc_line}"),
        (2, f"{short_line}\n{long_line}"),
        (3, f"{body} x 1"),
        (4, f"{body} x 1"),
    ]
    # These rows make `body` and x constant tokens, but no template with a variable field occurs in five documents.
    duplicate_rows += [(i, f"{body} x y") for i in range(5, 10)]
    similar_rows = [
        (10, f"{body} x 2"),
        (11, f"{single_doc_line} 1"),
        (12, f"{single_doc_line} 2"),
    ]
    cleaned_df = drop_template_lines(
        documents(spark, duplicate_rows + similar_rows)
    ).select("doc_id", "text")
    assert_rows_equal(
        cleaned_df,
        [
            (1, f"{short_line}\n{single_doc_line}\n{single_doc_line}"),
            (2, short_line),
            *((i, "") for i in range(3, 10)),
            *similar_rows,
        ],
    )
