"""Tests for quality rule metrics and their thresholds."""

import re

from shelfwise.llm.quality_rules import Threshold, apply_quality_rules
from tests.llm import brute_force
from tests.llm.corpora import (
    TextGenerator,
    assert_extra_columns_untouched,
    documents,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal, physical_plan


def test_counts_match_brute_force(spark):
    generator = TextGenerator(n_words=3)
    texts = [generator.text(n) for n in range(60)] + ["a " * n for n in (7, 8, 9)]
    texts += [
        "x\n\n \nx\nx\r\n\nX\nx",
        "#a *b $ %&|<> ! 😀",
        "\n".join(generator.text(2) for _ in range(30)),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(TextGenerator())]
    result_df = apply_quality_rules(documents(spark, rows))
    counts_df = result_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows_equal(
        counts_df,
        [(doc_id, *brute_force.rule_counts(text)) for doc_id, text, *_ in rows],
    )
    assert_extra_columns_untouched(result_df)


def test_reports_failed_rules_and_accepts_boundary_values(spark):
    def make_unique_words(n, start=0):
        return " ".join(f"word{i}" for i in range(start, start + n))

    repeated_phrase = f"the {make_unique_words(8, 900)} "
    cases = [
        (f"The {make_unique_words(19)}", "en", []),
        (f"The {make_unique_words(18)}", "en", ["n_words"]),
        (None, None, ["n_words"]),
        (make_unique_words(30), "en", ["stop_word_ratio"]),
        (make_unique_words(30), "ja", []),
        (make_unique_words(30), None, []),
        (f"der a# b# {make_unique_words(17)}", "de", []),
        (f"der a# b## {make_unique_words(17)}", "de", ["symbol_ratio"]),
        (repeated_phrase * 2 + make_unique_words(42), "en", []),
        (repeated_phrase * 2 + make_unique_words(41), "en", ["repeat_word_ratio"]),
        (
            "".join(f"- the item{i}...\n" for i in range(9)),
            "en",
            ["bullet_line_ratio", "ellipsis_line_ratio"],
        ),
    ]
    result_df = apply_quality_rules(
        documents(spark, [(i, text, lang) for i, (text, lang, _) in enumerate(cases)])
    )
    assert_rows_equal(
        result_df.select("doc_id", "failed", "kept"),
        [(i, case[2], not case[2]) for i, case in enumerate(cases)],
    )


def test_applies_custom_rules_without_python_udfs_or_shuffles(spark):
    docs_df = spark.range(4).selectExpr("id AS doc_id", "repeat('w ', int(id)) AS text")
    filtered_df = apply_quality_rules(
        docs_df, [Threshold("n_words", least=1, most=2)]
    ).filter("kept")
    assert_rows_equal(filtered_df.select("doc_id"), [(1,), (2,)])
    assert not re.search("Python|Arrow|Exchange|Generate", physical_plan(filtered_df))
    assert apply_quality_rules(docs_df, []).filter("kept").count() == 4
