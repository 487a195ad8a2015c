"""Tests for source mixing: hand-calculated targets and the documents sampled to meet them."""

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from shelfwise.llm.mixing import (
    count_copies,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from shelfwise.llm.rows import row_key, word_count
from shelfwise.session import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    TextGenerator,
    assert_extra_columns_untouched,
    documents,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal, physical_plan, to_sorted_pandas


def make_weights_table(spark, weights):
    return create_small_dataframe(
        spark, weights.items(), "source string, weight double"
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark,
        [(1, "", "en", source) for source in ("b", None, "é", "B", "b", "😀", "Ａ")],
    )
    assert_rows_equal(
        assign_cyclic_weights(docs_df),
        [("B", 1), ("b", 2), ("é", 3), ("Ａ", 1), ("😀", 2), (None, 3)],
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"big": 80, "middle": 14, "small": 2, "unweighted": 4, None: 0}
    docs_df = documents(
        spark, [(1, "w " * size, "en", source) for source, size in sizes.items()]
    )
    weights_df = make_weights_table(
        spark, {"big": 1, "middle": 2, "small": 3, None: 1, "absent": 9}
    )
    plan_df = plan_mix(docs_df, weights_df, budgets=[1.0, 10.0])
    targets = [
        ("big", 52.0),
        ("middle", 42.0),
        ("small", 6.0),
        ("unweighted", 0.0),
        (None, 0.0),
    ]
    assert_rows_equal(plan_df.where("budget = 1").select("source", "target"), targets)
    assert_rows_equal(
        plan_df.where("budget = 10").select("source", "target"),
        [("big", 240.0), *targets[1:]],
    )
    assert_rows_equal(
        mix_sources(docs_df, plan_df).select("source"),
        [("big",), *[("middle",), ("small",)] * 3],
    )


def test_mixes_are_nested_and_within_half_a_document_of_their_targets(
    spark, without_broadcast
):
    source_expr = (
        "CASE WHEN id % 10 < 7 THEN 'hot' WHEN id % 10 < 9 THEN 'mild' END AS source"
    )
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "repeat('w ', int(id % 9)) AS text", source_expr
    )
    budgets, prev_copies = [0.1, 0.5, 1.0], 0
    plan_df = plan_mix(
        docs_df, make_weights_table(spark, {"hot": 1, "mild": 1.5, None: 0.5}), budgets
    )
    for budget in budgets:
        mixed_pdf = to_sorted_pandas(
            count_copies(docs_df.repartition(5), plan_df, budget).withColumn(
                "words", word_count()
            ),
            "doc_id",
        )
        by_source = mixed_pdf.assign(taken=mixed_pdf.words * mixed_pdf.copies).groupby(
            "source", dropna=False
        )
        assert (by_source.taken.sum() - by_source.target.first()).abs().max() <= 4
        assert by_source.target.first().sum() == pytest.approx(
            budget * mixed_pdf.words.sum()
        )
        assert (mixed_pdf.copies >= prev_copies).all() and mixed_pdf.copies.max() <= 3
        prev_copies = mixed_pdf.copies


def test_cutoffs_match_sorted_prefix_sum_with_many_duplicates(spark):
    generator = TextGenerator()
    rows = [(i, generator.text(1 + i % 50), "en", "ab"[i % 2]) for i in range(200)] + [
        (7, "w " * 55, "en", "a")
    ] * 300
    docs_df = documents(spark, rows)
    budgets = [0.3, 1.0]
    plan_df = plan_mix(docs_df, make_weights_table(spark, {"a": 3, "b": 1}), budgets)
    assert not plan_df.where("n_tied > 0").isEmpty()
    sampling_columns = {
        "words": word_count(),
        "hash": shiftrightunsigned(xxhash64(lit(0).cast("bigint"), row_key()), 4),
    }
    for budget in budgets:
        mixed_pdf = to_sorted_pandas(
            count_copies(docs_df, plan_df, budget).withColumns(sampling_columns), "hash"
        )
        assert len(mixed_pdf) == len(rows)
        for _, source_pdf in mixed_pdf.groupby("source"):
            expected = brute_force.closest_prefix_sum(
                source_pdf.words.tolist() * 3, source_pdf.target.iloc[0]
            )
            assert (source_pdf.words * source_pdf.copies).sum() == expected


def test_mixes_edge_case_rows_without_sorting(spark):
    docs_df = documents(spark, make_edge_case_rows(TextGenerator()))
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df))
    counts_pdf = to_sorted_pandas(count_copies(docs_df, plan_df))
    mixed_df = mix_sources(docs_df, plan_df)
    assert (
        len(counts_pdf) == docs_df.count()
        and mixed_df.count() == counts_pdf.copies.sum()
        and mixed_df.columns == docs_df.columns
    )
    assert "Sort" not in physical_plan(mixed_df)
    assert_extra_columns_untouched(mixed_df)
