"""Shard load balancing, co-location of duplicates and slot assignment."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfwise.llm.rows import word_count
from shelfwise.llm.sharding import assign_shards, pack_vectors, write_shards
from tests.llm import brute_force
from tests.llm.corpora import (
    TextGenerator,
    assert_extra_columns_untouched,
    documents,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal, collect_rows, to_sorted_pandas


def assert_slots_are_contiguous(sharded_pdf):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )


def test_pack_vectors_respects_capacity_per_dimension():
    vectors = np.array([[1, 4], [5, 1], [1, 5], [4, 1]])
    assert pack_vectors(vectors, np.array([[6, 5], [5, 6]])).tolist() == [0, 0, 1, 1]


@pytest.mark.parametrize(
    "groups, even", [(False, ["size", "words", "doc_id"]), (True, ["size"])]
)
def test_balances_all_loads_or_only_bytes_with_duplicate_groups(
    spark, without_broadcast, groups, even
):
    duplicate_cases = (
        "WHEN id % 3 = 0 THEN 'a third of all rows' WHEN id % 100 = 1 THEN 'a small group'"
        * groups
    )
    text_expr = f"""CASE {duplicate_cases} WHEN id % 2 = 0 THEN concat(id, repeat('x', int(id % 997)))
        ELSE concat(id, repeat(' y', int(id % 89))) END"""
    docs = spark.range(12_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    sharded_pdf = to_sorted_pandas(
        assign_shards(docs, 8, lane_groups=1500).withColumn("words", word_count()),
        "doc_id",
    )
    loads = sharded_pdf.groupby("shard").agg(
        {"size": "sum", "words": "sum", "doc_id": "count"}
    )[even]
    assert len(loads) == 8 and (loads.max() / loads.min() < 1.02).all()
    assert (sharded_pdf.groupby("text").shard.nunique() == 1).all()
    assert_slots_are_contiguous(sharded_pdf)
    repartitioned_pdf = to_sorted_pandas(
        assign_shards(docs.repartition(7), 8, lane_groups=1500), "doc_id"
    )
    assert repartitioned_pdf[["shard", "slot"]].equals(sharded_pdf[["shard", "slot"]])


def test_large_group_assignment_matches_reference_bin_packing(spark):
    generator = TextGenerator()
    load_weights = (3, 2, 1)
    text_counts = {generator.text(100 + 3 * i): 1 + i % 4 for i in range(60)}
    vectors = [
        (n * (len(text.encode()) + 8), n * len(text.split()), n)
        for text, n in text_counts.items()
    ]
    docs = documents(
        spark, [(None, text) for text, n in text_counts.items() for _ in range(n)]
    )
    sharded_df = assign_shards(docs, 5, load_weights).select("text", "shard").distinct()
    assert_rows_equal(
        sharded_df,
        list(zip(text_counts, brute_force.packed_bins(vectors, 5, load_weights))),
    )


@pytest.mark.parametrize("n_copies", [1000, 1001])
def test_duplicates_that_fit_one_shard_are_colocated_and_rarely_adjacent(
    spark, n_copies
):
    text_expr = f"if(id < {n_copies}, 'short', concat(id DIV 2, repeat(' ab', int(id DIV 2 % 300))))"
    docs = spark.range(3000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    sharded_pdf = to_sorted_pandas(assign_shards(docs, 24, chunk_rows=1000), "doc_id")
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    by_text = sharded_pdf.groupby("text")
    assert (by_text.shard.nunique() == 1).all() and sizes.max() / sizes.min() < 1.02
    assert (by_text.slot.max() - by_text.slot.min() == 1).mean() < 0.1
    assert_slots_are_contiguous(sharded_pdf)
    assert to_sorted_pandas(assign_shards(docs, 24, chunk_rows=70), "doc_id").equals(
        sharded_pdf
    )


@pytest.mark.parametrize("doc_id", ["NULL", "7"])
def test_oversized_duplicate_group_is_split_across_shards(
    spark, without_broadcast, doc_id
):
    docs = spark.range(3000).selectExpr(
        f"if(id % 3 = 0, {doc_id}, id) AS doc_id",
        "concat(if(id % 3 = 0, 0, id), repeat(' ab', 30)) AS text",
    )
    sharded_pdf = to_sorted_pandas(assign_shards(docs, 8))
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        len(sharded_pdf) == 3000
        and len(sizes) == 8
        and sizes.max() / sizes.min() < 1.02
    )
    assert sharded_pdf.shard[sharded_pdf.text.str.startswith("0 ")].nunique() == 3
    assert_slots_are_contiguous(sharded_pdf)


def test_bytes_stay_balanced_with_many_null_texts(spark):
    docs = spark.range(1000).selectExpr(
        "id AS doc_id", "if(id < 200, NULL, repeat('ab ', int(id))) AS text"
    )
    sharded_pdf = to_sorted_pandas(assign_shards(docs, 8))
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() / sizes.min() < 1.02
    assert sharded_pdf.shard[sharded_pdf.text.isna()].nunique() == 1


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows(TextGenerator())).withColumn(
        "file", lit("crawl-1.warc")
    )
    sharded_df = assign_shards(docs.withColumn("shard", lit("replaced")), 24)
    assert_extra_columns_untouched(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=2)
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_slots_are_contiguous(to_sorted_pandas(stored_df))
    assert_rows_equal(stored_df.select("file").distinct(), [("crawl-1.warc",)])
    expected = [
        (*row, len((row[1] or "").encode()) + 8)
        for row in collect_rows(docs.select("doc_id", "text", "source"))
    ]
    assert_rows_equal(stored_df.select("doc_id", "text", "source", "size"), expected)
