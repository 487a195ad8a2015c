"""Length-stratified index search, checked against brute-force scoring of every document."""

from types import SimpleNamespace

import numpy as np
import pytest

from shelfwise.expected import load_expected_sql
from shelfwise.llm import queries, stratified_search
from shelfwise.llm.stratified_search import StratifiedIndex
from tests.llm import brute_force
from tests.llm.corpora import TextGenerator, documents, make_edge_case_rows
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows


def make_items_table(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "segment_bytes, block_bytes, k", [(4 << 20, 4 << 20, 10), (700, 12_000, 3)]
)
def test_rankings_match_brute_force(
    spark, without_broadcast, segment_bytes, block_bytes, k
):
    generator = TextGenerator(5, n_words=500)
    duplicate = generator.text(30)
    texts = [
        *(generator.text(1 + i) for i in range(200)),
        *[duplicate] * 100,
        "?!",
        "Don't_stop É-é x9",
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(generator, long_words=8000),
        (None, duplicate),
        *[(500, "twice told")] * 4,
    ]
    query_texts = [
        *(generator.text(1 + i) for i in range(25)),
        duplicate,
        "DON t É",
        "twice twice",
        "unknown",
        "",
        None,
        "日本語",
    ]
    items = [
        *enumerate(query_texts),
        (None, query_texts[3]),
        (0, query_texts[0]),
        (0, query_texts[5]),
    ]
    index = StratifiedIndex.build(documents(spark, rows), segment_bytes)
    hits_df = index.search(make_items_table(spark, items), k, block_bytes=block_bytes)
    assert_rows_equal(hits_df, brute_force.rank_documents(rows, items, k))


def test_published_index_matches_hand_computed_scores(spark, tmp_path):
    docs = documents(
        spark, [(1, "cat cat dog"), (2, "dog"), (3, "bird fish"), (4, "...")]
    )
    StratifiedIndex.build(docs).publish(str(tmp_path))
    index = StratifiedIndex.open(spark, str(tmp_path))
    assert_rows_equal(
        index.segments.select("m", "doc_ids"), [(145, [1]), (55, [2]), (100, [3])]
    )
    # The term weights are 1000 ln(8/3) and 1000 ln(8/5).
    top_score = 980 * (2 * 10**9 // 3160) + 470 * (10**9 // 2160)
    expected = [(7, 1, 1, top_score), (7, 2, 2, 470 * (10**9 // 1440))]
    assert_rows_equal(
        index.search(make_items_table(spark, [(7, "Cat, dog; cat")])), expected
    )
    assert index.search(make_items_table(spark, [])).isEmpty()
    assert (
        StratifiedIndex.build(docs.filter("doc_id = 4"))
        .search(make_items_table(spark, [(7, "cat")]))
        .isEmpty()
    )


def test_oversized_stratum_is_split_and_low_scoring_segments_are_pruned(
    spark, monkeypatch
):
    rows = [(i, "common words here") for i in range(300)] + [(300, "common rare")]
    segments = StratifiedIndex.build(
        documents(spark, rows), segment_bytes=2000
    ).segments
    assert max(
        len(ids) for (ids,) in collect_rows(segments.select("doc_ids"))
    ) <= 2000 // len(rows[0][1])

    table = segments.toArrow()
    calls = []
    score_fn = stratified_search._Segment.scores
    monkeypatch.setattr(
        stratified_search._Segment,
        "scores",
        lambda *args: calls.append(args) or score_fn(*args),
    )
    terms, offsets = stratified_search._hash_terms(
        documents(spark, rows[-1:]).toArrow()["text"]
    )
    query = SimpleNamespace(
        value=stratified_search._QueryBatch(
            np.array([0]), terms, np.array([1, 5000]), offsets
        )
    )
    (hits,) = stratified_search._search_segments(
        query, np.ones(1, np.int64), 1, None, iter(table.to_batches())
    )
    assert len(table) > 10 and len(calls) == 1 and hits["doc_id"].to_pylist() == [300]


def test_benchmark_neighbours_matches_expected_sql(spark, data_dir):
    assert_matches_sql(
        queries.benchmark_neighbours(spark, data_dir),
        data_dir,
        load_expected_sql("benchmark_neighbours"),
    )
