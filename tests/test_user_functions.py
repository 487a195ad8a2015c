"""Tests for custom aggregators, UDTs, window frame functions and UDTFs against pure Python reference implementations."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, spark_partition_id, udtf

from shelfwise.functions.key_terms import DAMPING, ITERATIONS, rank_terms
from shelfwise.operators.aggregators import (
    Aggregator,
    aggregate_states,
    aggregate,
    finalize_states,
    merge_states,
)
from shelfwise.operators.frames import (
    apply_to_frames,
    vectorize_frame_function,
    trimmed_mean,
)
from shelfwise.operators.frontier import Frontier, FrontierType, frontier_aggregator
from shelfwise.plans.custom import article_key_terms, user_aggregate_price_frontier
from shelfwise.session import scoped_settings, create_small_dataframe
from shelfwise.warehouse.scripts import run_script
from tests.support import (
    assert_rows_equal,
    data_folder,
    physical_plan,
    collect_rows,
    select,
    write_tables,
)

SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
OFFERS = st.lists(
    st.tuples(st.integers(0, 5).map(float), st.integers(-3, 3).map(float)), min_size=1
)


@given(OFFERS, OFFERS)
def test_merged_frontier_contains_non_dominated_offers(left_offers, right_offers):
    offer_counts = Counter(left_offers + right_offers)
    dominated = {
        a
        for a in offer_counts
        for b in offer_counts
        if b != a and b[0] >= a[0] and b[1] <= a[1]
    }
    frontier = Frontier()
    for offer in left_offers:
        frontier.add(*offer)
    merged = frontier.merge(Frontier.of(*np.array(right_offers).T))
    assert merged.offers() == sorted(
        (*offer, n) for offer, n in offer_counts.items() if offer not in dominated
    )


def test_price_frontier_merges_state_from_previous_run(spark, tmp_path_factory):
    def write_line_items(*offers):
        columns = ("l_suppkey", "l_returnflag", "l_quantity", "l_extendedprice")
        return write_tables(
            tmp_path_factory.mktemp("lines"),
            lineitem=[dict(zip(columns, offer)) for offer in offers],
        )

    state_dir = str(tmp_path_factory.mktemp("states"))
    user_aggregate_price_frontier(
        spark,
        write_line_items((1, "A", 1, 10), (1, "A", 2, 30), (None, "A", 9, math.nan)),
        state_dir,
    )
    new_data_dir = write_line_items((1, "A", 1, 10), (None, None, 3, 30))
    expected_offers = [(1, 1.0, 10.0, 2), (2, 2.0, 30.0, 1)]
    assert_rows_equal(
        user_aggregate_price_frontier(spark, new_data_dir, earlier_states=state_dir),
        [
            *(
                (*group, *offer)
                for group in [("supplier", 1, None), ("flag", None, "A")]
                for offer in expected_offers
            ),
            ("supplier", None, None, 1, 3.0, 30.0, 1),
            ("flag", None, None, 1, 3.0, 30.0, 1),
            ("all", None, None, 1, 1.0, 10.0, 2),
            ("all", None, None, 2, 3.0, 30.0, 1),
        ],
    )


def test_frontier_udt_is_preserved_by_parquet_round_trip_and_shuffle(spark, tmp_path):
    aggregator = frontier_aggregator()
    for offer in [(1.0, 5.0), (2.0, 6.0), (1.0, 7.0)]:
        offer_df = create_small_dataframe(spark, [offer], "n double, price double")
        states = aggregate_states(offer_df, aggregator, ["n", "price"], {"all": []})
        states.write.parquet(str(tmp_path), mode="append")
    stored = spark.read.parquet(str(tmp_path)).repartition(2)
    assert stored.schema["state"].dataType == FrontierType()
    assert Frontier([2.0], [6.0], [1]) in [row.state for row in stored.collect()]
    merged = merge_states(stored, aggregator)
    assert merged.first().state == Frontier([1.0, 2.0], [5.0, 6.0], [1, 1])
    assert_rows_equal(
        finalize_states(merged, aggregator).select("result.price"), [([5.0, 6.0],)]
    )


@pytest.mark.parametrize("partitions, fan_in, n_shuffles", [(1, 64, 1), (5, 2, 2)])
def test_custom_aggregator_is_independent_of_hot_key_partitioning(
    spark, partitions, fan_in, n_shuffles
):
    def add(state, n):
        return math.gcd(state["divisor"], n or 0), state["n_rows"] + 1

    def merge(left, right):
        return (
            math.gcd(left["divisor"], right["divisor"]),
            left["n_rows"] + right["n_rows"],
        )

    def with_field_names(func):
        return lambda *args: dict(zip(("divisor", "n_rows"), func(*args)))

    callbacks = (
        with_field_names(lambda: (0, 0)),
        with_field_names(add),
        with_field_names(merge),
        "{divisor} of {n_rows}".format_map,
    )
    gcd_aggregator = Aggregator(
        *callbacks, state_type="divisor bigint, n_rows bigint", result_type="string"
    )
    key = expr(
        "CASE WHEN id % 3 = 0 THEN 3D WHEN id % 5 = 0 THEN double('NaN') WHEN id % 7 = 0 THEN NULL ELSE 1 END"
    )
    df = spark.range(1, 301, numPartitions=partitions).withColumn("key", key)
    with scoped_settings(spark, SMALL_BATCH_CONF):
        states = aggregate_states(
            df,
            gcd_aggregator,
            [col("id") * 2],
            {"key": ["key"], "all": []},
            fan_in=fan_in,
        )
        assert physical_plan(states).count("Exchange") == n_shuffles
        groups = [
            (3.0, "6 of 100"),
            (math.nan, "10 of 40"),
            (None, "14 of 22"),
            (1.0, "2 of 138"),
        ]
        result_df = finalize_states(states, gcd_aggregator)
        assert_rows_equal(
            result_df,
            [*(("key", *group) for group in groups), ("all", None, "2 of 300")],
        )
    assert aggregate(df.limit(0), gcd_aggregator, ["id"], {"all": []}).isEmpty()


@pytest.mark.parametrize("start, end", [(-10, 10), (-70, -2), (1, 3), (0, 0)])
def test_window_frames_span_blocks_and_batches(spark, without_broadcast, start, end):
    rng = random.Random(0)
    keys = [7] * 200 + [None] * 80 + [rng.randrange(8, 60) for _ in range(300)]
    rows = [
        (key, i, None if i % 97 == 5 else rng.randrange(50))
        for i, key in enumerate(keys)
    ]

    def weighted_sum(frame):
        return sum(position * value for position, value in enumerate(frame, start=1))

    expected = []
    for key in set(keys):
        group_rows = [row for row in rows if row[0] == key]
        values = [math.nan if row[2] is None else float(row[2]) for row in group_rows]
        frames = (
            values[max(i + start, 0) : max(i + end + 1, 0)]
            for i in range(len(group_rows))
        )
        expected += [
            (*row, len(frame), weighted_sum(frame) if frame else None)
            for row, frame in zip(group_rows, frames)
        ]
    df = create_small_dataframe(spark, rows, "key int, at int, value int")
    with scoped_settings(spark, SMALL_BATCH_CONF):
        result = apply_to_frames(
            df,
            ["key"],
            ["at"],
            "value",
            (start, end),
            total=vectorize_frame_function(weighted_sum),
        )
        result = result.withColumn("task", spark_partition_id()).toArrow()
    assert_rows_equal(result.drop_columns("task"), expected)
    assert len({row[-1] for row in collect_rows(result) if row[0] == 7}) > 1


def test_trimmed_mean_counts_duplicate_values_separately():
    assert trimmed_mean(5)(
        np.array([[9.0, 1, 1, 9, 2], [0, 0, 0, 0, 100]])
    ).tolist() == [4, 0]
    assert trimmed_mean(5)(np.array([[0.0, 0, 0, 100]])).tolist() == [25]


def reference_key_terms(
    terms: list[str], top: int, reach: int
) -> list[tuple[int, str, float]]:
    neighbours = defaultdict(list)
    for i, term in enumerate(terms):
        neighbours[term] += [
            other for other in terms[max(i - reach, 0) : i + reach + 1] if other != term
        ]
    scores = dict.fromkeys(neighbours, 1.0)
    for _ in range(ITERATIONS):
        contribs = {
            term: score / max(len(neighbours[term]), 1)
            for term, score in scores.items()
        }
        scores = {
            term: 1 - DAMPING + DAMPING * sum(map(contribs.get, adjacent))
            for term, adjacent in neighbours.items()
        }
    top_terms = sorted(scores.items(), key=lambda item: -round(item[1], 9))[:top]
    return [(rank, *item) for rank, item in enumerate(top_terms, start=1)]


def test_rank_terms_orders_by_centrality_then_first_occurrence():
    batch = pa.record_batch(
        {
            "doc_id": [1, 2, 3, None],
            "terms": [["b", "hub", None, "a"], None, [], ["solo"]],
        }
    )
    ranked = rank_terms(batch, top=2, reach=1)
    assert_rows_equal(
        ranked,
        [(1, 1, "hub", 1.459), (1, 2, "b", 0.770), (None, 1, "solo", 0.15)],
        tolerance=5e-3,
    )
    assert not len(rank_terms(batch.slice(1, 2)))


def test_script_calls_key_terms_udtf_with_named_arguments(spark, empty_dir):
    input_dir = data_folder("sf0.001")
    stop_words = {
        word for (word,) in select(input_dir, "SELECT word FROM lexicon WHERE is_stop")
    }
    expected = []
    for doc_id, category, text in select(
        input_dir, "SELECT doc_id, category, coalesce(text, '') FROM articles"
    ):
        terms = [
            term
            for term in re.findall("[a-z0-9à-ÿ]+", text.lower())
            if term not in stop_words
        ]
        expected += [
            (doc_id, category, *ranked)
            for ranked in reference_key_terms(terms, top=3, reach=4)
        ]
    assert_rows_equal(article_key_terms(spark, input_dir, top=3, reach=4), expected)
    assert article_key_terms(spark, empty_dir).isEmpty()


def test_script_calls_custom_udtf(spark, tmp_path):
    @udtf(returnType="piece string", useArrow=True)
    class TextChunker:
        def eval(self, text, length=1):
            yield from ((text[i : i + length],) for i in range(0, len(text), length))

    tables = {
        "places": f"{write_tables(tmp_path, region=[{'r_name': 'north'}])}/region.parquet"
    }
    script = "SELECT piece FROM places, LATERAL pieces(length => 3, text => r_name)"
    result = run_script(
        spark,
        script,
        tables,
        str(tmp_path / "out"),
        table_functions={"pieces": TextChunker},
    )
    assert_rows_equal(result, [("nor",), ("th",)])
