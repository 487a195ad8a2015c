"""Tests for the Jaccard similarity join and its connected components, compared with all-pairs brute force."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm.components import merge_connected_labels
from shelfwise.llm.hashing import mix
from shelfwise.llm.near_copies import (
    drop_near_duplicates,
    find_similar_pairs,
    label_near_duplicates,
    prefixes_overlap,
)
from shelfwise.workspace import Scratch
from tests.llm import brute_force
from tests.llm.corpora import (
    TextGenerator,
    assert_extra_columns_untouched,
    documents,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal, collect_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def make_near_duplicate_texts(generator: TextGenerator) -> list[str]:
    """Generate near-threshold variants with and without their original, an edit chain, and texts sharing a passage."""
    original = generator.text(120)
    omitted_original = generator.text(90)
    passage = generator.text(60)
    chain = [generator.text(80)]
    for _ in range(25):
        chain.append(generator.edited(chain[-1], 2))
    return [
        *[original] * 40,
        *(generator.edited(original, 1 + i % 6) for i in range(60)),
        *(generator.edited(omitted_original, 1 + i % 3) for i in range(60)),
        *(f"{passage} {generator.text(4 + i % 20)}" for i in range(60)),
        *chain,
        *(generator.text(1 + i % 9) for i in range(60)),
        *["One Two", "one\ttwo\n", "one two three", "É", "é"],
    ]


def test_groups_match_brute_force(spark, without_broadcast):
    generator = TextGenerator()
    texts = make_near_duplicate_texts(generator)
    generator.random.shuffle(texts)
    rows = [
        *enumerate(texts),
        *(row[:2] for row in make_edge_case_rows(generator)),
        (None, texts[0]),
    ]
    grouped_df = label_near_duplicates(documents(spark, rows))
    assert_rows_equal(
        grouped_df.select(*RESULT_COLUMNS), brute_force.group_near_duplicates(rows)
    )
    assert_extra_columns_untouched(grouped_df)


def test_similar_pairs_match_brute_force_on_distinct_shingle_sets(
    spark, without_broadcast
):
    texts = [*make_near_duplicate_texts(TextGenerator()), None, " "]
    shingle_sets = [frozenset(brute_force.extract_shingles(text)) for text in texts]
    set_ids = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    overlapping = (
        (a, b)
        for a, b in combinations(sorted(set(set_ids)), 2)
        if shingle_sets[a] & shingle_sets[b]
    )
    scored_pairs = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in overlapping
    ]

    result = find_similar_pairs(documents(spark, [*enumerate(texts), (None, texts[0])]))
    assert_rows_equal(result.pairs, [pair for pair in scored_pairs if pair[2] >= 0.75])
    assert_rows_equal(
        result.members,
        [
            *zip(range(len(shingle_sets)), map(len, shingle_sets), set_ids),
            (None, len(shingle_sets[0]), 0),
        ],
    )


def test_empty_input_has_no_similar_pairs(spark):
    assert [df.collect() for df in find_similar_pairs(documents(spark, []))] == [[], []]


def test_custom_parameters_match_brute_force_on_short_texts(spark):
    generator = TextGenerator(seed=1, n_words=14)
    rows = [(doc_id, generator.text(3 + doc_id % 8)) for doc_id in range(150)]
    grouped_df = label_near_duplicates(
        documents(spark, rows), threshold=0.6, shingle_words=2, n_orders=5
    )
    assert_rows_equal(
        grouped_df.select(*RESULT_COLUMNS),
        brute_force.group_near_duplicates(rows, "0.6", 2),
    )


def test_deduplicates_to_one_row_per_group_with_inclusive_threshold(spark):
    rows = [
        (7, "a b c d e f g h"),
        (3, "a b c d e f g"),
        (4, "p q r s t u v w"),
        (5, "p q r s t u"),
    ]
    rows += [(8, "twice"), (8, "twice"), (None, "twice"), (10, None), (11, "")]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(3,), (4,), (5,), (8,), (10,), (11,)]
    )
    assert_extra_columns_untouched(deduplicated_df)


def test_long_chain_across_partitions_merges_into_one_component(spark):
    labels_df = spark.range(402).selectExpr("id", "id AS label")
    edges_df = spark.range(400).selectExpr("id AS a", "id + 1 AS b").repartition(4)
    with Scratch(spark, "test") as scratch:
        sizes_df = (
            merge_connected_labels(labels_df, edges_df, scratch)
            .groupBy("label")
            .count()
        )
        assert sorted(size for _, size in collect_rows(sizes_df)) == [1, 401]


def count_candidate_pairs(pairs: list[tuple], ratio: Fraction, n_orders: int) -> int:
    columns = {}
    for side, token_sets in zip("ab", zip(*pairs)):
        columns[f"{side}_size"] = [len(tokens) for tokens in token_sets]
        columns[f"{side}_shared"] = [
            mix(np.array(list(tokens), np.uint64)).tobytes() for tokens in token_sets
        ]
    batch = pa.record_batch(columns)
    for order in range(1, n_orders):
        batch = batch.filter(prefixes_overlap(batch, ratio, order))
    return len(batch)


@settings(deadline=None)
@given(st.sets(st.integers(1, 14), min_size=1), st.sets(st.integers(1, 14), min_size=1))
def test_additional_prefix_filters_never_reject_similar_pairs(a, b):
    if 2 * len(a & b) >= len(a | b):
        assert count_candidate_pairs([(a, b)], Fraction(1, 2), n_orders=6) == 1


def test_additional_prefix_filters_reject_most_low_overlap_pairs():
    pairs = [
        (range(start, start + 40), range(start + 38, start + 78))
        for start in range(0, 20_000, 100)
    ]
    candidate_counts = [
        count_candidate_pairs(pairs, Fraction(3, 4), n_orders) for n_orders in (1, 2, 4)
    ]
    assert (
        candidate_counts[0] == 200
        and candidate_counts[1] < 120
        and candidate_counts[2] < 40
    )


def test_zero_threshold_raises_value_error(spark):
    with pytest.raises(ValueError):
        label_near_duplicates(documents(spark, []), threshold=0)
