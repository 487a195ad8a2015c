"""Tests for the multi-index Hamming join and near-duplicate grouping, compared with all-pairs brute force."""

from itertools import combinations

import numpy as np
import pytest

from shelfwise.expected import load_expected_sql
from shelfwise.llm import hamming_join, queries
from shelfwise.llm.hamming_join import HammingJoin, MultiIndex
from shelfwise.llm.minhash import (
    group_by_minhash,
    choose_index,
    miss_probability,
    signatures,
)
from shelfwise.session import create_small_dataframe
from shelfwise.workspace import Scratch
from tests.llm import brute_force
from tests.llm.corpora import (
    TextGenerator,
    assert_extra_columns_untouched,
    documents,
    make_edge_case_rows,
)
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.mark.parametrize(
    "index", [MultiIndex(4, 5, errors=1, bits=2), MultiIndex(3, 6, errors=2, bits=9)]
)
def test_hamming_join_returns_exactly_the_pairs_within_radius(
    spark, without_broadcast, monkeypatch, index
):
    monkeypatch.setattr(hamming_join, "PART_ROWS", 12)
    rng = np.random.default_rng(0)
    noise = rng.integers(1 << index.bits, size=(150, index.length))
    matrix = np.where(rng.random(noise.shape) < 0.35, noise, 0).astype(index.dtype)
    labels = [0 if i < 70 else i // 2 for i in range(len(matrix))]
    rows = [(i, labels[i], row.tobytes(), i * 1000) for i, row in enumerate(matrix)]
    distances = {
        (a, b): (matrix[a] != matrix[b]).sum()
        for a, b in combinations(range(150), 2)
        if labels[a] != labels[b]
    }
    assert {index.radius, index.radius + 1} <= set(distances.values())
    with Scratch(spark, "test") as scratch:
        signatures_df = scratch.store(
            create_small_dataframe(
                spark, rows, "set bigint, label bigint, signature binary, weight bigint"
            )
        )
        pairs_df = HammingJoin(signatures_df, index, scratch).pairs_across(
            signatures_df
        )
        assert_rows_equal(
            pairs_df,
            [pair for pair, distance in distances.items() if distance <= index.radius],
        )


@pytest.mark.parametrize("n_shared, n_own", [(8, 1), (160, 20)])
def test_distances_at_threshold_are_binomial_and_within_radius(n_shared, n_own):
    index, n_pairs = choose_index(0.8), 5000
    elements = np.random.default_rng(1).integers(
        2**64, size=(n_pairs, n_shared + 2 * n_own), dtype=np.uint64
    )
    offsets = np.arange(n_pairs + 1) * (n_shared + n_own)
    left, right = (
        signatures(subset.ravel(), offsets, index)
        for subset in (elements[:, n_own:], elements[:, :-n_own])
    )
    distances = (left != right).sum(axis=1)
    mismatch_prob = 0.2 * (1 - 0.5**index.bits)
    assert distances.mean() == pytest.approx(index.length * mismatch_prob, rel=0.01)
    assert distances.var() == pytest.approx(
        index.length * mismatch_prob * (1 - mismatch_prob), rel=0.1
    )
    assert distances.max() <= index.radius and miss_probability(index, 0.8) <= 1e-6


@pytest.mark.parametrize("threshold, width", [("0.8", 2), ("0.75", 5)])
def test_groups_match_brute_force(spark, without_broadcast, threshold, width):
    generator = TextGenerator(3)
    chain = [generator.text(120)]
    original = generator.text(100)
    passage = generator.text(60)
    for _ in range(12):
        chain.append(generator.edited(chain[-1], 10 // width))
    variants = [generator.edited(original, i % 8) for i in range(120)]
    # The first two have a Jaccard similarity of exactly 0.8 on bigrams; the third is below the threshold.
    boundary_cases = [
        "a b c d e",
        "A B C D E f",
        "g a b c d e h i",
        "one",
        "ONE",
        "one two",
        "two one",
    ]
    texts = [
        *reversed(chain),
        *variants,
        *(f"{passage} {generator.text(15)}" for _ in range(40)),
        *boundary_cases,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(generator), (None, original)]
    grouped_df = group_by_minhash(documents(spark, rows), float(threshold), width)
    expected = brute_force.group_near_duplicates(
        [row[:2] for row in rows], threshold, width
    )
    assert_rows_equal(
        grouped_df.select("doc_id", "n_shingles", "component_id", "kept"),
        [(*row, row[0] == row[2]) for row in expected],
    )
    assert_extra_columns_untouched(grouped_df)


def test_components_match_reference_sql_on_sample_data(spark, data_dir):
    assert_matches_sql(
        queries.minhash_components(spark, data_dir),
        data_dir,
        load_expected_sql("minhash_components"),
    )
