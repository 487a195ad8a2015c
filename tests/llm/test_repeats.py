"""Duplicate substring removal, checked against a brute-force count of all windows."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import burrows_wheeler, ragged
from shelfwise.llm.repeats import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.corpora import (
    TextGenerator,
    assert_extra_columns_untouched,
    documents,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=30), min_size=1, max_size=6), st.integers(1, 12)
)
def test_lcp_array_matches_brute_force_up_to_limit(strings, limit):
    symbols = burrows_wheeler.add_terminators(*ragged.unpack(pa.array(strings)))
    suffix_array = burrows_wheeler.suffix_array(symbols)
    uniquely_terminated = [
        symbol or i - len(symbols) for i, symbol in enumerate(symbols.tolist())
    ]
    suffixes = sorted(uniquely_terminated[i:] for i in range(len(symbols)))
    assert [uniquely_terminated[i:] for i in suffix_array] == suffixes
    expected = [0] + [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip(suffixes, suffixes[1:])
    ]
    assert (
        burrows_wheeler.lcp_array(symbols[suffix_array - 1], limit).tolist() == expected
    )


def test_weights_are_treated_as_occurrence_counts():
    data, offsets = ragged.unpack(pa.array(["abcd", "wxyz", "bcde"]))
    is_repeated = burrows_wheeler.repeated_windows(
        data, offsets, np.array([1, 2, 1]), 3
    )
    assert np.flatnonzero(is_repeated).tolist() == [1, 4, 5, 8]


@pytest.mark.parametrize(
    "min_bytes, max_anchor_pieces", [(200, 4096), (200, 3), (13, 50)]
)
def test_removed_ranges_match_brute_force(spark, min_bytes, max_anchor_pieces):
    generator = TextGenerator()
    original = generator.text(300)
    passage = generator.text(60)
    line = generator.text(18)
    at_min, below_min, split_text = (
        "".join(generator.random.choices("xyzvw", k=n)) for n in (200, 199, 300)
    )
    texts = [
        *[original] * 3,
        *(generator.edited(original, 1 + i) for i in range(8)),
        *(
            f"{generator.text(i * 3)} {shared} {generator.text(40)}"
            for i in range(12)
            for shared in (passage, line)
        ),
        *[f"1{at_min}2", f"3{at_min}4", f"1{below_min}2", f"3{below_min}4"],
        *[split_text, split_text[:150], split_text[150:]],
        *[
            "q" * 200,
            "h" * 201,
            "ab" * 101,
            "uf" * 100 + "u",
            "word " * 700,
            "é" + "0123456789" * 21,
        ],
        f"{generator.text(30)} {(repeated_passage := generator.text(50))} {generator.text(30)} {repeated_passage}",
    ]
    rows = [*enumerate(texts), *(row[:2] for row in make_edge_case_rows(generator))]
    expected = [
        (doc_id, kept, [{"start": start, "end": end} for start, end in removed])
        for (doc_id, _), (kept, removed) in zip(
            rows, brute_force.without_repeats([row[1] for row in rows], min_bytes)
        )
    ]
    result_df = remove_duplicate_substrings(
        documents(spark, rows), min_bytes, max_anchor_pieces
    )
    assert_rows_equal(result_df.select("doc_id", "kept_bytes", "removed"), expected)
    assert_extra_columns_untouched(result_df)
