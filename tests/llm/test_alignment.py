"""Test cross-tokenizer alignment against a reference that tokenizes and aligns one whole text at a time."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, unhex

from shelfwise.llm import queries, vocabularies
from shelfwise.llm.alignment import (
    align_tokens,
    count_links,
    format_alignment,
    score_links,
    get_token_groups,
)
from shelfwise.llm.vocabularies import BatchEncoder, Vocabulary
from shelfwise.workspace import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    TextGenerator,
    assert_extra_columns_untouched,
    documents,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal, data_folder, collect_rows, select

TOKENIZER_PATHS = [
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in queries.ALIGNED_VOCABULARIES
]
A, B = map(Vocabulary.read, TOKENIZER_PATHS)
METRIC_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
# Synthetic text fragments covering the cases where tokenizers differ most.
TEXT_FRAGMENTS = (
    *(" ", " ", " ", "  ", "\n", "\r\n", "\t", " ", "　", "\x00", "\x1f", "�"),
    *(
        "the",
        "Word",
        "it",
        "'s",
        "'ll",
        "12345",
        "...",
        ",",
        "é",
        "日本",
        "😀",
        "<s>",
        "<|endoftext|>",
        "<0x41>",
    ),
)


@pytest.fixture(scope="module")
def plain():
    return brute_force.Alignment(*TOKENIZER_PATHS)


def make_random_texts(
    n_texts: int, fragments: tuple[str, ...] = TEXT_FRAGMENTS
) -> list[str]:
    rng = random.Random(n_texts)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(n_texts)
    ]


@pytest.mark.parametrize("cache_bytes", [0, 1 << 30])
@pytest.mark.parametrize(
    "scraps", [TEXT_FRAGMENTS, (*TEXT_FRAGMENTS, "▁")], ids=["faithful", "lossy"]
)
def test_per_word_encoding_matches_whole_text_encoding(
    plain, monkeypatch, cache_bytes, scraps
):
    monkeypatch.setattr(vocabularies, "_CACHE_BYTES", cache_bytes)
    encoder = BatchEncoder([A, B])
    for texts in (
        make_random_texts(3000, scraps),
        [None, ""],
        make_random_texts(2000, scraps),
    ):
        expected = [plain.groups(text) for text in texts]
        for side, (ids, _, offsets) in enumerate(
            encoder.encode(pa.array(texts, pa.string()))
        ):
            actual = [
                ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
            ]
            assert actual == [
                [token_id for group in groups for token_id in group[side]]
                for groups in expected
            ]


@pytest.mark.parametrize("max_broadcast_pairs", [10**6, 300, 0])
def test_edge_case_alignments_and_scores_match_reference_at_any_broadcast_threshold(
    spark, plain, max_broadcast_pairs
):
    texts = [
        *make_random_texts(60),
        "a▁b",
        "er" * 3000,
        "=" * 5001,
        f"{'er' * 90} {'er' * 5}",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(TextGenerator())]
    assert (
        max(len(a) * len(b) for text in texts for a, b in plain.groups(text)) > 100_000
    )
    aligned = materialize(align_tokens(documents(spark, rows), A, B), "aligned")
    with_notation = aligned.withColumns(
        {
            "notation": format_alignment("alignment"),
            "rare": lit(1),
            "n_best": lit("old"),
        }
    )
    scored = score_links(with_notation, count_links(aligned), max_broadcast_pairs)
    assert_rows_equal(
        scored.filter("rare = 1").select(*METRIC_COLUMNS, "notation"), plain.rows(rows)
    )
    assert_extra_columns_untouched(scored)


def test_token_groups_and_link_counts_match_known_example(spark):
    # " 12" is a single token (1105) in A, and a space plus two digit tokens in B. " the" is token 262 in A.
    aligned = align_tokens(
        documents(spark, [(1, "the 12 the"), (2, "12"), (3, None)]), A, B
    )
    groups = dict(collect_rows(aligned.select("doc_id", get_token_groups("alignment"))))
    assert [group["a_ids"] for group in groups[1]] == [[262], [1105], [262]] and groups[
        3
    ] == []
    (the_id,), number_ids, _ = (group["b_ids"] for group in groups[1])
    assert len(number_ids) == 3
    assert_rows_equal(
        count_links(aligned),
        [
            (262, the_id, 1, True),
            *((1105, token_id, 2, True) for token_id in number_ids),
        ],
    )


def test_invalid_utf8_has_no_tokens(spark):
    docs = documents(spark, [(1, "x")]).withColumn(
        "text", unhex(lit("61FF62")).cast("string")
    )
    assert_rows_equal(
        align_tokens(docs, A, B).select(*METRIC_COLUMNS[:5]), [(1, 0, 0, 0, 0)]
    )


def test_token_alignments_query_matches_reference(spark, plain):
    input_dir = data_folder("sf0.001")
    rows = plain.rows(select(input_dir, "SELECT doc_id, text FROM documents"))
    expected = [
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in rows
    ]
    assert_rows_equal(queries.token_alignments(spark, input_dir), expected)
