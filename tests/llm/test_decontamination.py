"""Tests for benchmark contamination detection on synthetic questions and documents."""

import pyarrow as pa
import pytest

from shelfwise.llm.canonical import LITERAL, NAME, NUMBER, UNIT, canonicalise
from shelfwise.llm.decontamination import LeakRule, drop_leaks, flag_leaks
from shelfwise.session import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    TextGenerator,
    assert_extra_columns_untouched,
    documents,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal

ITEM_TEMPLATE = "{} walks {} {} to see {}, and then {} walks {} {} with {} to the lake. How far did {} walk before meeting {}?"
BENCHMARK_ITEM = ITEM_TEMPLATE.format(
    "Ada", 3, "miles", "Bo", "Ada", 3, "miles", "Bo", "Ada", "Bo"
)
PROSE = "which of these animals sleeps through the whole winter in a burrow that it has lined with dry grass and moss"


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def test_canonicalise_replaces_numbers_names_and_units_with_placeholders():
    tokens = canonicalise(
        pa.array(["If Émile ran 1,200.5km in two hours, 7", "miles 日本"])
    )
    assert tokens.kinds.tolist() == [
        LITERAL,
        NAME,
        LITERAL,
        NUMBER,
        UNIT,
        LITERAL,
        NUMBER,
        UNIT,
        NUMBER,
        *[LITERAL] * 3,
    ]
    assert tokens.offsets.tolist() == [0, 9, 12]


def test_flags_only_copies_and_consistent_rewrites(spark, without_broadcast):
    generator = TextGenerator()
    cases = [
        (BENCHMARK_ITEM, [1], False),
        (BENCHMARK_ITEM.upper().replace(" ", "!\n"), [1], False),
        (
            ITEM_TEMPLATE.format(
                "Cy", "4.5", "km", "Dee", "Cy", "4.5", "km", "Dee", "Cy", "Dee"
            ),
            [1],
            True,
        ),
        (
            ITEM_TEMPLATE.format(
                "Cy", 4, "km", "Dee", "Eli", 5, "yards", "Flo", "Gus", "Hal"
            ),
            [],
            False,
        ),
        (f"{PROSE} {BENCHMARK_ITEM}", [1, 2], False),
        (" ".join(PROSE.split()[3:16]), [2], False),
        (" ".join(PROSE.split()[3:15]), [], False),
        ("name the largest moon of Saturn", [3], True),
        ("yes or no", [], False),
    ]
    items = [
        (1, BENCHMARK_ITEM),
        (2, PROSE),
        (2, PROSE),
        (3, "name the largest moon of Jupiter"),
        (4, "yes or no"),
        (5, None),
    ]
    rows = [
        (i, f"{generator.text(40)} {text} {generator.text(40)}")
        for i, (text, *_) in enumerate(cases)
    ]
    split_item_rows = [
        (50, " ".join(PROSE.split()[:11])),
        (51, " ".join(PROSE.split()[11:])),
    ]
    clean_rows = split_item_rows + make_edge_case_rows(generator)
    flagged_df = flag_leaks(
        documents(
            spark, [*rows, *clean_rows, (None, f"{generator.text(90_000)} {PROSE}")]
        ),
        benchmark(spark, items),
    )
    expected = [
        (i, bool(ids), ids, reparameterised)
        for i, (_, ids, reparameterised) in enumerate(cases)
    ]
    expected += [(row[0], False, [], False) for row in clean_rows] + [
        (None, True, [2], False)
    ]
    assert_rows_equal(
        flagged_df.select("doc_id", "contaminated", "item_ids", "reparameterised"),
        expected,
    )
    assert_extra_columns_untouched(flagged_df)


def test_flags_rewrites_of_items_with_many_placeholders(spark):
    items = [
        (1, "If Tom drives 60 miles in 2 hours, how far in 5 hours?"),
        (2, "Ada 3 kg, Bo 4 kg and Ada 5 kg, Bo 6 kg: total?"),
        (3, "find the mean of 3, 5, 7, 9, 11, 13, 15, 17, 19, 21"),
        (4, "2 4 8 16 32 64"),
    ]
    cases = [
        ("If Ann drives 80 km in 3 hours, how far in 7 hours?", [1], True),
        ("If Ann drives 80 km in 3 hours, how far in 7 days?", [], False),
        ("km in 3 hours, how far in 7", [], False),
        ("Cy 7 lb, Dee 8 lb and Cy 9 lb, Dee 2 lb: total?", [2], True),
        ("Cy 7 lb, Dee 8 oz and Eli 9 g, Flo 2 mg: total?", [], False),
        ("Cy 7 lb, Dee 8 lb and Cy 9 lb, Dee 2 lb", [], False),
        ("find the mean of 2, 4, 6, 8, 10, 12, 14, 16, 18, 20", [3], True),
        ("2 4 8 16 32 64", [4], False),
        ("1 2 3 4 5 6", [], False),
    ]
    generator = TextGenerator()
    rows = [
        (i, f"{generator.text(20)} {text} {generator.text(20)}")
        for i, (text, *_) in enumerate(cases)
    ]
    flagged_df = flag_leaks(documents(spark, rows), benchmark(spark, items))
    expected = [
        (i, ids, reparameterised) for i, (_, ids, reparameterised) in enumerate(cases)
    ]
    assert_rows_equal(
        flagged_df.select("doc_id", "item_ids", "reparameterised"), expected
    )


def test_flags_rewrites_with_multiword_names_pronouns_and_case_changes(spark):
    question = "{} bought {} apples at the market in {} and gave half of {} apples away, so how many does {} have now?"
    rewrites = [
        ("Mary Ann", "twenty five", "New York", "her", "she"),
        ("John", 9, "May", "his", "he"),
    ]
    texts = [
        case_fn(question.format(*values))
        for values in rewrites
        for case_fn in (str, str.lower, str.upper)
    ]
    items_df = benchmark(
        spark, [(1, question.format("Maria", 12, "June", "her", "she"))]
    )
    flagged_df = flag_leaks(
        documents(
            spark, enumerate(f"Some preamble. {text} The end." for text in texts)
        ),
        items_df,
    )
    assert_rows_equal(
        flagged_df.select("item_ids", "reparameterised"), [([1], True)] * len(texts)
    )


def test_matches_short_items_and_non_bmp_text(spark):
    gothic = " ".join(chr(0x10330 + i) * 3 for i in range(9))
    items_df = benchmark(spark, [(1, "Name the largest planet"), (2, gothic)])
    docs_df = documents(
        spark,
        enumerate(
            ["name the largest planet!", "Name the largest", gothic, gothic[::-1]]
        ),
    )
    expected = [
        (0, False, [], [1]),
        (1, False, [], []),
        (2, True, [2], []),
        (3, False, [], []),
    ]
    assert_rows_equal(
        flag_leaks(docs_df, items_df).select(
            "doc_id", "contaminated", "item_ids", "short_item_ids"
        ),
        expected,
    )
    assert_rows_equal(
        drop_leaks(docs_df, items_df, LeakRule(min_tokens=4)).select("doc_id"),
        [(1,), (3,)],
    )


def test_leaks_match_brute_force_alignment(spark):
    generator = TextGenerator(seed=6, n_words=60)
    names = ["Ada", "Bo", "Cy", "Dee"]
    rng = generator.random

    def sample_replacement(token: str) -> str:
        return (
            rng.choice(names)
            if token.istitle()
            else str(rng.randint(1, 4)) if token.isdigit() else token
        )

    def rewrite_item(item: str) -> str:
        replacements = {token: sample_replacement(token) for token in item.split()}
        start = rng.choice([0, 0, 3, 9])
        tokens = [
            sample_replacement(token) if rng.random() < 0.3 else replacements[token]
            for token in item.split()[start:]
        ]
        return " ".join(
            token if rng.random() < 0.97 else generator.vocabulary[0]
            for token in tokens
        )

    items = [
        " ".join(
            f"{generator.text(2)} {sample_replacement(rng.choice('A1a'))}"
            for _ in range(n)
        )
        for n in range(2, 14)
    ]
    texts = [
        f"{rewrite_item(rng.choice(items))} {rewrite_item(rng.choice(items))}"
        for _ in range(150)
    ]
    expected = [
        [i for i, item in enumerate(items) if brute_force.contains_item(text, item)]
        for text in texts
    ]
    assert {len(ids) for ids in expected} == {0, 1, 2}
    flagged_df = flag_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    assert_rows_equal(
        flagged_df.select("doc_id", "item_ids"), list(enumerate(expected))
    )


def test_ignored_instruction_alone_is_not_a_leak(spark):
    generator = TextGenerator(seed=3)
    items = [
        (
            None if i == 0 else i,
            f"{PROSE} {generator.vocabulary[-i - 1]} {generator.text(12)}",
        )
        for i in range(6)
    ]
    docs_df = documents(spark, [(1, PROSE), (2, items[0][1]), (3, items[4][1])])
    assert_rows_equal(
        drop_leaks(docs_df, benchmark(spark, items), LeakRule(ignore=(PROSE,))).select(
            "doc_id"
        ),
        [(1,)],
    )


@pytest.mark.parametrize("n_questions", [50, 51])
def test_flags_shared_passage_regardless_of_question_count(spark, n_questions):
    generator = TextGenerator(seed=4)
    rule = LeakRule(ignore=(PROSE,))
    prefix = generator.text(40)
    suffix = generator.text(40)
    passage = f"{prefix} {BENCHMARK_ITEM} {suffix}"
    passage_item_ids = list(range(100, 100 + n_questions))
    questions = {
        i: f"{generator.vocabulary[-i - 1]} {generator.text(12)}"
        for i in [*range(60), *passage_item_ids]
    }
    items_df = benchmark(
        spark,
        [
            (i, f"{PROSE} {passage * (i in passage_item_ids)} {text}")
            for i, text in questions.items()
        ],
    )
    cases = [
        (passage, passage_item_ids, False),
        (f"{PROSE} {passage} {questions[107]}", passage_item_ids, False),
        (passage.replace("Ada", "Cy"), passage_item_ids, True),
        (" ".join(suffix.split()[:13]), passage_item_ids, False),
        (f"{PROSE} {questions[7]}", [7], False),
        (f"{PROSE} {PROSE} {PROSE}", [], False),
        (" ".join(suffix.split()[:12]), [], False),
    ]
    docs_df = documents(spark, [(i, text) for i, (text, *_) in enumerate(cases)])
    expected = [
        (i, ids, reparameterised) for i, (_, ids, reparameterised) in enumerate(cases)
    ]
    assert_rows_equal(
        flag_leaks(docs_df, items_df, rule).select(
            "doc_id", "item_ids", "reparameterised"
        ),
        expected,
    )
    assert_rows_equal(
        drop_leaks(docs_df, items_df, rule).select("doc_id"), [(5,), (6,)]
    )


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_leaks(
            documents(spark, [(1, BENCHMARK_ITEM), (2, None)]), benchmark(spark, [])
        ).count()
        == 2
    )
