"""Tests for sequential pattern mining: long histories and shuffle size."""

from collections import Counter
from itertools import combinations, groupby

import numpy as np

from shelfwise.ml.patterns import find_sequences
from shelfwise.session import create_small_dataframe
from tests.support import assert_rows_equal, collect_stage_metrics

EVENTS_SCHEMA = "actor bigint, day int, item string"


def test_histories_spanning_multiple_bitmap_words(spark, monkeypatch):
    monkeypatch.setattr("shelfwise.ml.sequences.PATTERNS_PER_PASS", 7)
    rng = np.random.default_rng(0)
    events = []
    support = Counter()
    for actor in range(30):
        history = {
            (int(rng.choice([0, 62, 63, 64, 127, 128, 199])), "abc"[rng.integers(3)])
            for _ in range(6)
        }
        events += [
            (actor, *entry)
            for entry in [*history, *((day, f"own{actor}") for day in range(200))]
        ]
        subsequences = (
            subsequence
            for size in (1, 2, 3)
            for subsequence in combinations(sorted(history), size)
        )
        grouped_by_day = (
            groupby(subsequence, lambda entry: entry[0]) for subsequence in subsequences
        )
        support.update(
            {
                tuple(
                    tuple(item for _, item in day_events) for _, day_events in pattern
                )
                for pattern in grouped_by_day
            }
        )
    actual = find_sequences(
        create_small_dataframe(spark, events, EVENTS_SCHEMA),
        "actor",
        "day",
        "item",
        0.1,
        3,
    )
    assert_rows_equal(
        actual, [(pattern, n) for pattern, n in support.items() if n >= 3]
    )


def test_shuffle_does_not_replicate_sequences_per_frequent_item(spark):
    events = spark.range(20 * 60 * 300).selectExpr(
        "id % 20 AS item", "id div 20 % 60 AS day", "id div 1200 AS actor"
    )
    events = events.filter("pmod(hash(item, day, actor), 2) = 0")
    stages = collect_stage_metrics(
        spark, lambda: find_sequences(events, "actor", "day", "item", 0.5, 2).toArrow()
    )
    assert max(stage.shuffleWriteBytes() for stage in stages) < 10 * events.count()


def test_empty_input_returns_no_patterns(spark):
    assert find_sequences(
        create_small_dataframe(spark, [], EVENTS_SCHEMA), "actor", "day", "item", 0.5, 3
    ).isEmpty()
