"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfwise.session import create_small_dataframe

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "_row",
    "key",
    "block",
    "label",
    "text_hash",
    "part",
    "turn",
    "_salt",
    "_record",
    "_aside_0",
    "a.b",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang[, source]]) rows and add the `CONFLICTING_COLUMNS`."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    df = create_small_dataframe(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    return df.repartition(n_partitions).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
    )


def assert_extra_columns_untouched(result: DataFrame) -> None:
    values = (
        result.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS))
        .distinct()
        .collect()
    )
    assert [tuple(row) for row in values] == [("mine",) * len(CONFLICTING_COLUMNS)]


class TextGenerator:
    """Generates deterministic text from a synthetic vocabulary with a skewed word frequency distribution."""

    def __init__(self, seed: int = 0, n_words: int = 2000):
        self.random = random.Random(seed)
        self.vocabulary = [
            "".join(self.random.choices("bdgklmnprstaeiouäé", k=3 + i % 7))
            for i in range(n_words)
        ]

    def words(self, n: int) -> list[str]:
        return [
            self.vocabulary[int(len(self.vocabulary) ** self.random.random()) - 1]
            for _ in range(n)
        ]

    def text(self, n: int) -> str:
        return " ".join(self.words(n))

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for i in self.random.sample(range(len(words)), n_edits):
            words[i] = self.random.choice(self.vocabulary)
        return " ".join(words)


def make_edge_case_rows(
    generator: TextGenerator, long_words: int = 30_000
) -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate ids and duplicate rows."""
    duplicate_row = (9005, generator.text(60), "en", "web")
    return [
        (9001, None, "en", "web"),
        (9002, "", None, None),
        (9003, " \t\r\n ", "en", None),
        (9004, generator.text(long_words), "en", "web"),
        duplicate_row,
        duplicate_row,
        (9006, generator.text(50), None, "web"),
        (9006, generator.text(70), "en", "web"),
        (None, generator.text(40), "en", "web"),
        (None, None, None, None),
        (-(2**62), "日本語 😀 no break \x00 İ", "ja", "é"),
    ]
