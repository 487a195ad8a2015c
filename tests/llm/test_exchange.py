"""Tests for corpus-wide counts of packed keys."""

from collections import Counter

import numpy as np
import pyarrow as pa

from shelfwise.llm import exchange
from shelfwise.llm.hashing import split_words
from shelfwise.llm.rows import keyed_texts
from tests.llm.corpora import TextGenerator, documents
from tests.support import collect_rows


def test_multi_hop_shuffle_returns_totals_and_selects_each_key_once(
    spark, several_hops
):
    class WordCounts:
        def __init__(self, rows):
            self.words = " ".join(rows["text"].to_pylist()).split()
            hashes = split_words(rows["text"]).hashes
            self.keys = exchange.Keys(hashes, hashes)

        def finish(self, counts):
            return pa.table({"word": self.words, **counts._asdict()})

    generator = TextGenerator()
    texts = [generator.text(i) for i in range(150)]
    keyed_df = keyed_texts(documents(spark, enumerate(texts)))
    schema = "word string, totals bigint, chosen boolean"
    counts_df = exchange.with_corpus_counts(keyed_df, WordCounts, schema, np.uint32, 6)
    rows = collect_rows(counts_df)
    expected = Counter(" ".join(texts).split())
    assert len(rows) == expected.total() and all(
        total == expected[word] for word, total, _ in rows
    )
    assert sorted(word for word, _, chosen in rows if chosen) == sorted(expected)


def test_fan_out_per_hop_is_within_limit(spark):
    assert len(exchange.Shards.for_keys(spark, 1e9).hops) == 1
    hops = exchange.Shards.for_keys(spark, 2e13).hops
    assert hops[-1] * exchange.SHARD_KEYS >= 2e13
    assert all(
        next_shards // prev_shards <= exchange.FAN_OUT
        for prev_shards, next_shards in zip((1, *hops), hops)
    )
