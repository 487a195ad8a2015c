"""Exact BM25 top-k retrieval for a batch of queries.

Joining queries to postings produces (queries x articles) rows for a common term, so those pairs are never shuffled.
Articles are hash-partitioned into blocks and queries into lanes. Each (lane, block) tile is scored in one task, which
emits only the top k articles per query. Within a tile, score upper bounds prune postings that cannot put an article in
the top k, as in the MaxScore method of Turtle and Flood (1995). The remaining candidate articles are scored on all of
the query's terms, so the result matches the full join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    col,
    count,
    explode,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.operators.blocks import hash_to_block, group_by_block
from shelfwise.operators.runs import expand_runs, batch_runs
from shelfwise.operators.skew import salted_join
from shelfwise.operators.topk import top_per_group
from shelfwise.search.analyzer import Analyzer
from shelfwise.search.index import CollectionStatistics, InvertedIndex
from shelfwise.workspace import materialize

# Compare scores at this precision so that floating-point summation order cannot break a tie.
SCORE_DECIMALS = 6
# Duplicate articles are pruned only when postings match more than this many queries on average.
MAX_FAN_OUT = 4
POSTINGS_PER_BLOCK = 3_000_000
TERMS_PER_LANE = 200_000
PAIRS_AT_A_TIME = 200_000


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: `k1` controls term frequency saturation and `b` controls document length normalization."""

    k1: float = 1.2
    b: float = 0.75

    def strength(
        self,
        tf: Column | np.ndarray,
        doc_length: Column | np.ndarray,
        avg_length: float,
    ) -> Column | np.ndarray:
        """Return a posting's term frequency weight before IDF is applied, between 0 and k1 + 1."""
        return (
            tf
            * (self.k1 + 1)
            / (tf + self.k1 * (1 - self.b + self.b * doc_length / avg_length))
        )


def rank_articles(
    index: InvertedIndex,
    queries: DataFrame,
    analyzer: Analyzer,
    k: int = 10,
    model: Bm25 = Bm25(),
) -> DataFrame:
    """Return the top `k` articles for each (query_id, text) row as (query_id, rank, doc_id, score).

    Repeated query terms count once. Ties are broken by lowest doc_id.
    """
    stats = index.statistics()
    query_terms = extract_query_terms(queries, analyzer)
    return rank_top_k_per_model(
        get_postings(index, query_terms), query_terms, stats, k, [model]
    ).drop("model")


def extract_query_terms(queries: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return (query_id, term) for each distinct term in each query."""
    return analyzer.analyze(queries, "query_id").select(
        "query_id", explode(array_distinct("terms")).alias("term")
    )


def get_postings(index: InvertedIndex, query_terms: DataFrame) -> DataFrame:
    """Return the postings for terms that appear in at least one query."""
    return index.postings.join(
        query_terms.select("term").distinct(), "term", "left_semi"
    )


def rank_top_k_per_model(
    postings: DataFrame,
    query_terms: DataFrame,
    stats: CollectionStatistics,
    k: int,
    models: Sequence[Bm25],
) -> DataFrame:
    """Rank articles as in `rank_articles` for each model, with its zero-based index in the `model` column.

    `postings` must contain all postings for the terms in `query_terms` (query_id, term). The models share the
    shuffled postings, so each additional model adds only its own result rows.
    """
    postings = materialize(
        postings.select("term", "doc_id", "tf", "doc_length"), "postings"
    )
    doc_freqs = postings.groupBy("term").agg(count("*").alias("doc_freq"))
    terms = materialize(
        salted_join(query_terms, doc_freqs, ["term"], spread_by=["query_id"]),
        "query-terms",
    )
    n_postings, (n_terms, n_pairs) = (
        postings.count(),
        terms.agg(count("*"), zeroifnull(F.sum("doc_freq"))).first(),
    )
    candidates = (
        postings
        if n_pairs <= MAX_FAN_OUT * n_postings
        else _prune_duplicate_articles(postings, k)
    )

    n_blocks = n_postings // POSTINGS_PER_BLOCK + 1
    n_cores = postings.sparkSession.sparkContext.defaultParallelism
    n_lanes = max(n_terms // TERMS_PER_LANE + 1, math.ceil(n_cores / n_blocks))
    block = hash_to_block("doc_id", n_blocks).alias("block")
    lane = hash_to_block("query_id", n_lanes).alias("lane")
    weighted_terms = terms.select(
        lane, "query_id", "term", stats.idf(col("doc_freq")).alias("idf")
    )
    lane_terms = weighted_terms.select("lane", "term").distinct()
    block_terms = postings.select(block, "term").distinct()
    tile_postings = salted_join(
        candidates.select(block, "*"), lane_terms, ["term"], keys_from=postings
    )
    tile_queries = salted_join(
        weighted_terms, block_terms, ["term"], spread_by=["query_id"]
    )

    key_schema = StructType(
        [terms.schema["query_id"], postings.schema["doc_id"]]
    ).toNullable()
    schema = key_schema.add("score", "double").add("model", "integer")

    def score_tile(query_table: pa.Table, posting_table: pa.Table) -> pa.Table:
        batches = (
            _Tile(query_table, posting_table).best(models, stats.avg_length, k)
            if len(posting_table)
            else []
        )
        return pa.Table.from_batches(batches, to_arrow_schema(schema))

    tile = col("lane") * n_blocks + col("block")
    left, right = (
        group_by_block(df.withColumn("tile", tile), n_lanes * n_blocks, "tile")
        for df in (tile_queries, tile_postings)
    )
    scores = left.cogroup(right).applyInArrow(score_tile, schema)
    top_k = top_per_group(
        scores,
        ["model", "query_id"],
        [F.round("score", SCORE_DECIMALS).desc(), "doc_id"],
        k,
    )
    return top_k.select("model", "query_id", "rank", "doc_id", "score")


def _prune_duplicate_articles(postings: DataFrame, k: int) -> DataFrame:
    """Keep the `k` lowest doc_ids among articles with identical postings; they always tie, so the rest cannot rank."""
    hashes = [
        bit_xor(xxhash64(lit(seed), "term", "tf", "doc_length")) for seed in range(2)
    ]
    fingerprints = postings.groupBy("doc_id").agg(struct(*hashes).alias("fingerprint"))
    return postings.join(
        top_per_group(fingerprints, ["fingerprint"], ["doc_id"], k),
        "doc_id",
        "left_semi",
    )


def _dictionary_encode(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in Spark's ascending sort order, and each input value's index into them."""
    dictionary = pc.unique(values).sort(null_placement="at_start")
    return dictionary, pc.index_in(values, dictionary).to_numpy().astype(np.int64)


class _Tile:
    """One block's postings, sorted by term and article, and one lane's query terms, sorted by query."""

    def __init__(self, query_terms: pa.Table, postings: pa.Table):
        (vocabulary, terms), (self.doc_ids, docs) = _dictionary_encode(
            postings["term"]
        ), _dictionary_encode(postings["doc_id"])
        self.tf = postings["tf"].to_numpy()
        self.doc_length = postings["doc_length"].to_numpy()
        self.keys, self.posting_of_row = np.unique(
            terms * len(self.doc_ids) + docs, return_inverse=True
        )
        self.terms, self.docs = np.divmod(self.keys, len(self.doc_ids))
        self.term_starts = self.terms.searchsorted(np.arange(len(vocabulary) + 1))

        query_terms = query_terms.filter(
            pc.is_in(query_terms["term"], vocabulary)
        ).sort_by("query_id", null_placement="at_start")
        self.query_ids, self.queries = _dictionary_encode(query_terms["query_id"])
        self.query_starts = self.queries.searchsorted(
            np.arange(len(self.query_ids) + 1)
        )
        self.asked = pc.index_in(query_terms["term"], vocabulary).to_numpy()
        self.idf = np.zeros(len(vocabulary))
        self.idf[self.asked] = query_terms["idf"].to_numpy()
        self.lengths = np.diff(self.term_starts)[self.asked]

    def best(
        self, models: Sequence[Bm25], avg_length: float, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of (query_id, doc_id, score, model) with each query's top `k` articles in the block."""
        for model_idx, model in enumerate(models):
            tf_weights = np.bincount(
                self.posting_of_row,
                model.strength(self.tf, self.doc_length, avg_length),
            )
            weights = self.idf[self.terms] * tf_weights
            impact_order = np.lexsort((-weights, self.terms))
            thresholds, cutoffs, costs = self._promising(weights[impact_order], k)
            for batch in batch_runs(costs, PAIRS_AT_A_TIME):
                entries = slice(
                    self.query_starts[batch.start], self.query_starts[batch.stop]
                )
                query_idx, doc_idx, scores = self._scores(
                    entries, cutoffs[entries], weights, impact_order
                )
                top = np.flatnonzero(scores >= thresholds[query_idx])
                top = top[
                    np.lexsort((-scores[top].round(SCORE_DECIMALS), query_idx[top]))
                ]
                top = top[
                    np.arange(len(top)) - query_idx[top].searchsorted(query_idx[top])
                    < k
                ]
                ids = {
                    "query_id": self.query_ids.take(query_idx[top]),
                    "doc_id": self.doc_ids.take(doc_idx[top]),
                }
                yield pa.record_batch(
                    ids
                    | {
                        "score": scores[top],
                        "model": np.full(len(top), model_idx, np.int32),
                    }
                )

    def _promising(
        self, sorted_weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the score threshold per query, number of postings to scan per query term, and pair count per query.

        `sorted_weights` holds each term's weights in descending order. A positive threshold is reached by at least
        k articles. With a query's terms sorted by descending max weight, an article's score is bounded by its weight
        for the first term it contains plus the max weights of all later terms.
        """
        starts = self.term_starts[self.asked]
        query_starts = self.query_starts[:-1]
        max_weights = sorted_weights[starts]
        kth_weights = np.where(
            self.lengths >= k, sorted_weights.take(starts + k - 1, mode="clip"), 0
        )
        thresholds = (
            np.maximum.reduceat(kth_weights, query_starts) - 2 * 10.0**-SCORE_DECIMALS
        )
        term_order = np.lexsort((max_weights, self.queries))
        remaining_bounds = np.empty(len(max_weights))
        prefix_sums = np.cumsum(max_weights[term_order]) - max_weights[term_order]
        remaining_bounds[term_order] = (
            prefix_sums - prefix_sums[query_starts][self.queries]
        )
        # NumPy orders complex numbers lexicographically, so this is a binary search within each term's postings.
        search_keys = self.asked - 1j * (thresholds[self.queries] - remaining_bounds)
        cutoffs = (self.terms - 1j * sorted_weights).searchsorted(
            search_keys, "right"
        ) - starts
        n_selected, n_truncated, full_cost = (
            np.add.reduceat(n, query_starts)
            for n in (cutoffs, cutoffs < self.lengths, self.lengths)
        )
        pruned_cost = n_selected * (1 + n_truncated)
        return (
            thresholds,
            np.where((pruned_cost < full_cost)[self.queries], cutoffs, self.lengths),
            np.minimum(pruned_cost, full_cost),
        )

    def _scores(
        self,
        entries: slice,
        cutoffs: np.ndarray,
        weights: np.ndarray,
        impact_order: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted (query index, article index, full score) for articles in each term's top `cutoffs` postings."""
        queries = self.queries[entries]
        terms = self.asked[entries].astype(np.int64)
        n_docs = len(self.doc_ids)
        is_truncated, (entry_idx, offsets) = cutoffs < self.lengths[
            entries
        ], expand_runs(cutoffs)
        postings = impact_order[self.term_starts[terms][entry_idx] + offsets]
        pairs, pair_idx = np.unique(
            queries[entry_idx] * n_docs + self.docs[postings], return_inverse=True
        )
        (query_idx, doc_idx), scores = np.divmod(pairs, n_docs), np.bincount(
            pair_idx, weights[postings] * ~is_truncated[entry_idx]
        )

        # For terms with truncated posting lists, look up the weight for each of the query's candidate articles.
        pair_starts = query_idx.searchsorted(queries)
        entry_idx, offsets = expand_runs(
            (query_idx.searchsorted(queries, "right") - pair_starts) * is_truncated
        )
        pair_idx = pair_starts[entry_idx] + offsets
        search_keys = terms[entry_idx] * n_docs + doc_idx[pair_idx]
        postings = np.minimum(self.keys.searchsorted(search_keys), len(self.keys) - 1)
        return (
            query_idx,
            doc_idx,
            scores
            + np.bincount(
                pair_idx,
                weights[postings] * (self.keys[postings] == search_keys),
                len(pairs),
            ),
        )
