"""Topic modeling using latent Dirichlet allocation (LDA) with variational inference (Blei, Ng and Jordan, 2003).

The model is a DataFrame with one row of topic weights per term, so vocabulary size is unbounded. Documents are
hash-partitioned into blocks. Each iteration joins a block with the model rows for its terms, infers its documents'
topics, and emits expected counts, which are summed by term. Even the most frequent term yields only one row per block.
Blocks are materialized once, with dictionary-encoded terms, and are not shuffled between iterations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from shelfwise.ml.linalg import to_list_array, to_numpy
from shelfwise.ml.training import require_rows
from shelfwise.operators.blocks import hash_to_block, choose_num_blocks
from shelfwise.operators.topk import top_per_group
from shelfwise.workspace import BucketedScratch, LoopState, Scratch, materialize

# Larger blocks amortize each model row over more postings. Inference processes a block one chunk (piece) at a time.
POSTINGS_PER_BLOCK = 6_000_000
POSTINGS_PER_PIECE = 20_000
_CORPUS_BLOCK_SCHEMA = (
    StructType()
    .add("block", LongType())
    .add("doc_ids", ArrayType(LongType()))
    .add("postings", BinaryType())
    .add("first_place", IntegerType())
    .add("new_terms", ArrayType(StringType()))
)
# Dirichlet priors for the document-topic and topic-term distributions.
_TOPIC_PRIOR, TERM_PRIOR = 1.0, 0.5
# Use few steps during training: converging before the topics stabilize would lock documents into arbitrary mixtures.
_STEPS_WHILE_FITTING, _STEPS_TO_SETTLE = 3, 25


@dataclass(frozen=True)
class BlockedCorpus:
    """A materialized corpus, partitioned into blocks.

    `pieces` holds chunks of whole documents, bucketed by `block`. `terms` lists each term's `uses` as (block, place),
    where `place` is the term's index in that block's dictionary.
    """

    pieces: DataFrame
    terms: DataFrame

    @classmethod
    def of(cls, term_counts: DataFrame) -> BlockedCorpus:
        """Build a corpus from (doc_id, term_counts) rows, where the counts are lists of (term, tf)."""
        spark = term_counts.sparkSession
        with Scratch(spark, "term-counts") as scratch:
            docs = scratch.store(term_counts.select("doc_id", "term_counts"))
            n_blocks = choose_num_blocks(
                spark,
                docs.agg(F.sum(size("term_counts"))).first()[0] or 0,
                POSTINGS_PER_BLOCK,
            )
            blocks = docs.withColumn(
                "block", hash_to_block("doc_id", n_blocks)
            ).groupBy("block")
            pieces = BucketedScratch(spark, "block", "topic-blocks").append(
                blocks.applyInArrow(_encode_block, _CORPUS_BLOCK_SCHEMA)
            )
        block_terms = pieces.select(
            "block", "first_place", posexplode("new_terms").alias("at", "term")
        )
        location = struct("block", (col("first_place") + col("at")).alias("place"))
        terms = materialize(
            block_terms.groupBy("term").agg(collect_list(location).alias("uses")),
            "block-terms",
        )
        return cls(pieces.select("block", "doc_ids", "postings"), require_rows(terms))


def _encode_block(documents: pa.Table) -> pa.Table:
    """Encode a block of documents as pieces that follow `_CORPUS_BLOCK_SCHEMA`.

    Postings are packed as a 3-row integer matrix of document index, term index and term frequency. Terms are indexed
    in order of first appearance, and each piece lists only the terms it introduces.
    """
    term_counts = documents["term_counts"].combine_chunks()
    pieces = []
    n_seen_terms = 0
    terms, tf = term_counts.flatten().flatten()
    encoded = terms.dictionary_encode(null_encoding="encode")
    doc_idx, term_idx, tf = map(
        to_numpy,
        (
            term_counts.value_parent_indices(),
            encoded.indices,
            tf.fill_null(0).cast("int32"),
        ),
    )
    for start, end in pairwise(
        np.unique([0, *doc_idx[::POSTINGS_PER_PIECE], len(documents)])
    ):
        span = slice(*doc_idx.searchsorted([start, end]))
        term_offset = n_seen_terms
        n_seen_terms = int(term_idx[span].max(initial=n_seen_terms - 1)) + 1
        piece = {
            "block": documents["block"][0].as_py(),
            "doc_ids": documents["doc_id"][start:end].to_pylist(),
            "postings": np.stack([doc_idx[span] - start, term_idx[span], tf[span]])
            .astype("<i4")
            .tobytes(),
            "first_place": term_offset,
            "new_terms": encoded.dictionary[term_offset:n_seen_terms].to_pylist(),
        }
        pieces.append(piece)
    return pa.Table.from_pylist(pieces, to_arrow_schema(_CORPUS_BLOCK_SCHEMA))


def fit_topics(
    corpus: BlockedCorpus, k: int, iterations: int = 12, seed: int = 1
) -> DataFrame:
    """Fit an LDA model and return (term, weights): each term's expected count in each of `k` topics, plus the prior."""
    state = LoopState(corpus.pieces.sparkSession, "topic-weights")
    initial_weights = (
        1 + F.hash("term", lit(seed), lit(topic)) / 2.0**33 for topic in range(k)
    )
    model = state.save(
        corpus.terms.select("term").withColumn("weights", array(*initial_weights))
    )
    for _ in range(iterations):
        counts = _infer_by_block(
            corpus,
            model,
            k,
            _BlockInference.expected_counts,
            "term string, weights array<double>",
        )
        updated_weights = array(*(total + TERM_PRIOR for total in _totals(k)))
        model = state.save(counts.groupBy("term").agg(updated_weights.alias("weights")))
    return model


def describe_topics(model: DataFrame, n_terms: int) -> DataFrame:
    """Return (topic, top_terms, term_weights) with the `n_terms` highest-weighted terms of each topic."""
    weights = model.select("term", posexplode("weights").alias("topic", "weight"))
    top_terms = top_per_group(
        weights, ["topic"], [desc("weight"), "term"], n_terms
    ).groupBy("topic")
    topics = top_terms.agg(
        sort_array(collect_list(struct("rank", "term", "weight"))).alias("top")
    )
    return topics.select(
        "topic",
        col("top.term").alias("top_terms"),
        col("top.weight").alias("term_weights"),
    )


def topic_shares(corpus: BlockedCorpus, model: DataFrame, k: int) -> DataFrame:
    """Return (doc_id, topic, share). A document's shares sum to 1, and are uniform if it has no in-vocabulary terms."""
    doc_topics = _infer_by_block(
        corpus, model, k, _BlockInference.shares, "doc_id bigint, shares array<double>"
    )
    return doc_topics.select("doc_id", posexplode("shares").alias("topic", "share"))


def _totals(k: int) -> list[Column]:
    return [F.sum(col("weights")[topic]) for topic in range(k)]


def _infer_by_block(
    corpus: BlockedCorpus,
    model: DataFrame,
    k: int,
    output_fn: Callable[[_BlockInference], pa.Table],
    schema: str,
) -> DataFrame:
    totals = np.array(model.agg(*_totals(k)).first())

    def infer(pieces: pa.Table, terms: pa.Table) -> pa.Table:
        return output_fn(_BlockInference(pieces, terms, totals))

    block_weights = corpus.terms.join(model, "term").select(
        inline("uses"), "term", "weights"
    )
    return (
        corpus.pieces.groupBy("block")
        .cogroup(block_weights.groupBy("block"))
        .applyInArrow(infer, schema)
    )


class _BlockInference:
    """Variational inference of topic mixtures for one block of documents. Matrices have one row per topic."""

    def __init__(self, pieces: pa.Table, terms: pa.Table, totals: np.ndarray):
        self.pieces, self.terms = pieces, terms
        weights = to_numpy(terms["weights"]).reshape(-1, len(totals)).T
        self.affinity = np.ascontiguousarray(
            np.exp(_digamma(weights) - _digamma(totals)[:, None])
        )
        # Map term indices to matrix columns, or -1 if not in the model. The last entry covers all higher indices.
        term_idx = to_numpy(terms["place"])
        self.columns = np.full(term_idx.max(initial=0) + 2, -1)
        self.columns[term_idx] = np.arange(len(term_idx))

    def expected_counts(self) -> pa.Table:
        counts = np.zeros_like(self.affinity)
        for columns, assignments, _ in self._settled(_STEPS_WHILE_FITTING):
            for topic_counts, topic_assignments in zip(
                counts, assignments, strict=True
            ):
                np.add.at(topic_counts, columns, topic_assignments)
        return pa.table(
            {"term": self.terms["term"], "weights": to_list_array(counts.T)}
        )

    def shares(self) -> pa.Table:
        doc_topics = np.hstack(
            [piece_topics for *_, piece_topics in self._settled(_STEPS_TO_SETTLE)]
        )
        doc_ids = self.pieces["doc_ids"].combine_chunks().flatten()
        return pa.table(
            {
                "doc_id": doc_ids,
                "shares": to_list_array((doc_topics / doc_topics.sum(axis=0)).T),
            }
        )

    def _settled(
        self, steps: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run `steps` variational updates on each piece, starting from uniform topic mixtures.

        Yield each piece's matrix column per posting, expected topic counts per posting and document-topic weights.
        """
        for doc_ids, packed in zip(
            self.pieces["doc_ids"], self.pieces["postings"], strict=True
        ):
            doc_idx, term_idx, tf = (
                np.frombuffer(packed.as_py(), "<i4").reshape(3, -1).astype(np.intp)
            )
            columns = self.columns.take(term_idx, mode="clip")
            doc_idx, tf, columns = (
                values[columns >= 0] for values in (doc_idx, tf, columns)
            )
            affinity = self.affinity.take(columns, axis=1)
            doc_topics = np.full((len(affinity), len(doc_ids)), _TOPIC_PRIOR)
            for _ in range(steps):
                assignments = affinity * np.exp(_digamma(doc_topics)).take(
                    doc_idx, axis=1
                )
                assignments *= tf / assignments.sum(axis=0)
                doc_topics = _TOPIC_PRIOR + _sum_by_group(
                    assignments, doc_idx, len(doc_ids)
                )
            yield columns, assignments, doc_topics


def _sum_by_group(
    assignments: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.array(
        [np.bincount(group_ids, weights, n_groups) for weights in assignments],
        np.float64,
    )


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma for positive `x` using six recurrence steps followed by the asymptotic series."""
    z = x + 6
    return (
        np.log(z)
        - 1 / (2 * z)
        - 1 / (12 * z**2)
        + 1 / (120 * z**4)
        - sum(1 / (x + n) for n in range(6))
    )
