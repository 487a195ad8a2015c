"""Word vectors from co-occurrence counts.

Word2vec implicitly factorises the matrix of pointwise mutual information between terms and their contexts
(Levy and Goldberg, 2014). Doing so explicitly takes only joins and aggregations, whereas MLlib's Word2Vec
needs every vector in the memory of every executor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, explode, sqrt, try_divide, xxhash64

from shelfwise.functions.arrays import dot
from shelfwise.ml.cooccurrence import sketch_contexts
from shelfwise.ml.linalg import (
    gram_matrix,
    leading_eigenvectors,
    project,
    to_list_array,
    to_numpy,
)
from shelfwise.ml.preprocessing import index_by_frequency
from shelfwise.operators.blocks import (
    hash_to_block,
    choose_num_blocks,
    look_up_in_blocks,
)
from shelfwise.workspace import Scratch

# Signed feature hashing maps contexts to this many columns per dimension before the factorisation.
_SKETCH_COLUMNS_PER_DIMENSION = 4
_POSTINGS_PER_BLOCK = 2_000_000


def learn_word_vectors(
    documents: DataFrame, size: int = 100, window: int = 5, min_count: int = 5
) -> DataFrame:
    """Return (term, occurrences, vector) for terms that occur at least `min_count` times in the `terms` arrays."""
    counts = (
        documents.select(explode("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("occurrences"))
    )
    frequent_terms = counts.filter(col("occurrences") >= min_count).withColumn(
        "word", xxhash64("term")
    )
    width = size * _SKETCH_COLUMNS_PER_DIMENSION
    with Scratch(documents.sparkSession, "word-vectors") as scratch:
        vocabulary = scratch.store(
            index_by_frequency(frequent_terms, "word", "occurrences", "number")
        )
        sketches = sketch_contexts(documents, vocabulary, window, width, scratch)
        _, directions = leading_eigenvectors(
            gram_matrix(sketches, "sketch", width), size
        )
        vectors = sketches.select(
            "number", project("sketch", directions).alias("vector")
        )
        return scratch.keep(
            vocabulary.join(vectors, "number").select("term", "occurrences", "vector")
        )


def _cosine(left: str, right: str) -> Column:
    return try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))


def nearest_terms(vectors: DataFrame, term: str, k: int = 5) -> DataFrame:
    """Return (term, similarity) for the top `k` other terms by cosine similarity; empty if `term` is unknown."""
    query_vector = vectors.filter(col("term") == term).select("vector").scalar()
    candidates = vectors.filter(col("term") != term).withColumn("wanted", query_vector)
    scored = candidates.select(
        "term", _cosine("vector", "wanted").alias("similarity")
    ).dropna()
    return scored.orderBy(desc("similarity"), "term").limit(k)


def article_vectors(postings: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return (doc_id, vector): the tf-weighted mean vector of the in-vocabulary terms in (doc_id, term, tf) rows.

    Articles are averaged in blocks, and a term's vector is shuffled once to each block that contains the term.
    """

    def average_block(block: pa.Table, terms: pa.Table) -> pa.Table:
        positions = pa.table({"term": terms["term"], "place": np.arange(len(terms))})
        matched = block.select(["doc_id", "term", "tf"]).join(
            positions, "term", join_type="inner", use_threads=False
        )
        articles = (
            matched["doc_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        doc_idx, term_idx, tf = map(
            to_numpy, (articles.indices.cast("int64"), matched["place"], matched["tf"])
        )
        matrix = to_numpy(terms["vector"])
        weights = tf / np.bincount(doc_idx, tf)[doc_idx]
        means = np.empty((len(articles.dictionary), matrix.shape[1]))
        for i, dimension in enumerate(matrix.T):
            means[:, i] = np.bincount(doc_idx, dimension.take(term_idx) * weights)
        return pa.table({"doc_id": articles.dictionary, "vector": to_list_array(means)})

    n_blocks = choose_num_blocks(
        postings.sparkSession, postings.count(), _POSTINGS_PER_BLOCK
    )
    blocked = postings.filter("tf != 0").select(
        hash_to_block("doc_id", n_blocks).alias("block"), "doc_id", "term", "tf"
    )
    keys = blocked.select("block", "term").distinct()
    schema = postings.select("doc_id").schema.toNullable().toDDL()
    lookup = vectors.select("term", "vector")
    return look_up_in_blocks(
        blocked,
        n_blocks,
        keys,
        lookup,
        average_block,
        f"{schema}, vector array<double>",
    )
