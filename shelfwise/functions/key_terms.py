"""A table function for SQL that finds each text's key terms by TextRank (Mihalcea and Tarau, 2004).

    SELECT * FROM key_terms(texts => TABLE(article_terms), top => 3)

Ranking the vertices of a graph per row is beyond the built-in functions. The table arrives in Arrow batches wherever
its rows already are, so the call shuffles nothing, and the graphs of a whole batch are ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udtf
from pyspark.sql.udtf import UserDefinedTableFunction

DAMPING = 0.85
ITERATIONS = 30
# Scores are compared at this precision, so that the order of a floating-point sum cannot break a tie.
SCORE_DECIMALS = 9


def key_terms_function() -> UserDefinedTableFunction:
    """key_terms(texts, top => 5, reach => 2), where `texts` is a table of (doc_id, terms); see `rank_terms`."""

    class KeyTerms:
        def eval(
            self,
            texts: pa.RecordBatch,
            top: pa.Array | None = None,
            reach: pa.Array | None = None,
        ) -> Iterator[pa.Table]:
            given = {
                name: value[0].as_py()
                for name, value in (("top", top), ("reach", reach))
                if value is not None
            }
            yield rank_terms(texts, **given)

    return arrow_udtf(
        KeyTerms, returnType="doc_id bigint, rank int, term string, score double"
    )


def rank_terms(texts: pa.RecordBatch, top: int = 5, reach: int = 2) -> pa.Table:
    """(doc_id, rank, term, score) for the `top` terms of each row (doc_id, terms).

    A text's different terms are the vertices of a graph, with an edge for each time that two stand at most `reach`
    places apart, and a term's score is its PageRank there. Ties go to the term that comes first. Null terms are
    skipped, and a null or empty list gives no rows.
    """
    if top < 1 or reach < 1:
        raise ValueError("top and reach must be positive")
    terms = pc.list_flatten(texts["terms"])
    rows = pc.list_parent_indices(texts["terms"]).filter(terms.is_valid()).to_numpy()
    terms = terms.drop_null()
    keys = rows << 32 | terms.dictionary_encode().indices.to_numpy()
    _, firsts, vertices = np.unique(keys, return_index=True, return_inverse=True)

    ends = []
    for distance in range(1, reach + 1):
        linked = (rows[distance:] == rows[:-distance]) & (
            vertices[distance:] != vertices[:-distance]
        )
        one = vertices[distance:][linked]
        other = vertices[:-distance][linked]
        ends += [(one, other), (other, one)]
    sources, targets = np.concatenate(ends, axis=1)
    degrees = np.maximum(np.bincount(sources, minlength=len(firsts)), 1)
    scores = np.ones(len(firsts))
    for _ in range(ITERATIONS):
        scores = (
            1
            - DAMPING
            + DAMPING * np.bincount(targets, (scores / degrees)[sources], len(firsts))
        )

    order = np.lexsort((firsts, -scores.round(SCORE_DECIMALS), rows[firsts]))
    owners = rows[firsts[order]]
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(owners, owners)
    best = ranks <= top
    return pa.table(
        {
            "doc_id": texts["doc_id"].take(owners[best]).cast(pa.int64()),
            "rank": ranks[best].astype(np.int32),
            "term": terms.take(firsts[order[best]]),
            "score": scores[order[best]],
        }
    )
