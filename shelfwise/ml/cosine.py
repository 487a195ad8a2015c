"""Exact top-k article cosine similarity on a sparse rating matrix, without pairing everything a heavy user rated."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    sqrt,
    struct,
    xxhash64,
)

from shelfwise.ml.factors import SaltedRatingJoins
from shelfwise.ml.linalg import to_numpy
from shelfwise.operators.blocks import hash_to_block, group_by_block, choose_num_blocks
from shelfwise.operators.ordered import running_sum, scan
from shelfwise.operators.runs import expand_runs, batch_runs
from shelfwise.operators.skew import salted_join
from shelfwise.operators.topk import top_per_group
from shelfwise.workspace import Scratch

_DECIMALS = 9
RATINGS_PER_BLOCK = 2_000_000
_PAIRS_PER_TILE = 3_000_000
LOOKUPS_AT_A_TIME = 200_000


def top_k_similar_articles(ratings: DataFrame, k: int, min_cosine: float) -> DataFrame:
    """Return each article's top `k` neighbours as (doc_id, rank, neighbour_id, cosine, shared_readers).

    Expects one positive rating per (user_id, doc_id). Cosines are compared at nine decimal places, and ties are broken
    by lowest id.
    """
    with Scratch(ratings.sparkSession, "alike-articles") as scratch:
        scored = _with_cosines(
            candidate_pairs(ratings, k, min_cosine, scratch), ratings
        )
        rounded = F.round("cosine", _DECIMALS)
        edges = (
            struct(col(src).alias("doc_id"), col(dst).alias("neighbour_id"))
            for src, dst in ("ab", "ba")
        )
        symmetric = scored.filter(rounded >= min_cosine).select(
            inline(array(*edges)), "cosine", "shared_readers"
        )
        top_k = top_per_group(
            symmetric, ["doc_id"], [rounded.desc(), "neighbour_id"], k
        )
        return scratch.keep(
            top_k.select("doc_id", "rank", "neighbour_id", "cosine", "shared_readers")
        )


def _with_cosines(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute (a, b, cosine, shared_readers) for materialized (a, b, lengths) pairs.

    Articles are hashed into blocks, and the pairs between two blocks form a tile. An article's ratings are shuffled
    once to each tile that contains it, regardless of how many pairs it is in there. Entries of the vector with the
    smaller norm are looked up in the other vector.
    """

    def score_tile(tile: pa.Table, entries: pa.Table) -> pa.Table:
        articles, readers = (
            entries[name].combine_chunks().dictionary_encode()
            for name in ("doc_id", "user_id")
        )
        n_readers = len(readers.dictionary)
        keys = to_numpy(articles.indices).astype(np.int64) * n_readers + to_numpy(
            readers.indices
        )
        order, tile = np.argsort(keys), tile.sort_by("b")
        keys = keys[order]
        values = to_numpy(entries["rating"])[order]
        reader_idx = to_numpy(readers.indices)[order]
        a, b = (
            to_numpy(pc.index_in(tile[side], articles.dictionary)).astype(np.int64)
            for side in "ab"
        )
        starts = keys.searchsorted(np.arange(len(articles.dictionary) + 1) * n_readers)
        sizes = np.diff(starts)[a]
        dot_products = np.zeros(len(tile))
        shared_counts = np.zeros(len(tile), np.int64)
        for batch in batch_runs(sizes, LOOKUPS_AT_A_TIME):
            pair_idx, offsets = expand_runs(sizes[batch])
            a_idx = starts[a[batch]][pair_idx] + offsets
            lookup_keys = b[batch][pair_idx] * n_readers + reader_idx[a_idx]
            b_idx = np.minimum(keys.searchsorted(lookup_keys), len(keys) - 1)
            matches = np.flatnonzero(keys[b_idx] == lookup_keys)
            np.add.at(
                dot_products[batch],
                pair_idx[matches],
                values[a_idx[matches]] * values[b_idx[matches]],
            )
            np.add.at(shared_counts[batch], pair_idx[matches], 1)
        cosines = dot_products / to_numpy(tile["lengths"])
        return pa.table(
            {
                "a": tile["a"],
                "b": tile["b"],
                "cosine": cosines,
                "shared_readers": shared_counts,
            }
        )

    valid = ratings.select("doc_id", "user_id", col("rating").cast("double")).dropna()
    n_tiles = choose_num_blocks(pairs.sparkSession, pairs.count(), _PAIRS_PER_TILE)
    n_blocks = max(valid.count() // RATINGS_PER_BLOCK + 1, math.isqrt(2 * n_tiles))
    block_ids = [hash_to_block(side, n_blocks) for side in "ab"]
    tiled = pairs.withColumn(
        "tile", least(*block_ids) * n_blocks + greatest(*block_ids)
    )
    entries = salted_join(
        valid,
        tiled.select("tile", explode(array(*"ab")).alias("doc_id")).distinct(),
        ["doc_id"],
    )
    grouped_pairs, grouped_entries = (
        group_by_block(df, n_blocks**2, "tile") for df in (tiled, entries)
    )
    schema = (
        f"{pairs.select('a', 'b').schema.toDDL()}, cosine double, shared_readers bigint"
    )
    return grouped_pairs.cogroup(grouped_entries).applyInArrow(score_tile, schema)


def candidate_pairs(
    ratings: DataFrame, k: int, min_cosine: float, scratch: Scratch
) -> DataFrame:
    """Return distinct (a, b, lengths) candidates; `a` has the smaller norm and `lengths` is the product of the norms.

    Each article's readers are ordered by descending activity, and a pair is generated from its last shared reader.
    Its cosine then depends only on the two norms and the vector prefixes up to that reader, which also give an upper
    bound (Bayardo, Ma and Srikant, 2007). Among articles with identical prefixes, only the k + 1 with the smallest
    norms can be neighbours through that reader, so the work for a few very active readers is linear in their ratings.
    """
    threshold = max(min_cosine - 10.0**-_DECIMALS, 0.0)
    square = col("rating") * col("rating")
    joins = SaltedRatingJoins.of(ratings)
    users = ratings.groupBy("user_id").agg((-count("*")).alias("idleness"))
    articles = scratch.store(
        ratings.groupBy("doc_id").agg(F.sum(square).alias("squares"))
    )
    entries = scratch.store(
        joins.attach(ratings, users, articles).withColumn(
            "share", square / col("squares")
        )
    )

    def join_side(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            "user_id",
            struct("squares", "doc_id").alias(name),
            col("share").alias(f"{name}_share"),
        )

    def join_on_user(left: DataFrame, right: DataFrame) -> DataFrame:
        joined = joins.users.join(
            join_side(left, "x"), join_side(right, "y"), ["user_id"], spread_by=["x"]
        )
        return joined.filter(
            (col("x") != col("y")) & (col("x_share") * col("y_share") >= threshold**2)
        )

    # A neighbour with only one shared reader must be among that reader's k + 1 highest-weighted articles.
    eligible = entries.filter(col("share") >= threshold**2)
    top_entries = top_per_group(eligible, ["user_id"], [desc("share"), "doc_id"], k + 1)
    prefix_hash = running_sum(xxhash64("user_id", "rating").cast("decimal(20,0)"))
    cumulative = scan(
        entries,
        ["doc_id"],
        ["idleness", "user_id"],
        so_far=running_sum(square),
        pattern=prefix_hash,
    )
    prefixes = cumulative.filter("so_far > rating * rating").withColumn(
        "share", col("so_far") / col("squares")
    )
    prefixes = scratch.store(prefixes.filter(col("share") >= threshold**2))
    top_prefixes = scratch.store(
        top_per_group(prefixes, ["user_id", "pattern"], ["squares", "doc_id"], k + 1)
    )
    pairs = join_on_user(eligible, top_entries).union(
        join_on_user(prefixes, top_prefixes)
    )
    a, b = least("x", "y"), greatest("x", "y")
    norm_product = sqrt(a["squares"]) * sqrt(b["squares"])
    return scratch.store(
        pairs.select(a["doc_id"], b["doc_id"], norm_product)
        .toDF("a", "b", "lengths")
        .distinct()
    )
