"""Set similarity join using MinHash LSH banding (Broder, 1997) and exact verification of the candidate pairs.

With banding alone, false positives grow quadratically with the table size. Two techniques from Christiani, Pagh and
Sivertsen (2018) limit them: oversized buckets are split by additional MinHash values while that reduces comparisons,
and colliding sets become candidates only if their 1-bit sketches agree about as often as expected for similar sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    xxhash64,
)

from shelfwise.ml.linalg import to_list_array
from shelfwise.operators.skew import HotKeys, salted_join
from shelfwise.session import repartition_to_cores
from shelfwise.workspace import Scratch

# Up to this many sets, comparing a bucket's sketches is cheaper than splitting it.
MAX_SETS_PER_BUCKET = 250
# Sketch size in 64-bit words, and how many standard deviations above the expected Hamming distance are allowed.
_SKETCH_WORDS, _SKETCH_DEVIATIONS = 12, 3
# Split a bucket only if that reduces its pair count to this fraction or less.
_SPLIT_THRESHOLD = 0.9


def similar_pairs(sets: DataFrame, max_distance: float, **options) -> DataFrame:
    """Return (id_a, id_b, distance) for pairs of (id, members) rows with a Jaccard distance below `max_distance`.

    Distances are exact. Identical sets always match and empty sets never do; see `candidate_pairs` for the recall
    of other pairs. Sets are deduplicated before comparison, and duplicates are expanded only in the final result.
    """
    normalized = sets.select(
        "id", sort_array(array_distinct("members")).alias("members")
    )
    with Scratch(sets.sparkSession, "similar-sets") as scratch:
        hashed = scratch.store(
            normalized.withColumn("set", unhex(md5(to_json("members"))))
        )
        hashed = hashed.filter(size("members") > 0)
        set_counts = hashed.groupBy("set").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
        deduped = scratch.store(hashed.join(set_counts.drop("set"), "id"))

        candidates = candidate_pairs(deduped, max_distance, **options)
        sides = [
            deduped.select("id", "set", "members").toDF(
                f"id_{s}", f"set_{s}", f"members_{s}"
            )
            for s in "ab"
        ]
        n_shared = size(array_intersect("members_a", "members_b"))
        distance = (
            1 - n_shared / (size("members_a") + size("members_b") - n_shared)
        ).alias("distance")
        joined = salted_join(
            salted_join(candidates, sides[0], ["id_a"]),
            sides[1],
            ["id_b"],
            keys_from=candidates,
        )
        near_matches = joined.select("set_a", "set_b", distance).filter(
            col("distance") < max_distance
        )
        exact_matches = deduped.filter(col("copies") > 1).select("set", "set", lit(0.0))
        return _expand_duplicate_pairs(
            scratch.keep(near_matches.union(exact_matches)),
            scratch.keep(hashed.select("set", "id")),
        )


def candidate_pairs(
    sets: DataFrame,
    max_distance: float,
    recall: float = 0.95,
    rows_per_band: int = 4,
    bucket_sets: int = MAX_SETS_PER_BUCKET,
    seed: int = 1,
) -> DataFrame:
    """Return candidate pairs (id_a, id_b), lower id first, from a materialized (id, members) table with no empty sets.

    A pair at exactly `max_distance` shares a bucket with probability `recall`, and closer pairs almost always do.
    Splitting preserves such a pair in at least 75% of its shared buckets, and the sketch filter drops about 1 in 700.
    """
    if not 0 < max_distance < 1:
        raise ValueError("max_distance must lie between 0 and 1")
    similarity = 1 - max_distance
    n_bits = 64 * _SKETCH_WORDS
    n_bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows_per_band))
    expected_hamming = n_bits * max_distance / 2
    max_hamming = expected_hamming + _SKETCH_DEVIATIONS * math.sqrt(
        expected_hamming * (1 - max_distance / 2)
    )
    with Scratch(sets.sparkSession, "candidates") as scratch:
        signatures = scratch.store(
            _minhash_signatures(sets, n_bands, rows_per_band, seed)
        )
        banded = signatures.select("id", explode("buckets").alias("bucket"))
        buckets = _refine_buckets(
            banded, sets, math.ceil(1.6 / similarity), bucket_sets, scratch
        )
        return scratch.keep(
            _pairs_with_similar_sketches(
                buckets, signatures.select("id", "sketch"), max_hamming, scratch
            )
        )


def _minhash_signatures(
    sets: DataFrame, n_bands: int, rows_per_band: int, seed: int
) -> DataFrame:
    """Return (id, buckets, sketch). Each bucket hashes one band's MinHash values; the sketch has one bit per value."""
    n_band_hashes = n_bands * rows_per_band
    n_bits = 64 * _SKETCH_WORDS
    multipliers = (
        np.random.default_rng(seed).integers(
            2**64, size=(max(n_band_hashes, n_bits), 2), dtype=np.uint64
        )
        | 1
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["hashes"].flatten().to_numpy().view(np.uint64)
            offsets = batch["hashes"].offsets.to_numpy()
            bands, sketch = (
                np.zeros((n, len(batch)), np.uint64) for n in (n_bands, _SKETCH_WORDS)
            )
            for i, (perm_multiplier, mix_multiplier) in enumerate(multipliers):
                minhash = (
                    np.minimum.reduceat(
                        hashes * perm_multiplier, offsets[:-1] - offsets[0]
                    )
                    * mix_multiplier
                )
                if i < n_band_hashes:
                    bands[i // rows_per_band] += minhash
                if i < n_bits:
                    sketch[i // 64] |= minhash >> 63 << i % 64
            columns = [
                to_list_array(values.T.view(np.int64)) for values in (bands, sketch)
            ]
            yield pa.record_batch([batch["id"], *columns], ["id", "buckets", "sketch"])

    hashed = sets.select(
        "id", transform("members", lambda member: xxhash64(member)).alias("hashes")
    )
    return repartition_to_cores(hashed).mapInArrow(
        compute_signatures, "id bigint, buckets array<bigint>, sketch array<bigint>"
    )


def _refine_buckets(
    buckets: DataFrame,
    sets: DataFrame,
    n_branches: int,
    max_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Return (id, bucket) for non-singleton buckets, splitting those above `max_size` when that saves comparisons.

    A split assigns each set to `n_branches` child buckets, each keyed by one more MinHash value. Buckets of
    near-duplicates are left intact, since splitting would only replicate them. Near-duplicates also collide in most
    bands, so buckets containing the same sets are deduplicated.
    """

    def hash_branch(branch: int) -> Column:
        return array_min(
            transform("members", lambda member: xxhash64("parent", lit(branch), member))
        )

    fingerprint = struct(
        *(bit_xor(xxhash64("id", lit(salt))) for salt in range(2))
    ).alias("content")
    n_pairs = expr("double(n) * (n - 1)")
    final_buckets = []
    while True:
        sizes = (
            buckets.groupBy("bucket")
            .agg(count("*").alias("n"), fingerprint)
            .filter("n > 1")
        )
        sizes = scratch.store(
            sizes.groupBy("content", "n")
            .agg(F.min("bucket").alias("bucket"))
            .drop("content")
        )
        with_sizes = salted_join(buckets, sizes, ["bucket"])
        final_buckets.append(with_sizes.filter(col("n") <= max_size))
        if sizes.filter(col("n") > max_size).isEmpty():
            return reduce(DataFrame.unionByName, final_buckets).drop("n")
        oversized = scratch.store(with_sizes.filter(col("n") > max_size))
        parents = oversized.select(
            "id", col("bucket").alias("parent"), n_pairs.alias("before")
        ).join(sets, "id")
        child_bucket = explode(array(*map(hash_branch, range(n_branches)))).alias(
            "bucket"
        )
        children = scratch.store(parents.select("id", "parent", "before", child_bucket))
        counts = children.groupBy("parent", "before", "bucket").agg(
            count("*").alias("n")
        )
        counts = counts.groupBy("parent", "before").agg(F.sum(n_pairs).alias("after"))
        to_split = scratch.store(
            counts.filter(col("after") <= _SPLIT_THRESHOLD * col("before")).select(
                "parent"
            )
        )
        final_buckets.append(
            salted_join(oversized, to_split.toDF("bucket"), ["bucket"], "left_anti")
        )
        buckets = salted_join(children, to_split, ["parent"], "left_semi").select(
            "id", "bucket"
        )


def _pairs_with_similar_sketches(
    buckets: DataFrame, sketches: DataFrame, max_hamming: float, scratch: Scratch
) -> DataFrame:
    """Return the pairs that share a bucket and whose sketches differ in at most `max_hamming` bits."""
    hamming_sql = " + ".join(
        f"bit_count(sketch_a[{word}] ^ sketch_b[{word}])"
        for word in range(_SKETCH_WORDS)
    )
    condition = f"{hamming_sql} <= {int(max_hamming)}"
    return _self_join_buckets(
        buckets, condition, lambda df: scratch.store(df.join(sketches, "id"))
    )


def _self_join_buckets(
    buckets: DataFrame,
    condition: str = "true",
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the (id_a, id_b) pairs that share a bucket and satisfy `condition` on the columns added by `enrich`.

    To avoid duplicates, each pair is emitted only from its lowest shared bucket.
    """
    by_id = enrich(
        buckets.groupBy("id").agg(sort_array(collect_set("bucket")).alias("own"))
    )
    exploded, columns = (
        by_id.select("*", posexplode("own").alias("at", "bucket")),
        by_id.drop("own").columns,
    )
    exploded = exploded.select("bucket", *columns, F.slice("own", 1, col("at")))
    left, right = (
        exploded.toDF("bucket", *(f"{name}_{side}" for name in [*columns, "lower"]))
        for side in "ab"
    )
    pair_filter = (
        f"id_a < id_b AND {condition} AND NOT arrays_overlap(lower_a, lower_b)"
    )
    return (
        salted_join(left, right, ["bucket"]).filter(pair_filter).select("id_a", "id_b")
    )


def _expand_duplicate_pairs(set_pairs: DataFrame, ids_by_set: DataFrame) -> DataFrame:
    hot_keys = HotKeys.find(ids_by_set, ["set"])
    with_left_ids = hot_keys.join(ids_by_set.toDF("set_a", "a"), set_pairs, ["set_a"])
    id_pairs = hot_keys.join(ids_by_set.toDF("set_b", "b"), with_left_ids, ["set_b"])
    unique_pairs = id_pairs.filter(
        (col("set_a") != col("set_b")) | (col("a") < col("b"))
    )
    return unique_pairs.select(
        least("a", "b").alias("id_a"), greatest("a", "b").alias("id_b"), "distance"
    )
