"""Deterministic, hash-based sampling and splitting.

Each row's pseudorandom value is a hash of its key and the seed. Unlike `rand`, it doesn't depend on input
partitioning or row order, so reruns and task retries select the same rows.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

_MANTISSA_BITS = 53
# An exact sample's waitlist is too narrow with probability about e^-10, in which case another pass is needed.
_CONFIDENCE = 10


def uniform_draw(key_cols: Sequence[str], seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on the key columns and the seed."""
    return _integer_draw(key_cols, seed) / float(2**_MANTISSA_BITS)


def _integer_draw(key_cols: Sequence[str], seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 64 - _MANTISSA_BITS)


def sample_exactly(
    df: DataFrame,
    key_cols: Sequence[str],
    n: int,
    seed: int,
    max_waiting: int = 100_000,
) -> DataFrame:
    """Return a simple random sample of exactly `n` rows, or all rows if there are fewer. A smaller `n` gives a subset.

    Selects the rows with the lowest hashes without a global sort (Meng, 2013, "Scalable simple random sampling and
    stratified sampling"). Hashes below a lower threshold are accepted, those above an upper threshold are rejected,
    and only the waitlist between them is sorted. It holds roughly 10 * sqrt(n) rows and is narrowed iteratively to
    at most `max_waiting`. `df` is scanned several times, though most passes read only the key columns.
    """
    if n < 0 or max_waiting < 1:
        raise ValueError("n must not be negative, and max_waiting must be positive")
    key_hash, low, high = _integer_draw(key_cols, seed), 0, 2**_MANTISSA_BITS
    n_waiting, n_needed = df.count(), n
    if n >= n_waiting:
        return df
    while n_needed and n_waiting > max_waiting:
        if high - low == 1:
            raise ValueError(
                f"{n_waiting} rows have the same {', '.join(key_cols)}; choose a key that tells rows apart"
            )
        margin = min(math.sqrt(2 * _CONFIDENCE * n_needed) + _CONFIDENCE, n_waiting / 4)
        offsets = (
            int((high - low) * (n_needed + sign * margin) / n_waiting)
            for sign in (-1, 1)
        )
        bounds = [
            low,
            *(low + min(max(offset, 1), high - low - 1) for offset in offsets),
            high,
        ]
        counts = df.agg(
            *(count_if((key_hash >= low) & (key_hash < bound)) for bound in bounds)
        ).first()
        i = bisect.bisect_left(counts, n_needed)
        low, high, n_waiting, n_needed = (
            bounds[i - 1],
            bounds[i],
            counts[i] - counts[i - 1],
            n_needed - counts[i - 1],
        )
    waitlist = df.filter((key_hash >= low) & (key_hash < high))
    return df.filter(key_hash < low).union(waitlist.orderBy(key_hash).limit(n_needed))


def sample_bucket(
    df: DataFrame, key_cols: Sequence[str], bucket: int, n_buckets: int, seed: int = 0
) -> DataFrame:
    """Return the rows whose key hashes to the 1-based `bucket` out of `n_buckets`.

    The buckets are disjoint and cover the table. Equal keys of the same type share a bucket across tables, so
    samples of two tables can be joined. Null keys also share a bucket. Bucket 1 of 8 is half of bucket 1 of 4.
    """
    if not 1 <= bucket <= n_buckets:
        raise ValueError("the bucket must be from 1 to the number of buckets")
    return df.filter(_integer_draw(key_cols, seed) % n_buckets == bucket - 1)


def sample_by_class(
    df: DataFrame,
    key_cols: Sequence[str],
    class_col: str,
    fractions: Mapping[object, float],
    seed: int,
) -> DataFrame:
    """Return a Bernoulli sample stratified by `class_col`, dropping classes not listed in `fractions`."""
    if not fractions or not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError("give a fraction from 0 to 1 for at least one class")
    fraction = coalesce(
        *(when(col(class_col) == value, rate) for value, rate in fractions.items())
    )
    return df.filter(uniform_draw(key_cols, seed) < fraction)


def resample_rows(
    df: DataFrame, key_cols: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample with replacement, returning each sampled row once with its Poisson(`fraction`) count in `copies`."""
    if fraction <= 0:
        raise ValueError("fraction must be above 0")
    thresholds = _poisson_thresholds(fraction)
    sampled = df.withColumn("_draw", uniform_draw(key_cols, seed)).filter(
        col("_draw") >= thresholds[0]
    )
    copies = size(
        F.filter(lit(thresholds), lambda threshold: threshold <= col("_draw"))
    )
    return sampled.select(*df.columns, copies.cast("bigint").alias("copies"))


def _poisson_thresholds(mean: float) -> list[float]:
    """Return the Poisson CDF, P(X <= k), from k = 0 until the tail is below the resolution of `uniform_draw`."""
    counts = range(math.ceil(mean + 9 * math.sqrt(mean) + 15))
    return list(
        itertools.accumulate(
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in counts
        )
    )


def assign_split(
    df: DataFrame, key_cols: Sequence[str], weights: Mapping[str, float], seed: int
) -> DataFrame:
    """Add a `split` column, choosing each name in `weights` with probability proportional to its weight."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError("give a positive weight for every split")
    bounds = list(itertools.accumulate(weights.values()))
    draw = uniform_draw(key_cols, seed)
    cases = [
        when(draw < bound / bounds[-1], name)
        for name, bound in zip(weights, bounds, strict=True)
    ]
    return df.withColumn("split", coalesce(*cases))
