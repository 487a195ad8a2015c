"""Salted joins for skewed join keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. That rules out
the common case of joining rows to their own group's aggregate. Salting works for any plan.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, IntegralType

from shelfwise.operators.sketches import heavy_hitters
from shelfwise.session import fits_broadcast, get_shuffle_partitions

SALT = "_salt"
# Lower bound on the sketch resolution, which otherwise targets an error of about a quarter of an average partition.
_MIN_RESOLUTION = 2000
# Each salt bucket of a hot key holds about a quarter of an average partition.
_SALTS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's hot keys and the number of salt buckets for each."""

    hashes: tuple[int, ...] = ()
    salts: tuple[int, ...] = ()
    types: tuple[DataType, ...] = ()

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect keys larger than half an average shuffle partition, with a one-pass sketch sized to match."""
        return cls.find_each(df, [keys])[0]

    @classmethod
    def find_each(
        cls, df: DataFrame, key_sets: Sequence[Sequence[str]]
    ) -> list[HotKeys]:
        """Detect hot keys for several sets of key columns in a single pass. See `find`."""
        n_tasks = get_shuffle_partitions(df.sparkSession)
        hashed = df.select(
            *(xxhash64(*keys).alias(f"key_{i}") for i, keys in enumerate(key_sets))
        )
        hot = (
            heavy_hitters(
                hashed, 1 / (2 * n_tasks), max(4 * n_tasks, _MIN_RESOLUTION)
            ).collect()
            if key_sets
            else []
        )

        def build_hot_keys(hash_col: str, keys: Sequence[str]) -> HotKeys:
            shares = {row.item: row.share for row in hot if row.column_name == hash_col}
            # Round up to powers of two to limit the number of `when` branches in `pieces`.
            salt_counts = (
                2 ** math.ceil(math.log2(share * n_tasks * _SALTS_PER_TASK))
                for share in shares.values()
            )
            return cls(
                tuple(shares),
                tuple(salt_counts),
                tuple(df.schema.toNullable()[key].dataType for key in keys),
            )

        return [
            build_hot_keys(hash_col, keys)
            for hash_col, keys in zip(hashed.columns, key_sets, strict=True)
        ]

    @classmethod
    def for_join(
        cls, facts: DataFrame, keys: Sequence[str], lookup: DataFrame
    ) -> HotKeys:
        """Detect hot keys unless `lookup` is small enough to broadcast, in which case `facts` is not shuffled."""
        return cls() if fits_broadcast(lookup) else cls.find(facts, keys)

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Compute `facts.join(lookup, on, how)`, salting the hot keys of `facts` to spread them across partitions."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a salted join cannot keep unmatched lookup rows: {how}")
        if not self.hashes:
            return facts.join(lookup, list(on), how)
        return (
            self.scatter(facts, on, spread_by)
            .join(self.replicate(lookup, on), [*on, SALT], how)
            .drop(SALT)
        )

    def scatter(
        self, df: DataFrame, keys: Sequence[str], spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Add a salt column by hashing the keys with the `spread_by` columns (all integer columns by default).

        Salts must be deterministic across task retries, so the columns must not be floating-point aggregates.
        """
        hash_cols = spread_by or [
            field.name
            for field in df.schema
            if isinstance(field.dataType, IntegralType)
        ]
        return df.withColumn(
            SALT, pmod(xxhash64(*keys, *hash_cols), self.pieces(keys)).cast("int")
        )

    def replicate(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return df.withColumn(SALT, explode(sequence(lit(0), self.pieces(keys) - 1)))

    def pieces(self, keys: Sequence[str]) -> Column:
        """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
        if not self.hashes:
            return lit(1)
        key_hash = xxhash64(
            *(col(key).cast(dtype) for key, dtype in zip(keys, self.types, strict=True))
        )
        hashes_by_salt_count = defaultdict(list)
        for hash_value, salt_count in zip(self.hashes, self.salts, strict=True):
            hashes_by_salt_count[salt_count].append(hash_value)
        return coalesce(
            *(
                when(key_hash.isin(*hashes), n)
                for n, hashes in hashes_by_salt_count.items()
            ),
            lit(1),
        )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join `facts`, whose join keys may be heavily skewed, to `lookup`, which has few rows per key.

    The result equals `facts.join(lookup, on, how)`. A lookup within Spark's broadcast threshold is broadcast.
    Otherwise, hot keys are detected in an extra pass over `facts`, or over `keys_from`, a cheaper table to
    scan with the same key distribution, and their rows are salted using the `spread_by` columns.
    """
    hot_keys = HotKeys.for_join(facts if keys_from is None else keys_from, on, lookup)
    return hot_keys.join(facts, lookup, on, how, spread_by)
