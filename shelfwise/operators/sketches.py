"""Compact, mergeable sketches for distinct counts, quantiles, frequencies and histograms. Most are approximate."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    avg,
    bit_count,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    call_function,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    grouping_id,
    histogram_numeric,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from shelfwise.functions import not_null
from shelfwise.operators.topk import top_per_group
from shelfwise.session import create_small_dataframe

# 2^14 registers give distinct counts a standard error below 1%, in at most 16 KB.
_HLL_PRECISION = 14
_COUNTERS_PER_ITEM = 8
# Upper limit accepted by Spark's `approx_top_k`.
_MAX_COUNTERS = 1_000_000
_MERGE_LANES = 200


def distinct_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's row count `n_rows` and a HyperLogLog `sketch` of `value_col`."""
    return df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(value_col, _HLL_PRECISION).alias("sketch"),
    )


def roll_up_distinct(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge the output of `distinct_sketches` for every prefix of `group_cols`, without rereading the raw rows.

    Returns the keys, how many of them are `rolled_up`, the exact `n_rows` and the distinct count `estimate`.
    """
    return sketches.rollup(*group_cols).agg(
        bit_count(grouping_id()).alias("rolled_up"),
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"),
    )


def distinct_bitmaps(
    df: DataFrame, group_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Build an exact, mergeable `bitmap` of distinct ids per group and `bucket` of 32,768 ids.

    A bitmap takes 4 KB however few bits are set, so this works best for dense id ranges.
    """
    buckets = df.filter(not_null(id_col)).groupBy(
        *group_cols, bitmap_bucket_number(id_col).alias("bucket")
    )
    return buckets.agg(
        bitmap_construct_agg(bitmap_bit_position(id_col)).alias("bitmap")
    )


def count_bitmaps(bitmaps: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge the output of `distinct_bitmaps` into coarser groups and return the exact distinct `count` of each."""
    merged = bitmaps.groupBy(*group_cols, "bucket").agg(
        bitmap_count(bitmap_or_agg("bitmap")).alias("count")
    )
    return merged.groupBy(*group_cols).agg(F.sum("count").alias("count"))


def approximate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return the count `n` and an `estimate` per group and percentile, with rank error at most `rank_error` * n."""
    estimates = percentile_approx(
        value_col, [percent / 100 for percent in percents], math.ceil(1 / rank_error)
    )
    summarized = df.groupBy(*group_cols).agg(
        count(value_col).alias("n"), estimates.alias("estimate")
    )
    zipped = arrays_zip(lit(list(percents)).alias("percent"), "estimate")
    return summarized.select(*group_cols, "n", inline(zipped)).select(
        *group_cols, "percent", "n", "estimate"
    )


@dataclass(frozen=True)
class CountMin:
    """A count-min sketch (Cormode and Muthukrishnan, 2005) stored as a table of (cell, count).

    It never underestimates. With probability `confidence`, it overestimates by at most `error` times the number
    of rows counted. Sketches with the same parameters can be merged by summing their counts per cell.
    """

    error: float = 0.001
    confidence: float = 0.99

    @property
    def width(self) -> int:
        return math.ceil(math.e / self.error)

    @property
    def depth(self) -> int:
        return math.ceil(-math.log(1 - self.confidence))

    def summarize(self, df: DataFrame, key_col: str) -> DataFrame:
        """Build a sketch of the non-null values of `key_col`, with at most `width` * `depth` cells."""
        cells = df.filter(col(key_col).isNotNull()).select(
            explode(array(*self._cells(key_col))).alias("cell")
        )
        return cells.groupBy("cell").count()

    def estimate(
        self, sketch: DataFrame, keys_df: DataFrame, key_col: str
    ) -> DataFrame:
        """Add the sketch's `total` count and each key's frequency `estimate` to `keys_df` without shuffling it."""
        all_cells = sketch.sparkSession.range(self.width * self.depth).toDF("cell")
        dense = all_cells.join(sketch, "cell", "left").fillna(0)
        counters = dense.agg(
            sort_array(collect_list(struct("cell", "count")))["count"]
        ).scalar()
        total = (
            sketch.filter(col("cell") < self.width)
            .agg(zeroifnull(F.sum("count")))
            .scalar()
        )
        estimate = array_min(array(*(counters[cell] for cell in self._cells(key_col))))
        return keys_df.withColumns({"total": total, "estimate": estimate})

    def _cells(self, key_col: str) -> list[Column]:
        return [
            (
                row * self.width + pmod(xxhash64(lit(row), key_col), lit(self.width))
            ).cast("int")
            for row in range(self.depth)
        ]


def heavy_hitters(df: DataFrame, min_share: float, resolution: int) -> DataFrame:
    """Return (column_name, item, share) for non-null values whose relative frequency exceeds `min_share`.

    All columns must have the same type. The error in `share` is at most about 1 / `resolution`. Per-partition
    sketches are merged in two stages, since a large table produces too many to merge in one task.
    """
    k, n_counters = (
        lit(min(n * resolution, _MAX_COUNTERS)) for n in (1, _COUNTERS_PER_ITEM)
    )
    partials = df.groupBy(spark_partition_id() % _MERGE_LANES).agg(
        count("*").alias("n_rows"),
        *(
            call_function("approx_top_k", col(name), k, n_counters).alias(name)
            for name in df.columns
        ),
    )
    merge_exprs = [flatten(collect_list(name)).alias(name) for name in df.columns]
    return (
        partials.agg(F.sum("n_rows").alias("n_rows"), *merge_exprs)
        .unpivot("n_rows", df.columns, "column_name", "frequent")
        .select("n_rows", "column_name", inline("frequent"))
        .groupBy("column_name", "item")
        .agg((F.sum("count") / F.max("n_rows")).alias("share"))
        .filter(col("item").isNotNull() & (col("share") > min_share))
    )


def frequent_values(df: DataFrame, columns: Sequence[str], support: float) -> DataFrame:
    """Return (column_name, value) for every non-null value with relative frequency above `support`, in one pass.

    May include false positives down to `support` / 2, but never more than 1 / `support` values per column.
    """
    limit = math.floor(1 / support)
    candidates = heavy_hitters(df.select(*columns), support / 2, resolution=20 * limit)
    most_frequent = top_per_group(
        candidates, ["column_name"], [desc("share"), "item"], limit
    )
    return most_frequent.select("column_name", col("item").alias("value"))


def adaptive_histogram(df: DataFrame, value_col: str, max_bins: int) -> DataFrame:
    """Return (bin, center, height) for up to `max_bins` adaptive bins. Values must be finite.

    A streaming histogram (Ben-Haim and Tom-Tov, 2010) provides the initial centers. Its heights depend on
    row order, so a second pass counts the values nearest to each center and moves the center to their mean.
    """
    sketch_bins = df.agg(histogram_numeric(value_col, lit(max_bins))).first()[0] or []
    edges = [(low.x + high.x) / 2 for low, high in pairwise(sketch_bins)]
    bin_index = sum(((col(value_col) > edge).cast("int") for edge in edges), lit(0))
    refined_bins = (
        df.groupBy(bin_index.alias("nearest"))
        .agg(avg(value_col), count("*"))
        .drop("nearest")
        .collect()
    )
    # Fall back to the sketch's bins in the rare case that the second pass leaves a bin empty.
    bins = (
        sorted(refined_bins) if len(refined_bins) == len(sketch_bins) else sketch_bins
    )
    rows = [
        (bin_no, center, float(height))
        for bin_no, (center, height) in enumerate(bins, start=1)
    ]
    return create_small_dataframe(
        df.sparkSession, rows, "bin int, center double, height double"
    )
