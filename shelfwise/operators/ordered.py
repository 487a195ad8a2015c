"""Exact, skew-tolerant window functions over groups of any size.

`Window.partitionBy(key)` sorts each group in one task, which fails when one key holds a third of the
table. This module range-partitions rows by (key, order) into blocks of similar size. Windows run within
each block, and results for groups that span several blocks are merged using one summary row per block:

    scan(views, by=["user_id"], order=["ts", "msg_id"], total=running_sum("dwell"))

`order` is ascending with nulls first and should uniquely identify each row within a group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    max_by,
    min_by,
    nth_value,
    reverse,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from shelfwise.functions import ColumnOrName, as_column
from shelfwise.session import get_shuffle_partitions

BLOCK = "_block"
# Caps the size of the sample, cut points and broadcast summaries, regardless of table size.
MAX_BLOCKS = 50_000
_MIN_BLOCKS = 16
_BLOCKS_PER_TASK = 4
_SMALL_BLOCK, _LARGE_BLOCK = 1000, 2_000_000
_SAMPLES_PER_BLOCK = 20
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class Blocks:
    """Rows with a `BLOCK` ID that increases with (by, order). `is_split` flags groups that may span blocks."""

    rows: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    is_split: Column

    def within(self, backward: bool = False) -> WindowSpec:
        """Return the window over a group's rows within one block."""
        return Window.partitionBy(*self.by, BLOCK).orderBy(
            *map(desc if backward else asc, self.order)
        )

    def across(self, backward: bool = False) -> WindowSpec:
        """Return the window over a group's block summaries (at most `MAX_BLOCKS` rows)."""
        return Window.partitionBy(*self.by).orderBy(
            desc(BLOCK) if backward else asc(BLOCK)
        )

    def attach(self, df: DataFrame, summaries_df: DataFrame) -> DataFrame:
        """Left-join one summary per split group and block to `df`.

        Each cut point splits at most one group, so at most 2 * `MAX_BLOCKS` rows are broadcast.
        """
        key_aliases = {name: f"_summary_{name}" for name in (*self.by, BLOCK)}
        join_condition = [
            col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
        ]
        joined_df = df.join(
            broadcast(summaries_df.withColumnsRenamed(key_aliases)),
            join_condition,
            "left",
        )
        return joined_df.drop(*key_aliases.values())


def split_into_blocks(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> Blocks:
    """Choose cut points from a sample and assign a block ID to each row.

    The cut points are embedded in the query plan as literals, so block assignment is deterministic across
    retries. `df` is read twice here; materialize it first if it is expensive to compute.
    """
    positions_df = df.select(struct(*by, *order).alias("position"))
    n_rows = df.count()
    n_blocks = _number_of_blocks(n_rows, get_shuffle_partitions(df.sparkSession))
    stride = min(_SAMPLES_PER_BLOCK, max(1, math.ceil(n_rows / n_blocks)))
    sample_df = positions_df.sample(
        min(1.0, n_blocks * stride / max(n_rows, 1)), seed=0
    )
    cuts = F.filter(
        sort_array(collect_list("position")), lambda _, i: (i + 1) % stride == 0
    )
    cuts_json, split_hashes = (
        sample_df.agg(F.slice(cuts, 1, MAX_BLOCKS - 1).alias("cuts"))
        .select(
            to_json("cuts", _LOSSLESS_JSON_OPTIONS),
            transform("cuts", lambda cut: _group_hash([cut[name] for name in by])),
        )
        .first()
    )
    cuts_schema = ArrayType(positions_df.schema["position"].dataType)
    cut_points = sort_array(
        from_json(lit(cuts_json), cuts_schema, _LOSSLESS_JSON_OPTIONS)
    )
    assigned_df = _search_cut_points(
        df, struct(*by, *order), cut_points, len(split_hashes)
    )
    is_split = _group_hash([col(name) for name in by]).isin(*set(split_hashes))
    return Blocks(assigned_df, by, order, is_split)


def _number_of_blocks(n_rows: int, n_tasks: int) -> int:
    """Return a block count of a few per task, adjusted to avoid very small or very large blocks."""
    n_blocks = max(
        min(_BLOCKS_PER_TASK * n_tasks, n_rows // _SMALL_BLOCK), n_rows // _LARGE_BLOCK
    )
    return min(max(n_blocks, _MIN_BLOCKS), MAX_BLOCKS)


def _group_hash(keys: Sequence[Column]) -> Column:
    return xxhash64(lit(0), *keys)


def _search_cut_points(
    df: DataFrame, position: Column, cut_points: Column, n_cuts: int
) -> DataFrame:
    """Assign block IDs by binary search over the cut points.

    Uses one projection per step because projections, unlike a lambda, compile into a single loop.
    """
    search_df = df.withColumns({"_position": position, BLOCK: lit(0)})
    for step in (2**power for power in reversed(range(n_cuts.bit_length()))):
        at_or_after_cut = get(cut_points, col(BLOCK) + (step - 1)) <= col("_position")
        search_df = search_df.withColumn(
            BLOCK, col(BLOCK) + when(at_or_after_cut, step).otherwise(0)
        )
    return search_df.drop("_position")


@dataclass(frozen=True)
class Scan:
    """A window function decomposed for block-wise evaluation.

    within:    computes a row's partial result from the rows in the same block.
    summarize: aggregates a block into one summary value, given the `within` result and a
               function that returns a column's last non-null value in scan order.
    across:    computes the carry value for a block from the group's block summaries.
    combine:   merges the carry value (null if there is none) and the `within` result into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summarize: Callable[[Column, Callable[[Column], Column]], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False


def scan(
    df: DataFrame, by: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per named scan. With an empty `by`, the whole table is one group."""
    return scan_blocks(split_into_blocks(df, by, order), **scans).drop(BLOCK)


def scan_blocks(blocks: Blocks, **scans: Scan) -> DataFrame:
    """Apply scans to rows that are already split into blocks, keeping the `BLOCK` column."""
    by, order = blocks.by, blocks.order
    partial_cols = {name: f"_within_{name}" for name in scans}
    carry_cols = {name: f"_received_{name}" for name in scans}

    partial_df = blocks.rows.withColumns(
        {
            partial_cols[name]: spec.within(blocks.within(spec.backward))
            for name, spec in scans.items()
        }
    )
    summary_exprs = [
        spec.summarize(
            col(partial_cols[name]), _last_in_order(order, spec.backward)
        ).alias(carry_cols[name])
        for name, spec in scans.items()
    ]
    carry_exprs = [
        spec.across(col(carry_cols[name]), blocks.across(spec.backward)).alias(
            carry_cols[name]
        )
        for name, spec in scans.items()
    ]
    summaries_df = (
        partial_df.filter(blocks.is_split).groupBy(*by, BLOCK).agg(*summary_exprs)
    )
    results = {
        name: spec.combine(col(carry_cols[name]), col(partial_cols[name]))
        for name, spec in scans.items()
    }
    return (
        blocks.attach(partial_df, summaries_df.select(*by, BLOCK, *carry_exprs))
        .withColumns(results)
        .drop(*partial_cols.values(), *carry_cols.values())
    )


def _last_in_order(order: Sequence[str], backward: bool) -> Callable[[Column], Column]:
    aggregate = min_by if backward else max_by
    return lambda value: aggregate(value, when(value.isNotNull(), struct(*order)))


def _running(
    aggregate: Callable[[ColumnOrName], Column],
    value: ColumnOrName,
    combine: Callable[[Column, Column], Column],
) -> Scan:
    return Scan(
        within=lambda window: aggregate(value).over(window.rowsBetween(_START, 0)),
        summarize=lambda _partial, _last: aggregate(value),
        across=lambda summary, window: aggregate(summary).over(
            window.rowsBetween(_START, -1)
        ),
        combine=combine,
    )


def running_sum(value: ColumnOrName) -> Scan:
    """Compute the cumulative sum through the current row; null until the first non-null value."""
    return _running(
        F.sum, value, lambda carry, partial: coalesce(carry + partial, partial, carry)
    )


def running_max(value: ColumnOrName) -> Scan:
    """Compute the cumulative maximum through the current row."""
    return _running(F.max, value, greatest)


def row_number() -> Scan:
    """Compute the 1-based row number within each group, as a bigint."""
    return running_sum(lit(1))


def group_sum(value: ColumnOrName) -> Scan:
    """Compute the sum over the current row's entire group."""
    return Scan(
        within=lambda window: F.sum(value).over(window.rowsBetween(_START, _END)),
        summarize=lambda _partial, _last: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(_START, _END)
        ),
        combine=coalesce,
    )


def _last_non_null(value: Column, until: int) -> Scan:
    return Scan(
        within=lambda window: F.last(value, ignorenulls=True).over(
            window.rowsBetween(_START, until)
        ),
        summarize=lambda _partial, last: last(value),
        across=lambda summary, window: F.last(summary, ignorenulls=True).over(
            window.rowsBetween(_START, -1)
        ),
        combine=lambda carry, partial: coalesce(partial, carry),
    )


def fill_forward(value: ColumnOrName) -> Scan:
    """Get the last non-null value at or before the current row."""
    return _last_non_null(as_column(value), until=0)


def fill_backward(value: ColumnOrName) -> Scan:
    """Get the first non-null value at or after the current row."""
    return replace(fill_forward(value), backward=True)


def lag(value: ColumnOrName) -> Scan:
    """Get the value of the previous row, even if it is null."""
    struct_scan = _last_non_null(struct(as_column(value).alias("value")), until=-1)
    return replace(
        struct_scan, combine=lambda carry, partial: coalesce(partial, carry)["value"]
    )


def lead(value: ColumnOrName) -> Scan:
    """Get the value of the next row, even if it is null."""
    return replace(lag(value), backward=True)


def trailing(value: ColumnOrName, n: int) -> Scan:
    """Collect the values of up to `n` rows ending at the current row. Values must not be null."""

    def merge_last_n(carry: Column, partial: Column) -> Column:
        merged = concat(coalesce(carry, array()), partial)
        return when(size(merged) > n, F.slice(merged, -n, n)).otherwise(merged)

    return Scan(
        within=lambda window: collect_list(value).over(window.rowsBetween(1 - n, 0)),
        summarize=lambda partial, last: last(partial),
        across=lambda summary, window: flatten(
            collect_list(summary).over(window.rowsBetween(-n, -1))
        ),
        combine=merge_last_n,
    )


def leading(value: ColumnOrName, n: int) -> Scan:
    """Collect the values of up to `n` rows starting at the current row. Values must not be null."""
    spec = trailing(value, n)
    return replace(
        spec,
        backward=True,
        combine=lambda carry, partial: reverse(spec.combine(carry, partial)),
    )


def nth_non_null(value: ColumnOrName, n: int) -> Scan:
    """Get the `n`th non-null value (1-based) in the current row's entire group."""

    def collect_block_first_n(window: WindowSpec) -> Column:
        full_window = window.rowsBetween(_START, _END)
        return array(
            *(
                nth_value(value, i + 1, ignoreNulls=True).over(full_window)
                for i in range(n)
            )
        )

    def collect_group_first_n(summary: Column, window: WindowSpec) -> Column:
        return F.slice(
            flatten(collect_list(summary).over(window.rowsBetween(_START, _END))), 1, n
        )

    return Scan(
        within=collect_block_first_n,
        summarize=lambda partial, last: array_compact(last(partial)),
        across=collect_group_first_n,
        combine=lambda carry, partial: get(coalesce(carry, partial), n - 1),
    )
