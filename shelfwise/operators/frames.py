"""User-defined functions over sliding window frames, for groups of any size.

A pandas window aggregate processes each group in one task and is called once per row. Here the rows are split into
even blocks (see `ordered`) that overlap by the frame's extent, and the function gets thousands of frames per call.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from shelfwise.functions import ColumnOrName, as_column
from shelfwise.operators.ordered import BLOCK, split_into_blocks
from shelfwise.workspace import materialize

# Takes a matrix whose rows are equal-length frames, and returns one number per frame.
FrameFunction = Callable[[np.ndarray], np.ndarray]

_VALUE = "_value"
_IS_OWN = "_is_own"
_PLACE = "_place"
_CELLS_PER_CALL = 1 << 21


def vectorize_frame_function(func: Callable[[np.ndarray], float]) -> FrameFunction:
    """Wrap a single-frame function as a `FrameFunction`. This is much slower than a natively vectorized one."""
    return lambda frames: np.array([func(frame) for frame in frames], float)


def trimmed_mean(trim_divisor: int = 5) -> FrameFunction:
    """Return a function that averages a frame's n values after trimming n // `trim_divisor` from each tail."""
    if trim_divisor < 3:
        raise ValueError("trimming half of each end would leave nothing")

    def compute_means(frames: np.ndarray) -> np.ndarray:
        n = frames.shape[1]
        return np.sort(frames, axis=1)[
            :, n // trim_divisor : n - n // trim_divisor
        ].mean(axis=1)

    return compute_means


def apply_to_frames(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value: ColumnOrName,
    rows_between: tuple[int, int],
    **rules: FrameFunction,
) -> DataFrame:
    """Add `frame_rows` and one double column per named frame function in `rules`.

    A row's frame is the rows of its group within the inclusive offsets `rows_between`, so (-2, 0) is the current row
    and the two preceding. `order` is ascending with nulls first and should be unique within a group. Each function
    receives the frame's values in that order, with NaN for null. The result for an empty frame is null.
    """
    start, end = rows_between
    if not rules or not -(2**31) < start <= end < 2**31:
        raise ValueError(
            "give at least one rule, and a bounded frame that does not end before it starts"
        )
    blocks = split_into_blocks(df, by, order)
    rows = blocks.rows.withColumns(
        {_VALUE: as_column(value).cast("double"), _IS_OWN: lit(True)}
    )
    window = Window.partitionBy(*by, BLOCK).orderBy(*order, _VALUE)
    split_rows = rows.where(blocks.is_split).select(
        *dict.fromkeys([*by, *order]), _VALUE, BLOCK
    )
    rows = rows.unionByName(
        _overlaps(split_rows, by, window, max(-start, 0), max(end, 0)),
        allowMissingColumns=True,
    )
    # Without this, input already partitioned by group would not be reshuffled, leaving a hot group in one task.
    rows = rows.repartition(*by, BLOCK)
    numbered = rows.withColumn(_PLACE, row_number().over(window)).sortWithinPartitions(
        *by, BLOCK, *order, _VALUE
    )

    passthrough = df.drop("frame_rows", *rules)
    schema = passthrough.schema.toNullable().add("frame_rows", "integer")
    for name in rules:
        schema.add(name, "double")
    return numbered.mapInArrow(
        partial(_apply_sliding_frames, passthrough.columns, start, end, rules), schema
    )


def _overlaps(
    split_rows: DataFrame,
    by: Sequence[str],
    window: WindowSpec,
    lookback: int,
    lookahead: int,
) -> DataFrame:
    """For groups that span blocks, copy the rows just before and after each block and assign them its block id."""
    row_num = col(_PLACE)
    size = col("_size")
    block_offset = col("_before")
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = split_rows.withColumns(
        {
            _PLACE: row_number().over(window),
            "_size": count("*").over(unbounded),
            "_group": struct(lit(0), *by),
        }
    )
    edges = materialize(
        numbered.where((row_num <= lookahead) | (row_num > size - lookback)),
        "block-edges",
    )
    blocks = edges.select("_group", BLOCK, size).distinct()
    blocks = blocks.withColumn(
        "_before", F.sum(size).over(Window.partitionBy("_group").orderBy(BLOCK)) - size
    )

    step = col("_step")
    targets = blocks.withColumn(
        "_step", explode(sequence(lit(-lookback), lit(lookahead)))
    ).where(step != 0)
    targets = targets.select(
        "_group",
        BLOCK,
        (block_offset + when(step < 0, 1).otherwise(size) + step).alias("_rank"),
    )
    ranked = (
        edges.join(blocks.drop("_size"), ["_group", BLOCK])
        .withColumn("_rank", block_offset + row_num)
        .drop(BLOCK)
    )
    return ranked.join(targets, ["_group", "_rank"]).select(
        *split_rows.columns, lit(False).alias(_IS_OWN)
    )


def _apply_sliding_frames(
    passed: Sequence[str],
    start: int,
    end: int,
    rules: dict[str, FrameFunction],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply `rules` to sorted batches, buffering only the rows needed by frames that cross a batch boundary."""
    buffer, n_done = [], 0
    for batch in itertools.chain(batches, [None]):
        if batch is None and not buffer:
            return
        rows = buffer[0] if batch is None else pa.concat_batches([*buffer, batch])
        n_ready = len(rows) if batch is None else max(len(rows) - max(end, 0), n_done)
        output_indices = n_done + np.flatnonzero(
            rows[_IS_OWN][n_done:n_ready].to_numpy(zero_copy_only=False)
        )
        boundaries = np.concatenate(
            ([0], np.flatnonzero(rows[_PLACE].to_numpy() == 1), [len(rows)])
        )
        next_boundary = np.searchsorted(boundaries, output_indices, "right")
        starts = np.maximum(output_indices + start, boundaries[next_boundary - 1])
        lengths = np.maximum(
            np.minimum(output_indices + end + 1, boundaries[next_boundary]) - starts, 0
        )

        values = rows[_VALUE].to_numpy(zero_copy_only=False)
        result = (
            rows.select(passed)
            .take(output_indices)
            .append_column("frame_rows", pa.array(lengths, pa.int32()))
        )
        for name, func in rules.items():
            result = result.append_column(
                name, _evaluate_frames(func, values, starts, lengths)
            )
        yield result
        n_evicted = max(n_ready + min(start, 0), 0)
        buffer = [rows.slice(n_evicted)]
        n_done = n_ready - n_evicted


def _evaluate_frames(
    func: FrameFunction, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    results = np.zeros(len(starts))
    for length in np.unique(lengths[lengths > 0]):
        indices = np.flatnonzero(lengths == length)
        for chunk in np.array_split(
            indices, min(len(indices) * length // _CELLS_PER_CALL + 1, len(indices))
        ):
            results[chunk] = func(sliding_window_view(values, length)[starts[chunk]])
    return pa.array(results, mask=lengths == 0)
