"""User-defined aggregations, specified by `zero`, `add`, `merge` and `finish` functions.

A grouped pandas UDF needs all rows of a group in one task. Here each task partially aggregates its rows into one state
per group before the shuffle, and the states are merged by tree aggregation. A hot key with a third of the rows
therefore costs the same as any other key, and a task holds only one batch of states at a time.

    longest = Aggregator(zero=str, add=longer, merge=longer, finish=len, state_type="string", result_type="int")
    aggregate(reviews, longest, ["text"], {"article": ["doc_id"], "all": []})
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, spark_partition_id, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    AtomicType,
    DataType,
    StructField,
    StructType,
    UserDefinedType,
)

from shelfwise.functions import ColumnOrName, as_column
from shelfwise.session import get_shuffle_partitions

LEVEL, STATE, RESULT = "level", "state", "result"
_LANE = "_lane"
# Minimum number of rows a group needs within a batch to justify the overhead of calling `summarize`.
_MANY_ROWS = 64


@dataclass(frozen=True)
class Aggregator:
    """A user-defined aggregation. Its result must not depend on the order in which rows are added or states merged.

    zero:       returns a new empty state.
    add:        returns the state updated with one row, passed as one argument per input; nulls are passed as None.
    merge:      combines two states. Both `merge` and `add` may mutate and return their first argument.
    finish:     converts a state to the final result.
    state_type: the type used to shuffle and store states. With a `UserDefinedType`, states are instances of its class.
    summarize:  optionally computes the state of many rows at once, passed as one NumPy array per input.
    """

    zero: Callable[[], Any]
    add: Callable[..., Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    state_type: DataType | str
    result_type: DataType | str
    summarize: Callable[..., Any] | None = None


def aggregate(
    df: DataFrame,
    aggregator: Aggregator,
    inputs: Sequence[ColumnOrName],
    grouping_sets: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return (level, keys, result) by running `aggregate_states` followed by `finalize_states`."""
    return finalize_states(
        aggregate_states(df, aggregator, inputs, grouping_sets), aggregator
    )


def aggregate_states(
    df: DataFrame,
    aggregator: Aggregator,
    inputs: Sequence[ColumnOrName],
    grouping_sets: Mapping[str, Sequence[str]],
    prior_states: DataFrame | None = None,
    fan_in: int = 64,
) -> DataFrame:
    """Return (level, keys, state) with one intermediate state per group, ready to be stored or finalized.

    `grouping_sets` maps each `level` name to its grouping keys. Keys outside a grouping set are null, and null key
    values in the data also form a group. Empty input produces no groups. `prior_states` is this function's output
    for other rows, usually read back from storage, and is merged into the result.
    """
    key_schema = df.select(
        *dict.fromkeys(key for grouping in grouping_sets.values() for key in grouping)
    ).schema
    if (
        not grouping_sets
        or not inputs
        or {LEVEL, STATE, RESULT} & {name.lower() for name in key_schema.names}
    ):
        raise ValueError(
            f"give at least one grouping and one input, and no key named {LEVEL}, {STATE} or {RESULT}"
        )

    def build_group_key(level: str, keys: Sequence[str]) -> Column:
        key_cols = (
            (
                F.col(f.name)
                if f.name in keys
                else lit(None).cast(f.dataType).alias(f.name)
            )
            for f in key_schema
        )
        return struct(lit(level).alias(LEVEL), *key_cols)

    input_names = [f"_input_{i}" for i in range(len(inputs))]
    group_keys = array(
        *(build_group_key(level, keys) for level, keys in grouping_sets.items())
    )
    expanded = df.select(
        inline(group_keys),
        *(as_column(col).alias(name) for name, col in zip(input_names, inputs)),
    )

    def aggregate_batch(
        batch: pa.RecordBatch, bounds: Iterator[tuple[int, int]]
    ) -> Iterator[Any]:
        columns = batch.select(input_names).columns
        rows = None
        for start, end in bounds:
            if aggregator.summarize and end - start >= _MANY_ROWS:
                yield aggregator.summarize(
                    *(
                        column[start:end].to_numpy(zero_copy_only=False)
                        for column in columns
                    )
                )
                continue
            rows = rows or list(zip(*(column.to_pylist() for column in columns)))
            yield functools.reduce(
                lambda state, row: aggregator.add(state, *row),
                rows[start:end],
                aggregator.zero(),
            )

    partials = _fold_groups(
        expanded, [LEVEL, *key_schema.names], aggregate_batch, aggregator
    )
    return merge_states(
        partials if prior_states is None else partials.unionByName(prior_states),
        aggregator,
        fan_in,
    )


def merge_states(
    states: DataFrame, aggregator: Aggregator, fan_in: int = 64
) -> DataFrame:
    """Merge the `state` values, grouping by all other columns.

    Each level of the tree aggregation reduces a group's state count by a factor of `fan_in`, so even with many tasks,
    no single task has to merge a state from every other one.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be 2 at least")
    keys = states.drop(STATE).columns
    state_type = _parse_data_type(aggregator.state_type)

    def merge_batch(
        batch: pa.RecordBatch, bounds: Iterator[tuple[int, int]]
    ) -> Iterator[Any]:
        batch_states = _from_arrow(batch[STATE], state_type)
        return (
            functools.reduce(aggregator.merge, batch_states[start:end])
            for start, end in bounds
        )

    states, n_salts = states.withColumn(
        _LANE, spark_partition_id()
    ), get_shuffle_partitions(states.sparkSession)
    while (n_salts := math.ceil(n_salts / fan_in)) > 1:
        salted = states.withColumn(_LANE, F.col(_LANE) % n_salts)
        states = _fold_groups(
            salted.repartition(*keys, _LANE), [*keys, _LANE], merge_batch, aggregator
        )
    return _fold_groups(
        states.drop(_LANE).repartition(*keys), keys, merge_batch, aggregator
    )


def finalize_states(states: DataFrame, aggregator: Aggregator) -> DataFrame:
    """Replace each `state` with its final `result`."""
    state_type = _parse_data_type(aggregator.state_type)
    result_type = _parse_data_type(aggregator.result_type)

    def finalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                aggregator.finish(state)
                for state in _from_arrow(batch[STATE], state_type)
            ]
            yield batch.drop_columns(STATE).append_column(
                RESULT, _to_arrow(results, result_type)
            )

    return states.mapInArrow(
        finalize,
        StructType([*states.drop(STATE).schema, StructField(RESULT, result_type)]),
    )


def _fold_groups(
    df: DataFrame, keys: Sequence[str], fold_fn: Callable, aggregator: Aggregator
) -> DataFrame:
    """Return (keys, state) for each group in each partition. `fold_fn` yields one state per row range of a batch."""
    key_schema = df.select(*keys).schema
    state_type = _parse_data_type(aggregator.state_type)
    if not all(isinstance(field.dataType, AtomicType) for field in key_schema):
        raise ValueError("keys cannot be arrays, maps or structs")

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Carry over the last group of each batch, since it may continue in the next one.
        last_key, last_state = None, None
        for batch in batches:
            starts = _group_starts(batch.select(keys))
            group_keys = batch.select(keys).take(starts)
            states = list(fold_fn(batch, pairwise([*starts, len(batch)])))
            if last_key is not None:
                combined_keys = pa.concat_batches([last_key, group_keys])
                if len(_group_starts(combined_keys[:2])) == 2:
                    group_keys = combined_keys
                    states = [last_state, *states]
                else:
                    states[0] = aggregator.merge(last_state, states[0])
            last_key = group_keys[-1:]
            last_state = states.pop()
            if states:
                yield group_keys[:-1].append_column(
                    STATE, _to_arrow(states, state_type)
                )
        if last_key is not None:
            yield last_key.append_column(STATE, _to_arrow([last_state], state_type))

    return df.sortWithinPartitions(*keys).mapInArrow(
        fold_partition, StructType([*key_schema, StructField(STATE, state_type)])
    )


def _group_starts(keys: pa.RecordBatch) -> list[int]:
    """Return the start index of each run of equal keys. As in GROUP BY, null equals null and NaN equals NaN."""
    same_key = np.ones(len(keys) - 1, bool)
    for column in keys.columns:
        prev, curr = column[:-1], column[1:]
        equal = pc.equal(prev, curr)
        if pa.types.is_floating(column.type):
            equal = pc.or_(equal, pc.and_(prev.is_nan(), curr.is_nan()))
        same_key &= pc.coalesce(
            equal, pc.and_(prev.is_null(), curr.is_null())
        ).to_numpy(zero_copy_only=False)
    return [0, *(np.flatnonzero(~same_key) + 1).tolist()]


def _parse_data_type(data_type: DataType | str) -> DataType:
    return DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type


def _to_arrow(values: Sequence[Any], data_type: DataType) -> pa.Array:
    if isinstance(data_type, UserDefinedType):
        values = [
            None if value is None else data_type.serialize(value) for value in values
        ]
    return pa.array(values, to_arrow_type(data_type))


def _from_arrow(column: pa.Array, data_type: DataType) -> list[Any]:
    values = column.to_pylist(maps_as_pydicts="strict")
    if isinstance(data_type, UserDefinedType):
        return [
            None if value is None else data_type.deserialize(value) for value in values
        ]
    return values
