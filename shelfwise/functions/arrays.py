"""Expressions over array and map columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    concat_ws,
    forall,
    get,
    instr,
    lit,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from shelfwise.functions import ColumnOrName, as_column
from shelfwise.functions.numeric import is_finite


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), func)[0]


def value_counts(values: Column) -> Column:
    """Count an array's non-null elements without a shuffle, returning (value, count) structs sorted by value."""

    def run_length_encode(sorted_values: Column) -> Column:
        indices = transform(sorted_values, lambda _, i: i)
        run_ends = F.filter(
            indices, lambda i: ~sorted_values[i].eqNullSafe(get(sorted_values, i + 1))
        )

        def build_counts(ends: Column) -> Column:
            return transform(
                ends,
                lambda end, run_index: struct(
                    sorted_values[end].alias("value"),
                    (end - coalesce(get(ends, run_index - 1), lit(-1)))
                    .cast("bigint")
                    .alias("count"),
                ),
            )

        return bind(run_ends, build_counts)

    return bind(sort_array(array_compact(values)), run_length_encode)


def sorted_set(values: ColumnOrName) -> Column:
    """Return the distinct non-null elements in ascending order, or an empty array for null input."""
    return coalesce(sort_array(array_distinct(array_compact(values))), array())


def is_finite_vector(values: ColumnOrName, size: int) -> Column:
    """Check that an array contains exactly `size` elements, all finite."""
    return (array_size(values) == size) & forall(values, is_finite)


def total(values: ColumnOrName) -> Column:
    """Return the sum of an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two arrays of doubles."""
    return total(zip_with(left, right, lambda a, b: a * b))


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the squared Euclidean distance between two arrays of doubles."""
    return total(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def parse_settings(text: ColumnOrName, defaults: Mapping[str, str]) -> Column:
    """Parse `key=value;key=value` into (key, value) structs sorted by key.

    Duplicate keys keep their last value, entries without a key or `=` are ignored, and missing keys
    fall back to `defaults`.
    """
    default_entries = [lit(f"{key}={value}") for key, value in defaults.items()]
    entries = split(concat_ws(";", *default_entries, as_column(text)), ";")
    pairs = transform(
        F.filter(entries, lambda entry: instr(entry, "=") > 1), _split_entry
    )

    def deduplicate_by_key(reversed_pairs: Column) -> Column:
        keys = reversed_pairs["key"]
        return transform(
            sorted_set(keys), lambda key: reversed_pairs[array_position(keys, key) - 1]
        )

    return bind(reverse(pairs), deduplicate_by_key)


def _split_entry(entry: Column) -> Column:
    parts = split(entry, "=", 2)
    return struct(parts[0].alias("key"), parts[1].alias("value"))
