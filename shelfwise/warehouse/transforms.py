"""Partition transforms derived from a table's columns, and filters that use them to prune files.

A partition spec is a list such as `[hours("ts"), buckets("user_id", 4)]`. Filters reference only the source columns:

    InRange("ts", "2024-03-09 22:30", "2024-03-10 02:00") & IsIn("user_id", [7])

Each filter provides a row predicate and a weaker manifest predicate that holds for every file with a matching row.
"""

from __future__ import annotations

import functools
import operator
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    expr,
    lit,
    month,
    pmod,
    struct,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DateType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shelfwise.functions.temporal import MICROSECOND, as_utc_timestamp_ntz, time_bucket

_TIME_UNITS = ("years", "months", "days", "hours")


def column(name: str) -> Column:
    """Return a quoted column reference, so that dots in the name are treated literally."""
    return col(f"`{name}`")


@dataclass(frozen=True)
class PartitionTransform:
    """One partition level of a layout. Time units count from the Unix epoch in UTC; nulls get their own partition."""

    kind: str
    column: str
    n_buckets: int = 0

    @property
    def name(self) -> str:
        """The partition column name, used in directory names and in the manifest."""
        return f"partition_{self.column}_{self.kind}"

    def check(self, data_type: DataType) -> None:
        """Raise ValueError if the column type is unsupported or the bucket count is invalid."""
        supported_types = (
            (DateType, TimestampType, TimestampNTZType)
            if self.kind in _TIME_UNITS
            else AtomicType
        )
        if not isinstance(data_type, supported_types) or (
            self.kind == "buckets" and self.n_buckets < 1
        ):
            raise ValueError(
                f"cannot partition {self.column}, of type {data_type.simpleString()}, by {self}"
            )

    def of(
        self, value: Column, data_type: DataType, just_before: bool = False
    ) -> Column:
        """Return the partition of `value`, or with `just_before`, an upper bound on the partitions of lower values."""
        if self.kind == "values":
            return value
        if self.kind == "buckets":
            return pmod(xxhash64(value.try_cast(data_type)), lit(self.n_buckets))
        timestamp = (
            as_utc_timestamp_ntz(value)
            if isinstance(data_type, TimestampType)
            else value.cast("timestamp_ntz")
        )
        timestamp = timestamp - lit(MICROSECOND) if just_before else timestamp
        if self.kind == "hours":
            return time_bucket(timestamp, timedelta(hours=1))
        day = timestamp.cast("date")
        year = F.year(day) - 1970
        return {
            "years": year,
            "months": 12 * year + month(day) - 1,
            "days": unix_date(day),
        }[self.kind]


years, months, days, hours, values = (
    functools.partial(PartitionTransform, kind) for kind in (*_TIME_UNITS, "values")
)


def buckets(name: str, n_buckets: int) -> PartitionTransform:
    """Partition by a hash of the column. Equal values share a bucket, as do nulls."""
    return PartitionTransform("buckets", name, n_buckets)


@dataclass(frozen=True)
class Layout:
    """A table's schema and partition spec. Per-file min/max statistics cover partition source and `tracked` columns."""

    schema: StructType
    transforms: tuple[PartitionTransform, ...] = ()
    tracked: tuple[str, ...] = ()

    def __post_init__(self):
        if unknown := set(self.ranged) - set(self.schema.names):
            raise ValueError(f"unknown columns: {sorted(unknown)}")
        names = [
            name.lower()
            for name in (
                *self.schema.names,
                *(transform.name for transform in self.transforms),
            )
        ]
        if len(set(names)) < len(names):
            raise ValueError("columns and partitions must all have different names")
        for transform in self.transforms:
            transform.check(self.type_of(transform.column))

    @property
    def ranged(self) -> list[str]:
        return list(
            dict.fromkeys(
                [*(transform.column for transform in self.transforms), *self.tracked]
            )
        )

    def type_of(self, name: str) -> DataType:
        return self.schema[name].dataType

    def partitions(self) -> dict[str, Column]:
        """Map each partition column name to the expression that computes it."""
        return {
            level.name: level.of(column(level.column), self.type_of(level.column))
            for level in self.transforms
        }

    def file_summary(self) -> Iterator[Column]:
        """Yield the aggregate expressions for the per-file statistics used in pruning."""
        for name, partition in self.partitions().items():
            yield F.min(partition).alias(name)
        for name in self.ranged:
            low = F.min(column(name))
            high = F.max(column(name))
            has_null = F.max(column(name).isNull())
            yield struct(
                low.alias("low"), high.alias("high"), has_null.alias("has_null")
            ).alias(f"range_{name}")


class Filter(ABC):
    """A predicate on a table's data columns. As in SQL, nulls fail comparisons. Combine filters with `&` and `|`."""

    @abstractmethod
    def rows(self, layout: Layout) -> Column:
        """Return the predicate that selects matching rows."""

    @abstractmethod
    def files(self, layout: Layout) -> Column:
        """Return the manifest predicate that selects files that may contain matching rows."""

    def __and__(self, other: Filter) -> Filter:
        return _CompoundFilter(operator.and_, self, other)

    def __or__(self, other: Filter) -> Filter:
        return _CompoundFilter(operator.or_, self, other)


@dataclass(frozen=True)
class _CompoundFilter(Filter):
    join: Callable[[Column, Column], Column]
    one: Filter
    other: Filter

    def rows(self, layout: Layout) -> Column:
        return self.join(self.one.rows(layout), self.other.rows(layout))

    def files(self, layout: Layout) -> Column:
        return self.join(self.one.files(layout), self.other.files(layout))


@dataclass(frozen=True, eq=False)
class Where(Filter):
    """An arbitrary predicate, given as a Column or SQL string. It does not prune any files."""

    condition: Column | str

    def rows(self, layout: Layout) -> Column:
        return (
            expr(self.condition) if isinstance(self.condition, str) else self.condition
        )

    def files(self, layout: Layout) -> Column:
        return lit(True)


MATCH_ALL = Where("true")


@dataclass(frozen=True)
class _ColumnFilter(Filter):
    """A filter on a single column. String, date and datetime literals are cast to the column's type."""

    name: str

    @abstractmethod
    def _in_range(self, stats: Column, data_type: DataType) -> Column:
        """Return whether a file may contain a match, given its (low, high, has_null) statistics."""

    @abstractmethod
    def _in_partition(self, level: PartitionTransform, data_type: DataType) -> Column:
        """Return whether a file may contain a match, given its partition value."""

    def files(self, layout: Layout) -> Column:
        data_type = layout.type_of(self.name)
        conditions = [
            self._in_partition(level, data_type)
            for level in layout.transforms
            if level.column == self.name
        ]
        if self.name in layout.ranged:
            conditions.append(self._in_range(column(f"range_{self.name}"), data_type))
        return functools.reduce(operator.and_, conditions, lit(True))


def _literal(value: object, data_type: DataType) -> Column:
    return (
        lit(str(value)).cast(data_type) if isinstance(value, str | date) else lit(value)
    )


@dataclass(frozen=True)
class IsIn(_ColumnFilter):
    """Matches rows where the column equals one of `choices`."""

    choices: Sequence[object]

    def rows(self, layout: Layout) -> Column:
        return column(self.name).isin(
            [_literal(choice, layout.type_of(self.name)) for choice in self.choices]
        )

    def _in_range(self, stats: Column, data_type: DataType) -> Column:
        choices = array(*(_literal(choice, data_type) for choice in self.choices))
        return exists(
            choices, lambda choice: choice.between(stats["low"], stats["high"])
        )

    def _in_partition(self, level: PartitionTransform, data_type: DataType) -> Column:
        return column(level.name).isin(
            [
                level.of(_literal(choice, data_type), data_type)
                for choice in self.choices
            ]
        )


@dataclass(frozen=True)
class InRange(_ColumnFilter):
    """Matches rows where the column is in the half-open interval [`start`, `end`). None means unbounded."""

    start: object = None
    end: object = None

    def rows(self, layout: Layout) -> Column:
        return self._overlaps(
            column(self.name), column(self.name), layout.type_of(self.name)
        )

    def _overlaps(self, low: Column, high: Column, data_type: DataType) -> Column:
        start_condition = (
            high.isNotNull()
            if self.start is None
            else high >= _literal(self.start, data_type)
        )
        return (
            start_condition
            if self.end is None
            else start_condition & (low < _literal(self.end, data_type))
        )

    def _in_range(self, stats: Column, data_type: DataType) -> Column:
        return self._overlaps(stats["low"], stats["high"], data_type)

    def _in_partition(self, level: PartitionTransform, data_type: DataType) -> Column:
        partition = column(level.name)
        may_match = partition.isNotNull()
        if level.kind != "buckets" and self.start is not None:
            may_match &= partition >= level.of(
                _literal(self.start, data_type), data_type
            )
        if level.kind != "buckets" and self.end is not None:
            may_match &= partition <= level.of(
                _literal(self.end, data_type), data_type, just_before=True
            )
        return may_match


@dataclass(frozen=True)
class IsNull(_ColumnFilter):
    """Matches rows where the column is null."""

    def rows(self, layout: Layout) -> Column:
        return column(self.name).isNull()

    def _in_range(self, stats: Column, data_type: DataType) -> Column:
        return stats["has_null"]

    def _in_partition(self, level: PartitionTransform, data_type: DataType) -> Column:
        return column(level.name).eqNullSafe(
            level.of(lit(None).cast(data_type), data_type)
        )
