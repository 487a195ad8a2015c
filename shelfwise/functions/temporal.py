"""Arithmetic on UTC timestamps stored as `timestamp_ntz`.

Many of Spark's time functions first convert a `timestamp_ntz` value using the session time zone, which
shifts it around daylight saving transitions. These helpers are independent of the session time zone.
"""

from __future__ import annotations

import functools
import zoneinfo
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    timestamp_micros,
    try_make_timestamp,
    unix_micros,
    when,
)

from shelfwise.functions import ColumnOrName, as_column
from shelfwise.functions.numeric import floor_divide, truncated_divide

MICROSECOND = timedelta(microseconds=1)


def timestamp_literal(text: str) -> Column:
    """Create a `timestamp_ntz` literal from a string such as "1995-03-15"."""
    return lit(text).cast("timestamp_ntz")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from `start` to `end`."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds from `start` to `end`, truncated toward zero."""
    return truncated_divide(micros_between(start, end), 1000)


def epoch_micros(ts: ColumnOrName) -> Column:
    """Return the microseconds since the Unix epoch."""
    return micros_between(timestamp_literal("1970-01-01"), ts)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to `timestamp_ntz`."""
    return timestamp_literal("1970-01-01") + lit(MICROSECOND) * micros


def time_bucket(ts: ColumnOrName, length: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket of duration `length` that contains `ts`."""
    return floor_divide(epoch_micros(ts), length // MICROSECOND)


def slot_start(bucket: ColumnOrName, length: timedelta) -> Column:
    """Return the start timestamp for a bucket index from `time_bucket`."""
    return from_epoch_micros(as_column(bucket) * (length // MICROSECOND))


def as_instant(ts: ColumnOrName) -> Column:
    """Convert a UTC `timestamp_ntz` to `timestamp_ltz`, which watermarks require."""
    return timestamp_micros(epoch_micros(ts))


def as_utc_timestamp_ntz(instant: ColumnOrName) -> Column:
    """Convert a `timestamp_ltz` to a `timestamp_ntz` in UTC."""
    return from_epoch_micros(unix_micros(instant))


def in_years(ts: ColumnOrName, first: int, last: int) -> Column:
    """Check that `ts` is in the years `first` to `last` inclusive. A range filter allows predicate pushdown."""
    return (as_column(ts) >= timestamp_literal(f"{first}-01-01")) & (
        as_column(ts) < timestamp_literal(f"{last + 1}-01-01")
    )


@functools.cache
def _zone_names() -> list[str]:
    return sorted(zoneinfo.available_timezones())


def timezone_or_null(name: ColumnOrName) -> Column:
    """Return `name` if it is an IANA time zone that Spark supports, otherwise null."""
    name = as_column(name)
    sample_ts_parts = [lit(part) for part in (2000, 1, 1, 0, 0, 0)]
    is_supported = try_make_timestamp(*sample_ts_parts, name).isNotNull()
    return when(name.isin(_zone_names()) & is_supported, name)
