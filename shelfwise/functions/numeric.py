"""Arithmetic that tolerates nulls, NaN, infinities and zero divisors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    pmod,
    try_divide,
    try_multiply,
    when,
)

from shelfwise.functions import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Check that `value` is not null, NaN or infinite. Plain comparisons allow Parquet predicate pushdown."""
    value = as_column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def is_measurement(value: ColumnOrName) -> Column:
    """Check that `value` is finite and non-negative, such as a valid duration or length."""
    return is_finite(value) & (as_column(value) >= 0)


def is_positive(value: ColumnOrName) -> Column:
    """Check that `value` is finite and greater than 0."""
    return is_finite(value) & (as_column(value) > 0)


def ratio_or_zero(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient, or 0 if the divisor is zero or either operand is null."""
    return coalesce(try_divide(dividend, divisor), lit(0.0))


def truncated_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding down."""
    return truncated_divide(dividend - pmod(dividend, lit(divisor)), divisor)


def weighted_geometric_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the weighted geometric mean of positive values.

    Summing logarithms avoids overflow and allows partial aggregation.
    """
    mean = exp(try_divide(F.sum(as_column(weight) * log(value)), F.sum(weight)))
    return least(greatest(mean, F.min(value)), F.max(value))


def exact_sum(value: ColumnOrName) -> Column:
    """Sum 64-bit integers as a decimal. Unlike `try_sum`, this tolerates partial sums that overflow 64 bits."""
    return F.sum(as_column(value).cast("decimal(28,0)"))


def sum_of_squares_or_null(value: ColumnOrName) -> Column:
    """Return the exact sum of squares of 64-bit integers, or null if it overflows 64 bits."""
    square = try_multiply(value, value)
    return when(count(square) == count(value), exact_sum(square).try_cast("bigint"))
