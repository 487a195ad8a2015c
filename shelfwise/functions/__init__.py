"""Column expressions shared by the jobs."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, as Spark's built-in functions do. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def not_null(*names: str) -> Column:
    """Check that all the named columns are non-null. Unlike `dropna`, this filter is pushed down to the scan."""
    return functools.reduce(operator.and_, (col(name).isNotNull() for name in names))
