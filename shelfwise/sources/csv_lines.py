"""Parse a column of CSV lines against a schema, with configurable handling of bad records."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
)
from pyspark.sql.types import DataType, FractionalType, StringType, StructType

from shelfwise.functions.numeric import is_finite
from shelfwise.functions.text import fully_matches

BAD_STATES = ("malformed", "bad_number")
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def parse_lines(df: DataFrame, column: str, schema: str) -> DataFrame:
    """Parse the CSV lines in `column`, adding `state`, the `schema` columns, and `corrupt_text` for bad lines.

    After stripping a trailing carriage return, a line is 'blank' if null or empty, and 'malformed' unless it has one
    field per column, each either free of quotes or fully quoted. It is 'bad_number' if a field cannot be cast to its
    type; the other fields are still populated. Empty fields are null. `from_csv` is avoided because it accepts
    stray quotes.
    """
    fields = StructType.fromDDL(schema).fields
    line = regexp_replace(column, r"\r\z", "")
    pattern = ",".join([_FIELD_PATTERN] * len(fields))
    raw_fields = [
        _unquote(regexp_extract(line, rf"\A{pattern}\z", i + 1))
        for i in range(len(fields))
    ]
    texts = [col("_texts")[i] for i in range(len(fields))]
    values = {
        field.name: _cast_field(text, field.dataType)
        for field, text in zip(fields, texts, strict=True)
    }
    cast_failed = array(
        *(
            text.isNotNull() & value.isNull()
            for text, value in zip(texts, values.values(), strict=True)
        )
    )
    state = (
        when(line.isNull() | (line == ""), "blank")
        .when(~fully_matches(line, pattern), "malformed")
        .when(array_contains(cast_failed, True), "bad_number")
        .otherwise("ok")
    )
    parsed = df.withColumn("_texts", array(*raw_fields)).withColumn("state", state)
    corrupt_text = when(col("state").isin(*BAD_STATES), col(column))
    return parsed.withColumns({**values, "corrupt_text": corrupt_text}).drop("_texts")


def handle_bad_lines(
    parsed: DataFrame, on_bad: Literal["keep", "drop", "fail"]
) -> DataFrame:
    """Keep, drop or fail fast on the bad lines in a materialized `parse_lines` result."""
    if on_bad not in ("keep", "drop", "fail"):
        raise ValueError(f"unknown mode for bad lines: {on_bad}")
    is_bad = col("state").isin(*BAD_STATES)
    if on_bad == "fail" and (bad_row := parsed.filter(is_bad).first()):
        raise ValueError(f"{bad_row.state} CSV line: {bad_row.corrupt_text}")
    return parsed.filter(~is_bad) if on_bad == "drop" else parsed


def _unquote(field: Column) -> Column:
    return nullif(
        replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"')), lit("")
    )


def _cast_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return text
    value = trim(text).try_cast(data_type)
    if isinstance(data_type, FractionalType):
        return when(
            fully_matches(trim(text), _NUMBER_PATTERN) & is_finite(value), value
        )
    return value
