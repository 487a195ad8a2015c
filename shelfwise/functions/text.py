"""Text tokenization (lines, words, sentences and n-grams) and common string cleaning helpers."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    nullif,
    regexp_count,
    size,
    split,
    substr,
    substring,
    transform,
    upper,
    when,
)

from shelfwise.functions import ColumnOrName, as_column
from shelfwise.functions.arrays import bind

# A token is a run of these characters: a to z, the digits, and U+00E0 to U+00FF. They are listed individually
# because Java then matches them with one table lookup, three times faster than with regex ranges.
TOKEN_CHARACTERS = (
    string.ascii_lowercase + string.digits + "".join(map(chr, range(0xE0, 0x100)))
)
# Whitespace characters that separate sentences.
_SPACE = " \t\r\n"


def fully_matches(text: ColumnOrName, pattern: str) -> Column:
    """Check that all of `text` matches `pattern`. Unlike with `$`, a trailing line break is not ignored."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast `text` to `data_type`. Return null if it doesn't match `pattern` or the cast fails."""
    return when(fully_matches(text, pattern), as_column(text).try_cast(data_type))


def tokens(text: ColumnOrName) -> Column:
    """Split text into lowercase tokens, preserving order. Return an empty array for null."""
    parts = split(lower(coalesce(as_column(text), lit(""))), f"[^{TOKEN_CHARACTERS}]+")
    return array_remove(parts, "")


def lines(text: ColumnOrName) -> Column:
    """Split text into lines on CRLF, LF or CR."""
    return split(text, "\r\n|\n|\r")


def words(line: ColumnOrName) -> Column:
    """Split a line on single spaces without normalization, keeping empty strings."""
    return split(line, " ")


def sentences(text: ColumnOrName) -> Column:
    """Split text into trimmed sentences. A sentence ends at `.`, `?` or `!` followed by whitespace."""
    parts = split(btrim(as_column(text), lit(_SPACE)), f"(?<=[.?!])[{_SPACE}]+")
    return array_remove(parts, "")


def count_words(text: ColumnOrName) -> Column:
    """Count whitespace-delimited words."""
    return regexp_count(as_column(text), lit(f"[^{_SPACE}]+"))


def ngrams(items: Column, n: int) -> Column:
    """Return space-joined n-grams, or an empty array if there are fewer than `n` items."""
    if n < 1:
        raise ValueError("n must be at least 1")

    def build_ngrams(sequence: Column) -> Column:
        starts = F.slice(sequence, 1, greatest(size(sequence) - (n - 1), lit(0)))
        return transform(
            starts,
            lambda _, start: concat_ws(" ", *(sequence[start + i] for i in range(n))),
        )

    return bind(items, build_ngrams)


def _name_parts(name: ColumnOrName) -> Column:
    return array_remove(split(name, "[ \t]+"), "")


def _initial(part: Column) -> Column:
    return upper(substring(part, 1, 1))


def clean_name(name: ColumnOrName) -> Column:
    """Normalize whitespace in a name and capitalize each part. Return null if it is blank."""
    parts = transform(
        _name_parts(name),
        lambda part: concat(_initial(part), lower(substr(part, lit(2)))),
    )
    return nullif(array_join(parts, " "), lit(""))


def initials(name: ColumnOrName) -> Column:
    """Return the uppercase initials of a name, or null if it is blank."""
    return nullif(array_join(transform(_name_parts(name), _initial), ""), lit(""))


def is_email(text: ColumnOrName) -> Column:
    """Check for exactly one `@`, with text on both sides and no spaces. Return false for null."""
    return coalesce(fully_matches(text, "[^@ ]+@[^@ ]+"), lit(False))
