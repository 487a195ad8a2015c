"""URL parsing. Unlike `parse_url`, these helpers tolerate the invalid characters that browsers send."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    instr,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
    try_url_decode,
    when,
)

from shelfwise.functions import ColumnOrName, as_column

_PORT = r":([0-9]{1,5})\z"


def is_http_url(url: ColumnOrName) -> Column:
    """Check that `url` starts with http:// or https:// and contains no spaces. Return false for null."""
    url = as_column(url)
    has_scheme = url.startswith("http://") | url.startswith("https://")
    return coalesce(has_scheme & ~url.contains(" "), lit(False))


def _after_first(text: Column, delimiter: str) -> Column:
    """Return the substring after the first `delimiter`, or null if it is not found."""
    return when(
        text.contains(delimiter), substr(text, instr(text, delimiter) + len(delimiter))
    )


def url_parts(url: ColumnOrName) -> dict[str, Column]:
    """Parse a URL into its scheme, lowercase host, port, path, query and fragment."""
    url = as_column(url)
    before_fragment = substring_index(url, "#", 1)
    location = _after_first(substring_index(before_fragment, "?", 1), "://")
    authority = substring_index(location, "/", 1)
    return {
        "scheme": substring_index(url, ":", 1),
        "host": lower(regexp_replace(authority, _PORT, "")),
        "port": nullif(regexp_extract(authority, _PORT, 1), lit("")).cast("int"),
        "path": substr(location, length(authority) + 1),
        "query": _after_first(before_fragment, "?"),
        "fragment": _after_first(url, "#"),
    }


def query_value(query: ColumnOrName, key: str) -> Column:
    """URL-decode the first value of query parameter `key`. Return null if it is missing or has an incomplete escape."""
    remainder = _after_first(concat(lit("&"), as_column(query)), f"&{key}=")
    value = substring_index(remainder, "&", 1)
    return when(~value.rlike("%(?![0-9A-Fa-f]{2})"), try_url_decode(value))
