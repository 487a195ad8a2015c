"""Parse readers' XML profiles."""

from __future__ import annotations

import re
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    from_xml,
    get,
    lit,
    nullif,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfwise.functions import ColumnOrName, as_column
from shelfwise.functions.arrays import bind
from shelfwise.functions.text import cast_if_matches, fully_matches

_PROFILE = pa.struct(
    {
        "well_formed": pa.bool_(),
        "level": pa.int32(),
        "bio": pa.string(),
        "badges": pa.list_(pa.string()),
        "points": pa.int64(),
    }
)
_NUMBER = "[0-9]{1,9}"
_XML_SCHEMA = "_level string, bio array<string>, badge array<struct<_VALUE string, _points string>>"
# Matches printable text that is not whitespace-only. Predefined entities are allowed; markup is not.
_TEXT = r"(?![\s\p{Z}]+<)(?:[^<>&\p{C}]++|[\t\n]|&(?:amp|lt|gt|quot|apos);)*+"
_SIMPLE_PROFILE_PATTERN = rf'<profile(?: level="\w*")?>(?:<bio>{_TEXT}</bio>|<badge(?: points="\w*")?>{_TEXT}</badge>)*+</profile>'


def parse_profile(xml: ColumnOrName) -> Column:
    """Parse XML into a (well_formed, level, bio, badges, points) struct. Invalid XML leaves all but the first null.

    Spark's `from_xml` neither validates the root element nor reads to the end of the input. It is only used for the
    common case, where a regex proves the profile well-formed. Other rows fall back to a strict parser.
    """

    def parse_batch(documents: pa.Array) -> pa.Array:
        non_null = documents.is_valid()
        parsed = pa.array(
            [
                _read_profile(document)
                for document in documents.filter(non_null).to_pylist()
            ],
            _PROFILE,
        )
        return parsed.take(
            pc.if_else(
                non_null,
                pc.subtract(pc.cumulative_sum(non_null.cast(pa.int64())), 1),
                None,
            )
        )

    xml = as_column(xml)
    is_simple = coalesce(fully_matches(xml, _SIMPLE_PROFILE_PATTERN), lit(False))
    fallback = arrow_udf(parse_batch, from_arrow_type(_PROFILE))(
        when(~is_simple, coalesce(xml, lit("")))
    )
    return coalesce(
        fallback,
        bind(
            from_xml(xml, _XML_SCHEMA, {"ignoreSurroundingSpaces": "false"}),
            _from_elements,
        ),
    )


def _from_elements(profile: Column) -> Column:
    def to_int(text: Column) -> Column:
        return cast_if_matches(text, _NUMBER, "int")

    badges = coalesce(profile["badge"], array())
    points = aggregate(
        badges,
        lit(0).cast("bigint"),
        lambda acc, badge: acc + zeroifnull(to_int(badge["_points"])),
    )
    return struct(
        lit(True).alias("well_formed"),
        to_int(profile["_level"]).alias("level"),
        nullif(get(profile["bio"], 0), lit("")).alias("bio"),
        F.filter(badges["_VALUE"], lambda text: text != "").alias("badges"),
        points.alias("points"),
    )


def _read_profile(document: str | None) -> dict:
    try:
        root = ElementTree.fromstring(document or "")
    except ElementTree.ParseError:
        return {"well_formed": False}
    if root.tag.rpartition("}")[2] != "profile":
        return {"well_formed": False}
    bio = root.find("{*}bio")
    badges = root.findall("{*}badge")
    return {
        "well_formed": True,
        "level": _parse_int(root.get("level")),
        "bio": None if bio is None else "".join(bio.itertext()) or None,
        "badges": [text for badge in badges if (text := "".join(badge.itertext()))],
        "points": sum(_parse_int(badge.get("points")) or 0 for badge in badges),
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(_NUMBER, text) else None
