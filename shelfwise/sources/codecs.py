"""Encode and decode flat records as Avro or Protocol Buffers without the optional Spark packages.

Both formats encode integers and string lengths as varints, implemented here as column expressions over
hex strings. Nested, repeated and floating-point fields are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    concat_ws,
    conv,
    left,
    length,
    lit,
    lpad,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    reverse,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    unhex,
    when,
)

from shelfwise.functions.arrays import bind


@dataclass(frozen=True)
class Field:
    """A record field. Its Protocol Buffers field number is its 1-based position in the record."""

    name: str
    data_type: Literal["bigint", "int", "string"]
    nullable: bool = True


class Codec:
    """Base class for codecs that write each field as a marker followed by its value, if non-null."""

    def __init__(self, fields: Sequence[Field]):
        self.fields = fields

    def markers(self, field_number: int, field: Field) -> tuple[Column, Column | None]:
        """Return the hex prefix for a non-null value and the hex null marker (None if nulls are not allowed)."""
        raise NotImplementedError

    def to_wire(self, value: Column) -> Column:
        """Convert an integer or length to its unsigned wire representation."""
        raise NotImplementedError

    def from_wire(self, unsigned: Column) -> Column:
        """Convert an unsigned wire value back to an integer; the inverse of `to_wire`."""
        raise NotImplementedError

    def encode(self) -> Column:
        """Return an expression that encodes the columns named by `fields` as a binary message."""
        parts = []
        for field_number, field in enumerate(self.fields, start=1):
            value = col(field.name)
            if field.data_type == "string":
                payload = concat(
                    _encode_varint(self.to_wire(octet_length(value).cast("bigint"))),
                    F.hex(value),
                )
            else:
                payload = _encode_varint(self.to_wire(value.cast("bigint")))
            prefix, null_marker = self.markers(field_number, field)
            on_null = (
                raise_error(f"{field.name} must not be null")
                if null_marker is None
                else null_marker
            )
            parts.append(
                when(value.isNull(), on_null).otherwise(concat(prefix, payload))
            )
        return unhex(concat(*parts))

    def decode(self, messages: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Decode the messages in `input_col` into the struct column `output_col`. Fields must be in schema order.

        A truncated message or one with trailing bytes fails the job.
        """
        state = struct(F.hex(input_col).alias("_rest"))
        for field_number, field in enumerate(self.fields, start=1):
            state = bind(state, self._reader(field_number, field))
        schema_error = raise_error(
            concat(lit("message doesn't fit the schema: "), F.hex(input_col))
        )
        record = bind(
            state,
            lambda s: when(s["_rest"] == "", s.dropFields("_rest")).otherwise(
                schema_error
            ),
        )
        return messages.withColumn(output_col, record)

    def _reader(self, field_number: int, field: Field):
        """Return a function that consumes one field from the hex buffer `_rest` and adds it to the state struct."""
        prefix, null_marker = self.markers(field_number, field)

        def read_field(state: Column) -> Column:
            def advance(value: Column, rest: Column) -> Column:
                return state.withField(
                    field.name, value.cast(field.data_type)
                ).withField("_rest", rest)

            def read_value(varint: Column) -> Column:
                integer = self.from_wire(varint["value"])
                rest = varint["rest"]
                if field.data_type != "string":
                    return advance(integer, rest)
                return advance(unhex(left(rest, 2 * integer)), _skip(rest, 2 * integer))

            buffer = state["_rest"]
            decoded = when(
                buffer.startswith(prefix),
                bind(_decode_varint(_skip(buffer, length(prefix))), read_value),
            )
            if null_marker is None:
                return decoded
            return decoded.when(
                buffer.startswith(null_marker),
                advance(lit(None), _skip(buffer, length(null_marker))),
            )

        return read_field


class Avro(Codec):
    """Headerless Avro binary codec. Nullable fields are encoded as the union [null, type]."""

    def markers(self, field_number: int, field: Field) -> tuple[Column, Column | None]:
        return (lit("02"), lit("00")) if field.nullable else (lit(""), None)

    def to_wire(self, value: Column) -> Column:
        return shiftleft(value, 1).bitwiseXOR(shiftright(value, 63))

    def from_wire(self, unsigned: Column) -> Column:
        return shiftrightunsigned(unsigned, 1).bitwiseXOR(-unsigned.bitwiseAND(1))


class ProtocolBuffers(Codec):
    """Protocol Buffers codec for optional int64, int32 and string fields. Null fields are omitted."""

    def markers(self, field_number: int, field: Field) -> tuple[Column, Column | None]:
        wire_type = 2 if field.data_type == "string" else 0
        return _encode_varint(lit(field_number << 3 | wire_type).cast("bigint")), lit(
            ""
        )

    def to_wire(self, value: Column) -> Column:
        return value

    def from_wire(self, unsigned: Column) -> Column:
        return unsigned


def _encode_varint(unsigned: Column) -> Column:
    """Encode 64 bits as a hex varint: little-endian 7-bit groups, with a continuation bit on all but the last."""
    hex_bytes = []
    for shift in range(0, 64, 7):
        remaining = shiftrightunsigned(unsigned, shift)
        continuation_bit = when(shiftrightunsigned(remaining, 7) != 0, 0x80).otherwise(
            0
        )
        byte = lpad(F.hex(remaining.bitwiseAND(0x7F) + continuation_bit), 2, "0")
        hex_bytes.append(when(remaining != 0, byte) if shift else byte)
    return concat_ws("", *hex_bytes)


def _decode_varint(hex_str: Column) -> Column:
    """Decode the leading varint of `hex_str` into a struct of its `value` and the unconsumed digits, `rest`."""

    def parse_varint(head: Column) -> Column:
        big_endian_bytes = reverse(regexp_extract_all(head, lit(".."), 0))
        value = aggregate(
            big_endian_bytes,
            lit(0).cast("bigint"),
            lambda acc, byte: shiftleft(acc, 7).bitwiseOR(
                conv(byte, 16, 10).cast("int").bitwiseAND(0x7F)
            ),
        )
        return when(
            head != "",
            struct(value.alias("value"), _skip(hex_str, length(head)).alias("rest")),
        )

    return bind(regexp_extract(hex_str, "^(?:[89A-F].){0,9}[0-7].", 0), parse_varint)


def _skip(hex_str: Column, count: Column) -> Column:
    """Drop the first `count` hex digits, returning null if `count` is out of range."""
    return when(count.between(0, length(hex_str)), substr(hex_str, count + 1))
