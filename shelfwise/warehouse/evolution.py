"""Schema evolution for Parquet catalog tables, without rewriting data files.

Every column has an immutable ID that is never reused. Data files identify a column only by that ID, both as its
Parquet field ID and in its physical name. The table is registered in the catalog as a view that maps the IDs to the
current logical names. Any session can therefore query it with normal predicate pushdown, regardless of Spark's
setting for reading by field ID:

    table = EvolvingTable.create(namespace, "reviews", rows)
    table.alter([Rename("rating", "stars"), Widen("stars", "bigint"), Drop("text"), Add("text", "string")])

Column names are case-insensitive, and nested struct fields use dot notation, such as `home.city`.
"""

from __future__ import annotations

import itertools
import json
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    NullType,
    StructField,
    StructType,
)

from shelfwise.warehouse.catalog import Namespace

FIELD_ID = "parquet.field.id"
# View property that stores the table's serialized `_ColumnMapping`.
_COLUMN_MAPPING_KEY = "shelfwise.mapping"
# Lossless type promotions supported by Spark's Parquet reader.
_TYPE_PROMOTIONS = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
    "date": ("timestamp_ntz",),
}
# Minimum integer digits (precision - scale) the reader requires to promote each integer type to a decimal.
_INTEGER_DIGITS = {"tinyint": 10, "smallint": 10, "int": 10, "bigint": 20}


@dataclass(frozen=True)
class Rename:
    """Rename a column, preserving its values."""

    column: str
    to: str


@dataclass(frozen=True)
class Widen:
    """Promote a column to a wider type; see `can_widen`."""

    column: str
    to: str


@dataclass(frozen=True)
class Drop:
    """Drop a column. Its values remain in the data files but are never exposed by a column added later."""

    column: str


@dataclass(frozen=True)
class Add:
    """Append a column, which is null for all existing rows."""

    column: str
    type: str


@dataclass(frozen=True)
class Move:
    """Move a column after another, or to the first position if `after` is None."""

    column: str
    after: str | None = None


@dataclass(frozen=True)
class Comment:
    """Set a column's comment in the catalog."""

    column: str
    text: str


SchemaChange = Rename | Widen | Drop | Add | Move | Comment


def can_widen(source: DataType, target: DataType) -> bool:
    """Return whether values stored as the `source` type can be read losslessly as the `target` type."""
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return can_widen(source.elementType, target.elementType)
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return (
            target.scale >= source.scale
            and target.precision - target.scale >= source.precision - source.scale
        )
    if isinstance(target, DecimalType) and source.simpleString() in _INTEGER_DIGITS:
        return target.precision - target.scale >= _INTEGER_DIGITS[source.simpleString()]
    return target.simpleString() in (
        source.simpleString(),
        *_TYPE_PROMOTIONS.get(source.simpleString(), ()),
    )


def apply_schema_changes(
    schema: StructType, changes: Sequence[SchemaChange]
) -> StructType:
    """`schema` after the changes, in order. Raises ValueError for an unknown column, a name in use or a narrowing."""
    for change in changes:
        schema = _changed(schema, change.column.split("."), change)
    return schema


@dataclass(frozen=True)
class _ColumnMapping:
    """The logical schema with field IDs, the highest ID assigned, and the external table that reads `folder` by ID."""

    schema: StructType
    last_id: int
    folder: str
    storage: str = ""


@dataclass(frozen=True)
class EvolvingTable:
    """A column-mapped table whose location is independent of its name. Concurrent changes are not supported."""

    namespace: Namespace
    name: str

    @classmethod
    def create(cls, namespace: Namespace, name: str, rows: DataFrame) -> EvolvingTable:
        """Create a new table in `namespace` from `rows`."""
        table = cls(namespace, name)
        id_counter = itertools.count(1)
        if namespace.spark.catalog.tableExists(table.full_name):
            raise ValueError(f"name in use: {table.full_name}")
        schema = _assign_field_ids(rows.schema.toNullable(), id_counter, afresh=True)
        data_dir = namespace.folder(_generate_unique_name("files"))
        _cast_to_physical_schema(rows, schema).write.parquet(data_dir)
        table._define(_ColumnMapping(schema, next(id_counter) - 1, data_dir))
        return table

    @property
    def full_name(self) -> str:
        return self.namespace.table(self.name)

    def read(self) -> DataFrame:
        return self.namespace.spark.table(self.full_name)

    def append(self, rows: DataFrame) -> None:
        """Append rows by column name. Missing columns are set to null; unknown columns and lossy casts are rejected."""
        mapping = self._mapping()
        _cast_to_physical_schema(rows, mapping.schema).write.insertInto(mapping.storage)

    def alter(self, changes: Sequence[SchemaChange]) -> None:
        """Apply `changes` atomically: if any is invalid, none is applied. This is a metadata-only operation."""
        old_mapping = self._mapping()
        id_counter = itertools.count(old_mapping.last_id + 1)
        schema = _assign_field_ids(
            apply_schema_changes(old_mapping.schema, changes), id_counter
        )
        self._define(_ColumnMapping(schema, next(id_counter) - 1, old_mapping.folder))
        self.namespace.spark.sql(f"DROP TABLE {old_mapping.storage}")

    def rename(self, new_name: str) -> EvolvingTable:
        """Rename the table without moving any files and return the renamed table. The old name no longer resolves."""
        renamed = EvolvingTable(self.namespace, new_name)
        self.namespace.spark.sql(
            f"ALTER VIEW {self.full_name} RENAME TO {renamed.full_name}"
        )
        return renamed

    def _mapping(self) -> _ColumnMapping:
        properties = dict(
            self.namespace.spark.sql(f"SHOW TBLPROPERTIES {self.full_name}").collect()
        )
        if _COLUMN_MAPPING_KEY not in properties:
            raise ValueError(
                f"{self.full_name} has no field ids; copy it once with EvolvingTable.create"
            )
        raw_mapping = json.loads(properties[_COLUMN_MAPPING_KEY])
        return _ColumnMapping(
            **raw_mapping | {"schema": StructType.fromJson(raw_mapping["schema"])}
        )

    def _define(self, mapping: _ColumnMapping) -> None:
        """Register a uniquely named external table with the new physical schema, then point the view at it."""
        spark = self.namespace.spark
        physical_schema = _to_physical_schema(mapping.schema)
        storage_table = self.namespace.table(_generate_unique_name("stored"))
        spark.catalog.createTable(
            storage_table, mapping.folder, "parquet", physical_schema
        )
        comments = {
            f"comment_{index}": field.metadata.get("comment")
            for index, field in enumerate(mapping.schema)
        }
        view_columns = (
            f"`{_escape_braces(field.name)}`"
            + (f" COMMENT {{{key}}}" if comment else "")
            for field, (key, comment) in zip(mapping.schema, comments.items())
        )
        select_exprs = (
            _rename_nested_fields(name, field.dataType)
            for name, field in zip(physical_schema.names, mapping.schema)
        )
        spark.sql(
            f"""CREATE OR REPLACE VIEW {self.full_name} ({", ".join(view_columns)}) TBLPROPERTIES ('{_COLUMN_MAPPING_KEY}' = {{mapping}})
            AS SELECT {_escape_braces(", ".join(select_exprs))} FROM {storage_table}""",
            mapping=json.dumps(
                asdict(mapping)
                | {"schema": mapping.schema.jsonValue(), "storage": storage_table}
            ),
            **comments,
        )


def _generate_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _escape_braces(text: str) -> str:
    """Escape braces so that `spark.sql` does not treat them as placeholders."""
    return text.replace("{", "{{").replace("}", "}}")


def _rename_nested_fields(physical_name: str, data_type: DataType) -> str:
    """Return SQL that selects a physical column, using a positional cast to give struct fields their logical names."""
    if not isinstance(data_type, StructType):
        return physical_name
    return f"CAST({physical_name} AS STRUCT<{data_type.toDDL()}>)"


def _place(fields: Sequence[StructField], name: str) -> int:
    for index, field in enumerate(fields):
        if field.name.lower() == name.lower():
            return index
    raise ValueError(f"unknown column: {name}")


def _require_unused_name(fields: Sequence[StructField], name: str) -> str:
    if not re.fullmatch(r"[^.`]+", name):
        raise ValueError(f"not a column name: {name!r}")
    if name.lower() in (field.name.lower() for field in fields):
        raise ValueError(f"name in use: {name}")
    return name


def _changed(
    schema: StructType, field_path: Sequence[str], change: SchemaChange
) -> StructType:
    other_fields = list(schema.fields)
    if len(field_path) == 1 and isinstance(change, Add):
        return StructType(
            [
                *other_fields,
                StructField(
                    _require_unused_name(other_fields, field_path[0]),
                    DataType.fromDDL(change.type),
                ),
            ]
        )
    index = _place(other_fields, field_path[0])
    field = other_fields.pop(index)
    name = field.name
    data_type = field.dataType
    metadata = field.metadata
    match change:
        case _ if len(field_path) > 1:
            data_type = _changed(
                data_type if isinstance(data_type, StructType) else StructType(),
                field_path[1:],
                change,
            )
        case Drop():
            if not other_fields:
                raise ValueError(f"cannot drop the only column: {change.column}")
            return StructType(other_fields)
        case Rename(to=target):
            name = _require_unused_name(other_fields, target)
        case Widen(to=target):
            data_type = DataType.fromDDL(target)
            if isinstance(data_type, StructType) or not can_widen(
                field.dataType, data_type
            ):
                raise ValueError(
                    f"cannot widen {change.column} from {field.dataType.simpleString()} to {target}"
                )
        case Move(after=after):
            index = 0 if after is None else _place(other_fields, after) + 1
        case Comment(text=text):
            metadata = {**metadata, "comment": text}
    return StructType(
        [
            *other_fields[:index],
            StructField(name, data_type, True, metadata),
            *other_fields[index:],
        ]
    )


def _assign_field_ids(
    schema: StructType, id_counter: Iterator[int], afresh: bool = False
) -> StructType:
    """Assign IDs to fields that lack one. `afresh` reassigns all IDs, as existing ones may come from another table."""
    schema_with_ids = StructType()
    for field in schema:
        field_id = (
            next(id_counter)
            if afresh or FIELD_ID not in field.metadata
            else field.metadata[FIELD_ID]
        )
        data_type = (
            _assign_field_ids(field.dataType, id_counter, afresh)
            if isinstance(field.dataType, StructType)
            else field.dataType
        )
        schema_with_ids.add(
            _require_unused_name(schema_with_ids.fields, field.name),
            data_type,
            True,
            {**field.metadata, FIELD_ID: field_id},
        )
    return schema_with_ids


def _to_physical_schema(schema: StructType) -> StructType:
    """Convert a logical schema to the physical schema of the data files, where fields are named by ID."""
    physical_schema = StructType()
    for field in schema:
        data_type = (
            _to_physical_schema(field.dataType)
            if isinstance(field.dataType, StructType)
            else field.dataType
        )
        physical_schema.add(
            f"field_{field.metadata[FIELD_ID]}",
            data_type,
            True,
            {FIELD_ID: field.metadata[FIELD_ID]},
        )
    return physical_schema


def _cast_to_physical_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    column_field_pairs = zip(
        _align_to_schema(rows, rows.schema, schema), _to_physical_schema(schema)
    )
    return rows.select(
        *(
            column.cast(field.dataType).alias(field.name, metadata=field.metadata)
            for column, field in column_field_pairs
        )
    )


def _align_to_schema(
    source: DataFrame | Column, source_schema: StructType, target_schema: StructType
) -> list[Column]:
    """Return the fields of a DataFrame or struct column in `target_schema` order, with nulls for missing fields."""
    columns = [lit(None)] * len(target_schema)
    for field in source_schema:
        index = _place(target_schema.fields, field.name)
        column = source[field.name]
        target_type = target_schema[index].dataType
        if isinstance(field.dataType, StructType) and isinstance(
            target_type, StructType
        ):
            column = when(
                column.isNotNull(),
                struct(*_align_to_schema(column, field.dataType, target_type)),
            )
        elif not isinstance(field.dataType, NullType) and not can_widen(
            field.dataType, target_type
        ):
            raise ValueError(
                f"cannot store {field.simpleString()} as {target_type.simpleString()}"
            )
        columns[index] = column
    return columns
