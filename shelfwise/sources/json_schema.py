"""Infer the schema of a JSON column from all of its records."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    create_map,
    lit,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    size,
    sort_array,
    substring_index,
    try_element_at,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from shelfwise.session import scoped_settings
from shelfwise.sources.json_records import is_one_object
from shelfwise.workspace import Scratch

# Keep the last value for duplicate keys, and disable shredding so stored numbers keep their original representation.
_VARIANT_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.variant.writeShredding.enabled": "false",
}
# Maps Spark variant type names to JSON value kinds. Any other type is a number that does not fit in a bigint.
_KINDS = dict(
    VOID="null",
    BOOLEAN="boolean",
    STRING="string",
    BIGINT="bigint",
    OBJECT="struct",
    ARRAY="array",
)
_SCALARS = {
    "boolean": BooleanType(),
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
}
_PATH_SEGMENT_PATTERN = r"\[\]|\.(?:\\.|[^.\[\\]++)*+"


def discover_paths(df: DataFrame, column: str) -> DataFrame:
    """Return (path, kind, n_values, merged_type) for values at any depth in records that are a single JSON object.

    A path is "$" followed by ".key" for each object field and "[]" for each array level. `merged_type` is the path's
    only non-null kind, "double" for mixed numeric kinds, and "string" otherwise.

    Records are exploded one level at a time, so the number of passes equals the maximum nesting depth.
    """
    spark, json_col = df.sparkSession, col(column)
    with scoped_settings(spark, _VARIANT_SETTINGS), Scratch(
        spark, "json-paths"
    ) as scratch:
        containers = df.filter(is_one_object(json_col)).select(
            lit("$").alias("path"), try_parse_json(json_col)
        )
        levels = []
        while not levels or not containers.isEmpty():
            levels.append(
                scratch.store(_explode_containers(containers.toDF("path", "container")))
            )
            containers = (
                levels[-1]
                .filter(col("kind").isin("struct", "array"))
                .select("path", "container")
            )
        grouped = reduce(
            DataFrame.union, (level.select("path", "kind") for level in levels)
        ).groupBy("path", "kind")
        kinds = sort_array(
            array_remove(collect_set("kind").over(Window.partitionBy("path")), "null")
        )
        merged_type = when(size(kinds) == 1, kinds[0]).when(
            kinds == lit(["bigint", "double"]), "double"
        )
        counts = grouped.agg(count("*").alias("n_values"))
        return scratch.keep(
            counts.withColumn("merged_type", merged_type.otherwise("string"))
        )


def build_merged_schema(
    paths: DataFrame, max_fields: int = 10_000
) -> StructType | MapType:
    """Build a schema for parsing the records with `from_json`. A struct result also works with the JSON reader.

    Dynamic keys, such as ids, would make the schema grow with the data. Objects are therefore expanded into structs
    breadth-first, narrowest first, until the `max_fields` budget runs out; the rest become map<string, string>.
    """
    split_pattern = rf"(?s)^(\$(?:{_PATH_SEGMENT_PATTERN})*)({_PATH_SEGMENT_PATTERN})\z"
    parent, last_segment = (
        regexp_extract("path", split_pattern, group) for group in (1, 2)
    )
    path_types = paths.select(
        parent.alias("parent"), last_segment, "merged_type"
    ).distinct()
    children = defaultdict(dict)
    map_paths = set()
    frontier = {"$": "struct"}
    field_budget = max_fields
    while frontier:
        level = path_types.filter(col("parent").isin(*frontier))
        for n_children, path in sorted(
            level.groupBy("parent").count().select("count", "parent").collect()
        ):
            if (
                frontier[path] == "struct"
                and (field_budget := field_budget - n_children) < 0
            ):
                map_paths.add(path)
        child_rows = level.filter(~col("parent").isin(*map_paths)).collect()
        for path, name, kind in child_rows:
            children[path][name] = kind
        frontier = {
            path + name: kind
            for path, name, kind in child_rows
            if kind in ("struct", "array")
        }

    def build_type(path: str, kind: str) -> DataType:
        if path in map_paths:
            return MapType(StringType(), StringType())
        child_types = {
            name: build_type(path + name, child_kind)
            for name, child_kind in children[path].items()
        }
        if kind == "struct":
            fields = sorted(
                (re.sub(r"\\(.)", r"\1", name[1:]), field_type)
                for name, field_type in child_types.items()
            )
            return StructType([StructField(*field) for field in fields])
        return (
            ArrayType(child_types.get("[]", StringType()))
            if kind == "array"
            else _SCALARS[kind]
        )

    return build_type("$", "struct")


def _explode_containers(containers: DataFrame) -> DataFrame:
    """Explode objects and arrays by one level into (path, kind, container) rows. `container` is null for scalars."""
    children = containers.lateralJoin(
        containers.sparkSession.tvf.variant_explode(col("container").outer())
    )
    segment = coalesce(
        concat(lit("."), regexp_replace("key", r"[.\[\\]", r"\\$0")), lit("[]")
    )
    typed = children.select(
        concat("path", segment).alias("path"),
        _infer_kind(col("value")).alias("kind"),
        "value",
    )
    nested_container = when(col("kind").isin("struct", "array"), col("value"))
    return typed.select("path", "kind", nested_container.alias("container"))


def _infer_kind(value: Column) -> Column:
    kinds = create_map(*(lit(name) for pair in _KINDS.items() for name in pair))
    return coalesce(
        try_element_at(kinds, substring_index(schema_of_variant(value), "<", 1)),
        lit("double"),
    )
