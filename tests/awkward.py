"""Edge-case variants of the input tables. All modifications are synthetic."""

from __future__ import annotations

from pathlib import Path

from shelfwise.sources.tables import SCHEMAS
from tests.support import database

# Non-nullable columns per table. The first identifies a row or its duplicates, and seeds the row's modifications.
_NON_NULL_COLUMNS = {
    "articles": ["doc_id"],
    "article_changes": ["change_id", "arrived_at"],
    "search_queries": ["query_id"],
    "page_views": ["msg_id", "view_id", "arrived_at"],
    "readers": ["user_id"],
    "reviews": ["review_id", "arrived_at"],
    "labeled_points": ["point_id"],
    "events": ["event_id"],
    "embeddings": ["vec_id"],
    "customer": ["c_custkey"],
    "supplier": ["s_suppkey"],
    "part": ["p_partkey"],
    "orders": ["o_orderkey"],
    "lineitem": ["l_orderkey"],
    "qrels": [],
    "follow_edges": [],
}
_SEED_COLUMNS = {
    "lineitem": "l_orderkey, l_linenumber, l_partkey",
    "qrels": "doc_id, query_id",
    "follow_edges": "src, dst",
}
# Values assigned to about a third of a column's rows to simulate data skew.
_HOT_KEYS = {
    "article_changes": {"doc_id": "7"},
    "page_views": {"user_id": "42", "doc_id": "7", "dwell": "12.5"},
    "readers": {"invited_by": "42"},
    "reviews": {"user_id": "42", "doc_id": "7"},
    "follow_edges": {"dst": "4"},
    "orders": {"o_custkey": "7"},
    "lineitem": {"l_partkey": "7", "l_suppkey": "7"},
}
_ID_COLUMNS = {
    "doc_id",
    "user_id",
    "invited_by",
    "src",
    "dst",
    "msg_id",
    "review_id",
    "query_id",
    "point_id",
}


def write_edge_case_tables(data_dir: str, output_dir: Path) -> str:
    """Copy the tables, injecting hot keys, extra nulls in every nullable column, and very large or negative ids."""
    connection = database(data_dir)
    for table in SCHEMAS:
        schema = connection.sql(f"DESCRIBE {table}").fetchall()
        columns = ", ".join(
            f'({_build_edge_case_expr(table, name)})::{data_type} AS "{name}"'
            for name, data_type, *_ in schema
        )
        connection.execute(
            f"COPY (SELECT {columns} FROM {table} t) TO '{output_dir}/{table}.parquet'"
        )
    return str(output_dir)


def _build_edge_case_expr(table: str, column: str) -> str:
    expr = f't."{column}"'
    if table not in _NON_NULL_COLUMNS:
        return expr
    seed = ", ".join(
        f"t.{name.strip()}"
        for name in (_SEED_COLUMNS.get(table) or _NON_NULL_COLUMNS[table][0]).split(",")
    )
    hash_expr = f"md5_number_lower(concat_ws('/', {seed}, '{column}'))"
    if column in _ID_COLUMNS:
        expr = f"CASE {expr} % 11 WHEN 3 THEN {expr} + 10000000000 WHEN 5 THEN -{expr} ELSE {expr} END"
    if column in _HOT_KEYS.get(table, {}):
        expr = f"if({hash_expr} % 3 = 0, {_HOT_KEYS[table][column]}, {expr})"
    return (
        expr
        if column in _NON_NULL_COLUMNS[table]
        else f"if({hash_expr} % 37 = 0, NULL, {expr})"
    )


def write_empty_tables(data_dir: str, output_dir: Path) -> str:
    """Write an empty copy of each table, preserving its schema."""
    for table in SCHEMAS:
        database(data_dir).execute(
            f"COPY (FROM {table} LIMIT 0) TO '{output_dir}/{table}.parquet'"
        )
    return str(output_dir)
