"""Run user-supplied SQL scripts against Parquet tables."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.udtf import UserDefinedTableFunction

from shelfwise.functions.key_terms import key_terms_function
from shelfwise.session import clone_session
from shelfwise.sources import snapshots

# Matches a string literal, quoted identifier, comment or any other single character.
# Only a semicolon outside quotes and comments ends a statement.
_TOKEN_PATTERN = re.compile(
    r"""\b[rR](?:'[^']*'|"[^"]*")|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|(?P<comment>--[^\n]*|/\*.*?\*/)|.""",
    re.DOTALL,
)


def split_statements(script: str) -> list[str]:
    """Split a script into semicolon-separated statements, skipping blank and comment-only ones."""
    statements, start, has_code = [], 0, False
    for token in _TOKEN_PATTERN.finditer(f"{script}\n;"):
        if token[0] == ";":
            statements += [script[start : token.start()].strip()] * has_code
            start, has_code = token.end(), False
        elif not token["comment"] and not token[0].isspace():
            has_code = True
    return statements


def run_script(
    spark: SparkSession,
    script: str,
    tables: Mapping[str, str],
    output: str,
    parameters: Mapping[str, object] | None = None,
    share_tables: bool = False,
    table_functions: Mapping[str, UserDefinedTableFunction] | None = None,
) -> DataFrame:
    """Run the statements in order, publish the last statement's result to `output`, and return it.

    `tables` maps temporary view names to Parquet locations. Statements can also query files directly, as in
    parquet.`path`. Each `:name` marker is bound from `parameters`. With `share_tables`, other sessions in the
    application can read the views as global_temp.NAME until the script ends. The script can call `key_terms` and
    the UDTFs in `table_functions` by name.

    The script runs in a cloned session, so its temporary views and settings do not leak into the caller's session.
    """
    statements = split_statements(script)
    if not statements:
        raise ValueError("the script has no statement")
    script_session = clone_session(spark)
    global_views = []
    for name, function in {
        "key_terms": key_terms_function(),
        **(table_functions or {}),
    }.items():
        script_session.udtf.register(name, function)
    try:
        for name, location in tables.items():
            table = script_session.read.parquet(location)
            table.createTempView(name)
            if share_tables:
                table.createGlobalTempView(name)
                global_views.append(name)
        for statement in statements:
            existing_views = _list_global_views(script_session)
            result = script_session.sql(statement, dict(parameters or {}))
            if re.search(r"\bGLOBAL\s+TEMP", statement, re.IGNORECASE):
                global_views += _list_global_views(script_session) - existing_views
        snapshots.publish(result, output)
    finally:
        for name in global_views:
            script_session.catalog.dropGlobalTempView(name)
        for view in (
            script_session.sql("SHOW VIEWS")
            .filter("isTemporary AND namespace = ''")
            .collect()
        ):
            script_session.catalog.dropTempView(view.viewName)
    return snapshots.read_published(spark, output)


def _list_global_views(spark: SparkSession) -> set[str]:
    views = spark.sql(
        "SHOW VIEWS IN IDENTIFIER(?)", [spark.conf.get("spark.sql.globalTempDatabase")]
    ).collect()
    return {view.viewName for view in views if view.namespace}
