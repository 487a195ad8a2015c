"""Load the reference SQL that defines each query's expected result.

Each package keeps it in its `sql` folder, in DuckDB's dialect, one file per query. It is written
for clarity rather than scale, and the tests compare every query with its reference SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_expected_sql(name: str) -> str:
    """Load `name`.sql, recursively expanding each `{{other}}` placeholder into a subquery from `other`.sql."""
    (path,) = _PACKAGE.glob(f"**/sql/{name}.sql")
    return _INCLUDE.sub(
        lambda match: f"(\n{load_expected_sql(match[1])})",
        path.read_text(encoding="utf-8"),
    )


def has_expected_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Sampling and training queries use property checks instead."""
    return any(_PACKAGE.glob(f"**/sql/{name}.sql"))
