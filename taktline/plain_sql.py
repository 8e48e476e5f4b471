"""Reference SQL implementations of the queries.

A ``.sql`` file next to a query's module defines its expected result in DuckDB SQL, over views named
after the input tables. The statements use windows partitioned only by line and direct range joins.
They are not meant to scale, but serve as readable specifications and validate the Spark plans.
A ``${name}`` placeholder includes another statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def list_statement_names() -> list[str]:
    """Return the names of all statements, including those used only as subqueries."""
    return sorted(_SQL_FILES)


def load_sql(name: str) -> str:
    """Load the named statement and recursively expand its includes."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])})", template)
