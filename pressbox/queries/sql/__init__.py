"""Reference SQL for the queries, written for DuckDB independently of the Spark code.

The tests compare each query with the SQL file of the same name. Each file reads the input tables
by name, and uses ``$name`` to reference another query or a shared subquery in ``parts``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def expand_references(sql: str) -> str:
    """Recursively replace each ``$name`` reference with its definition as a subquery."""

    def build_subquery(match: re.Match) -> str:
        (path,) = _SQL_DIR.rglob(f"{match[1]}.sql")
        return f"(\n{expand_references(path.read_text())})"

    return re.sub(r"\$([a-z_]+)", build_subquery, sql)


def load_definitions() -> dict[str, str]:
    """Return the expanded SQL of every query that has a definition, keyed by query name."""
    return {
        path.stem: expand_references(path.read_text())
        for path in sorted(_SQL_DIR.glob("*.sql"))
    }
