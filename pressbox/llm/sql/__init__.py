"""DuckDB implementations of the corpus queries that can be expressed in plain SQL."""

from __future__ import annotations

from pathlib import Path


def get_query_sql(name: str) -> str:
    """Return the SQL for the named query, which reads from the ``documents`` table."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
