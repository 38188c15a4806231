"""Reference implementations of the jobs in plain DuckDB SQL.

Each deterministic job has a ``.sql`` file next to its module. The queries favor clarity over scalability:
they use unbounded windows, self-joins and recursion where the jobs must not, and share no code with the
jobs. This makes them an independent check on any dataset that fits on one machine.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_duckdb_statement(name: str) -> str:
    """Load ``<name>.sql``, relative to the package, and prepend the shared CTEs from ``terms.sql``.

    The statement expects the five input tables to be registered by name and returns timezone-naive UTC timestamps.
    """
    return with_shared_ctes(_read_sql_file(name))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs from ``terms.sql`` to a query."""
    return f"WITH {_read_sql_file('terms')} SELECT * FROM (\n{query})"


def _read_sql_file(name: str) -> str:
    return (_PACKAGE / f"{name}.sql").read_text(encoding="utf-8")
