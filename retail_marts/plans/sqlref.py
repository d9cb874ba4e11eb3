"""Plain-SQL statements of what the models compute, for cross-checking the
DataFrame plans on a second engine (DuckDB) over the same raw tables,
registered as views under their raw names. Times are compared in UTC.

Each model's SQL is a named common table expression; a statement is the
expressions it needs followed by one SELECT.
"""

from __future__ import annotations


def with_ctes(ctes: list[tuple[str, str]], select: str) -> str:
    """``WITH name AS (sql), ... select`` for the given expressions."""
    body = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes)
    return f"WITH {body}\n{select}"
