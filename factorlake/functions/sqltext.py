"""Composition of reference SQL statements.

Reference statements (the ``*_sql`` modules beside the operators) state in
DuckDB SQL what a query returns, over views named after the input tables.
Derived tables such as clean prices are shared as named sub-selects.
"""

from __future__ import annotations


def with_views(body: str, **views: str) -> str:
    """Prefix ``body`` with ``WITH name AS (sql), ...`` in the given order."""
    if not views:
        return body
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in views.items())
    return f"WITH {ctes}\n{body}"
