"""SQL texts that state what the layers hold, for checking the
DataFrame plans against an independent SQL engine (DuckDB dialect).

``merged_orders.sql`` reads the raw tables by name; ``standard_fact.sql``
reads the view ``merged``.  ``over_fact`` wraps a query written against the
view ``fact`` (and optionally ``merged``) into one self-contained statement.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


@cache
def load_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _chain(views: str, query_sql: str) -> str:
    """Prefix ``views`` (CTE definitions) to a query, merging its own WITH."""
    body = query_sql.lstrip()
    if body[:5].upper() == "WITH ":
        return f"WITH {views},\n{body[5:]}"
    return f"WITH {views}\n{body}"


def over_merged(query_sql: str) -> str:
    return _chain(f"merged AS (\n{load_sql('merged_orders')}\n)", query_sql)


def over_fact(query_sql: str) -> str:
    views = (
        f"merged AS (\n{load_sql('merged_orders')}\n),\n"
        f"fact AS (\n{load_sql('standard_fact')}\n)"
    )
    return _chain(views, query_sql)


def fact_variant(name: str) -> str:
    """A whole statement selecting the rows of a fact variant
    ('standard_fact', 'imputed_fact' or 'lean_fact')."""
    return _chain(f"merged AS (\n{load_sql('merged_orders')}\n)", f"SELECT * FROM (\n{load_sql(name)}\n)")
