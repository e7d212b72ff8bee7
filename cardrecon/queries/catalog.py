"""Registry of the built-in queries and the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from cardrecon.queries import (
    fees,
    insights,
    loading,
    quality,
    receivables,
    reconciliation,
    statements,
    streams,
)

TOPICS = (
    statements,
    quality,
    loading,
    reconciliation,
    fees,
    receivables,
    insights,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in TOPICS
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
    if not name.startswith("_")
}

_SQL_DIR = files(__package__) / "sql"


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates and models have no exact equivalent."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def get_sql(name: str) -> str:
    """Return the reference SQL as one DuckDB statement over views named after the input tables.

    The SQL is written for readability, independently of the Spark code, and the tests compare their
    results.
    """
    return prepend_sql_terms((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def prepend_sql_terms(query: str) -> str:
    """Prepend the CTEs from `sql/terms` that are listed in the query's `-- uses:` line."""
    ctes = ",\n".join(
        f"{term} AS (\n{sql})" for term, sql in _resolve_sql_terms(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_sql_terms(query: str) -> dict[str, str]:
    terms = {}
    uses_match = re.search(r"^-- uses: (.+)$", query, re.MULTILINE)
    for term in uses_match[1].split(", ") if uses_match else []:
        sql = (_SQL_DIR / "terms" / f"{term}.sql").read_text(encoding="utf-8")
        terms |= {**_resolve_sql_terms(sql), term: sql}
    return terms
