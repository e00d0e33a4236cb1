"""Independent DuckDB reference implementations of each query, over views named after the datasets.

A statement can reference another as ``$name``.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return {path.stem for path in _SQL_DIR.glob("*.sql")}


def load_statement(name: str) -> str:
    """Load the named SQL statement with its subqueries expanded."""
    return expand_subqueries((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each ``$name`` placeholder with the referenced statement as a subquery."""
    template = Template(sql)
    subqueries = {
        name: f"({load_statement(name)})" for name in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
