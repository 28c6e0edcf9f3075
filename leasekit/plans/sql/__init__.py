"""Plain SQL statements of what some queries return, one ``.sql`` file per query.

Each file states a query's result over views named after the tables
(``captures``, ``leases`` ...), written independently of the Spark job so the
two can check each other.  The SQL is DuckDB's dialect.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL statement of query ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    """Every query that has a SQL statement, by name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
