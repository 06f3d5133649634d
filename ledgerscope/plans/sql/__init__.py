"""Reference SQL for DuckDB, one file per query, used by the tests to check the Spark results."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Every ``<query>.sql`` in this folder, keyed by query name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
