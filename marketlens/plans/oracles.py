"""Reference SQL (DuckDB dialect) stating what some reports return.

Each ``sql/<report>.sql`` file reads the raw tables registered as views under
their own names and applies the same rules as the Spark plans, written
independently.  The test suite runs them in DuckDB and compares results.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    """Report name → SQL text, for every report with a reference query."""
    folder = resources.files("marketlens.plans") / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
