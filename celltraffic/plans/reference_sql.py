"""Reference SQL (DuckDB dialect) stating what several reports return.

Each ``sql/<report>.sql`` file computes one report from the tables registered
as views under their own names. The test-suite runs them with DuckDB and
compares the Spark results row for row.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
