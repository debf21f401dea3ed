"""Reference SQL of the reports, for checking them against an independent engine.

Each ``sql/<query>.sql`` states in plain SQL what the query of the same name
returns, over the raw tables registered as views under their own names.
Reports that read the warehouse refer to the star's tables as defined in
``sql/star_tables.sql``, which is put in front of every statement.  The SQL is
a test oracle, written for DuckDB; the jobs themselves never run it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
STAR_TABLES = "star_tables"


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != STAR_TABLES)


def reference_sql(name: str) -> str:
    """The complete statement for query ``name``."""
    star = (SQL_DIR / f"{STAR_TABLES}.sql").read_text()
    star = "\n".join(line for line in star.splitlines() if not line.startswith("--"))
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    return f"WITH {star}\nSELECT * FROM (\n{body}\n) AS result"
