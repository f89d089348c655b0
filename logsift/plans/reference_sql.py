"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each `sql/<name>.sql` file is a query over the stored tables registered as
views under their own names; files whose first line is `-- uses: _records`
are prefixed with the shared `_records.sql` common table expressions. The
test suite runs them in DuckDB and compares the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The complete DuckDB query stored as `sql/<name>.sql`."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    if body.startswith("-- uses: _records"):
        return (SQL_DIR / "_records.sql").read_text() + "\n" + body
    return body


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
