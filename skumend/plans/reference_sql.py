"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<name>.sql`` file states a query's result over the feed tables
(registered as views under their table names) in portable SQL.  Tests run
it on an embedded SQL engine and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
