"""Reference SQL for the reports that plain SQL can state.

Each ``plans/sql/<query>.sql`` file is one statement for DuckDB over the
extract tables registered as views under their own names, with the run
parameters of the Spark job's defaults (run date 2026-12-31, issue cutoff
2026-10-01, utilisation period 2026). The test suite compares each Spark job
with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def load_reference_sql(folder: Path = SQL_DIR) -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(folder.glob("*.sql"))}


REFERENCE_SQL: dict[str, str] = load_reference_sql()
