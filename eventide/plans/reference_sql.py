"""DuckDB SQL stating the expected result of jobs that plain SQL can
express, one file per job in ``sql/``.  The feeds are registered as views
under their own names.  Used to test the Spark jobs."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
