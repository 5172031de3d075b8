"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes, in DuckDB's dialect over the feed
tables registered as views under their own names, what the query of the same
name returns.  Tests run both and compare them row for row.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
