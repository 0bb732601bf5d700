"""Expected-result SQL for jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes, in DuckDB's dialect over the raw feeds
registered as views under their own names, what the job of the same name
returns with its default parameters.  The tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL = load()
