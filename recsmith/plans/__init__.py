"""End-to-end jobs, each a function of (spark, folder of input tables).

Jobs that must keep durable results (parsed tables, quarantines,
dictionaries, factor tables, models) write them under the session's
checkpoint folder unless given an explicit path, and return what they wrote.

Many jobs have a reference statement in ``sql/<job>.sql``: plain SQL over the
same input tables that states the job's result, used to test it.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL statement of job ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have a reference SQL statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
