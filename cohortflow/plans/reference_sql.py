"""Reference SQL of the queries, for checking them on another engine.

Each query's SQL lives in ``sql/<query>.sql`` and states what the query
returns in plain SQL (DuckDB dialect) over the raw tables, registered as
views under their table names.  Shared openings live in ``sql/_<part>.sql``
and are spliced in where a file says ``{{part}}``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PART = re.compile(r"\{\{(\w+)\}\}")


@cache
def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(query: str) -> str:
    """The SQL of one query with its shared parts spliced in."""
    return _PART.sub(lambda m: _strip_comments(_read("_" + m.group(1))), _read(query))


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
