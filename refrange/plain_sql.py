"""Load the ``.sql`` files that define the jobs' expected results in plain DuckDB SQL.

The queries favour clarity, using window functions and self-joins directly, while the jobs are written to scale,
so the two cross-check each other. In a file, ``{{NAME}}`` is a placeholder for a column group and ``{{name}}``
includes another file. Files whose names start with an underscore are shared fragments, not job queries.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from refrange.schemas import META, RECORD, SERIES, SETUP

_COLUMN_GROUPS = {"SETUP": SETUP, "META": META, "RECORD": RECORD, "SERIES": SERIES}


def load_job_queries() -> dict[str, str]:
    """Return the available queries by job name. They expect each table to be registered as a view of the same name."""
    return {
        name: expand_placeholders(text)
        for name, text in _read_sql_files().items()
        if not name.startswith("_")
    }


def expand_placeholders(sql: str) -> str:
    """Recursively replace placeholders with column lists or the contents of other SQL files."""

    def resolve_placeholder(match: re.Match) -> str:
        name = match[1]
        return (
            ", ".join(_COLUMN_GROUPS[name])
            if name in _COLUMN_GROUPS
            else expand_placeholders(_read_sql_files()[name])
        )

    return re.sub(r"\{\{(\w+)\}\}", resolve_placeholder, sql)


@cache
def _read_sql_files() -> dict[str, str]:
    paths = (
        path
        for folder in ("plans", "streaming")
        for path in Path(__file__).with_name(folder).rglob("*.sql")
    )
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(paths)}
