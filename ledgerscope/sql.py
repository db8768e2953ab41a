"""Reference SQL for the queries, in the DuckDB dialect.

The statements favour clarity over scalability, and tests compare each query against its reference.
Each is stored in ``sql/NAME.sql`` next to the query function of the same name. Use ``{{part}}`` to
include a shared fragment, or ``{{part:text}}`` to also replace its ``{{}}`` placeholders with text.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SQL_PARTS_DIR = Path(__file__).parent / "operators" / "sql" / "parts"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?::([^{}]*))?\}\}")


def sql_for(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return expand_includes(path.read_text(encoding="utf-8")) if path.exists() else None


def expand_includes(sql: str) -> str:
    """Recursively inline the shared fragments that a statement includes."""

    def render_fragment(match: re.Match) -> str:
        fragment = (_SQL_PARTS_DIR / f"{match[1]}.sql").read_text(encoding="utf-8")
        return expand_includes(fragment.replace("{{}}", match[2] or "")).rstrip()

    return _INCLUDE_PATTERN.sub(render_fragment, sql)
