"""Reference SQL definitions for the entry points.

Each entry point whose result can be expressed exactly in SQL has a ``sql/{name}.sql`` file next to its module. The
statements use the DuckDB dialect, query views named after the tables, and favour clarity over scalability. The
tests compare the output of each such entry point against its reference SQL.
"""

import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE = Path(__file__).parent

# A {{name}} placeholder inlines the named statement as a subquery.
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _load_statement(name: str) -> str | None:
    path = next(_PACKAGE.glob(f"**/sql/{name}.sql"), None)
    if path is None:
        return None
    return _INCLUDE.sub(
        lambda match: "(\n" + _load_statement(match[1]) + ")",
        path.read_text(encoding="utf-8"),
    )


def sql_definition(entry_point: Callable) -> str | None:
    """Return an entry point's SQL for its default parameters, or None if it is random, approximate or ML-based."""
    return _load_statement(entry_point.__name__)
