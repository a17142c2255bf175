"""Reference SQL implementations of the jobs, used to validate their results with DuckDB.

Each statement is named after its job, lives in the ``sql`` folder next to it, and references input tables by name.
``${name}`` expands to another statement as a subquery. The statements favor obvious correctness over performance.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.rglob("sql/*.sql"))
    }


def names() -> list[str]:
    """Return the names of all statements, including shared subqueries."""
    return list(_load_sql_files())


def build_statement(name: str) -> str:
    """Return the named statement as a single query, with its dependencies inlined recursively."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{build_statement(match[1])})",
        _load_sql_files()[name],
    )
