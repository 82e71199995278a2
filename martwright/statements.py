"""Load the reference SQL stored alongside the queries, which defines their results independently.

The statements run on DuckDB over the source tables, and the tests compare each query with its
reference. A ``${name}`` placeholder expands to the statement in ``name.sql``, in parentheses.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load ``name.sql`` and recursively expand its placeholders."""
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)


def find_statement_for_query(query: Callable) -> str | None:
    """Return the statement named after a query function, or None if it has no SQL equivalent."""
    return load_statement(query.__name__) if query.__name__ in _files() else None
