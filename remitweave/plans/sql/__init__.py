"""DuckDB SQL reference implementations of each job, used by the tests to verify results.

The statements favour clarity over scalability: windows, cross joins, recursion. Each file is
one SELECT over the input tables, and may reference any other file by name as if it were a view.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_texts())


def build_statement(name: str) -> str:
    """Build a standalone query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{view} AS MATERIALIZED (\n{_texts()[view]})"
        for view in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _texts()[name])
    dependencies = [
        view
        for source in sources
        if source in _texts()
        for view in _resolve_dependencies(source)
    ]
    return list(dict.fromkeys([*dependencies, name]))


@cache
def _texts() -> dict[str, str]:
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }
