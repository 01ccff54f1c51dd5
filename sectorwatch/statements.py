"""Reference SQL implementations of the jobs, used to verify their results with DuckDB.

Each statement is stored in the ``sql`` directory of the package that defines its job. The statements
favor clarity over performance, assume the default settings and are never run by the jobs. A
``{{name}}`` placeholder expands to the statement with that name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def statement(name: str) -> str:
    """Load the SQL statement ``name`` with placeholders expanded. Source tables are referenced by name."""
    for package in files(__package__).iterdir():
        sql_file = package / "sql" / f"{name}.sql"
        if package.is_dir() and sql_file.is_file():
            return expand_subqueries(sql_file.read_text(encoding="utf-8"))
    raise KeyError(f"no SQL statement named {name!r}")


def expand_subqueries(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with the named statement as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", sql)
