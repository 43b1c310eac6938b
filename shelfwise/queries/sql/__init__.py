"""Reference implementations of the queries in DuckDB SQL, used to validate results on small snapshots.

Each file is named after the result it computes, and other files can select from it by that name.
"""

from __future__ import annotations

import re
from importlib import resources


def _read_sql_file(name: str) -> str | None:
    file = resources.files(__name__) / f"{name}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL for ``name`` and its dependencies in topological order, or an empty dict for a base table."""
    sql = _read_sql_file(name)
    if sql is None:
        return {}
    dependencies = {}
    for source in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
        dependencies |= _resolve_dependencies(source)
    return dependencies | {name: sql}


def build_statement(name: str) -> str | None:
    """Build a self-contained statement over the snapshot tables, or return None if ``name`` has no SQL file."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}" if ctes else None
