"""Reference implementations of the queries in DuckDB SQL, over views named after the input tables.

Each ``.sql`` file contains one SELECT and may reference any other file by name. The tests compare
each query with its reference SQL, where one exists.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return {path.stem for path in _SQL_DIR.glob("*.sql")}


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the statement and its transitive dependencies, keyed by name in topological order."""
    sql_text = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}
    for table_name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_text):
        if table_name in names():
            dependencies |= _resolve_dependencies(table_name)
    return {**dependencies, name: sql_text}


def build_statement(name: str) -> str:
    """Build a self-contained statement for ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_text})"
        for cte_name, sql_text in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
