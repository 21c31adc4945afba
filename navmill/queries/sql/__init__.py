"""DuckDB SQL reference implementations, used to independently verify the Spark results.

Each file is named after the result it computes. It may reference the input tables and, by name,
the results of other files.
"""

import re
from pathlib import Path

_FOLDER = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of all available SQL queries."""
    return sorted(sql_file.stem for sql_file in _FOLDER.glob("*.sql"))


def _collect_dependencies(query: str, dependencies: dict[str, str]) -> dict[str, str]:
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
        sql_file = _FOLDER / f"{name}.sql"
        if name not in dependencies and sql_file.exists():
            sql = sql_file.read_text(encoding="utf-8")
            _collect_dependencies(sql, dependencies)[name] = sql
    return dependencies


def build_standalone_query(query: str) -> str:
    """Prepend all dependencies of ``query`` as CTEs so that it runs on its own."""
    ctes = (
        f"{name} AS (\n{sql})" for name, sql in _collect_dependencies(query, {}).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\n{query}"


def statement(name: str) -> str:
    """Return the standalone SQL statement for the query ``name``."""
    return build_standalone_query(f"SELECT * FROM {name}")
