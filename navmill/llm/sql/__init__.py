"""Plain DuckDB SQL equivalents of some text queries, used to verify their results independently."""

from pathlib import Path


def statement(name: str) -> str:
    """Load the SQL statement that computes the query ``name`` from the source tables."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
