"""Helpers for comparing Spark results with DuckDB results over the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from navmill.sources.schemas import TABLES

# The engines may round ties in opposite directions, so these columns can differ by one step.
# Ties are rare, so a real difference in rounding logic shows up in the number of mismatches.
ROUNDING_STEPS = {"pct": 0.1, "null_pct": 0.1}
PERCENT_STEP = 0.01


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run ``query`` in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if not pa.types.is_floating(actual_col.type):
            assert actual_col.equals(expected_col), f"{name} differs"
            continue
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"the nulls of {name} differ"
        step = ROUNDING_STEPS.get(name, PERCENT_STEP if name.endswith("_pct") else 0.0)
        np.testing.assert_allclose(
            actual_col.to_numpy(),
            expected_col.to_numpy(),
            rtol=1e-9,
            atol=step + 1e-12,
            err_msg=name,
        )
        is_close = np.isclose(
            actual_col.to_numpy(), expected_col.to_numpy(), 1e-9, 1e-12, equal_nan=True
        )
        assert (
            np.count_nonzero(~is_close) <= 1 + len(is_close) // 100
        ), f"{name} is rounded differently"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the Spark ``result`` matches the output of ``query`` over ``data_dir``."""
    assert_same_table(result.toArrow(), run_sql(query, data_dir))
