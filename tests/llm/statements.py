"""Helper for comparing a text query's result with its DuckDB reference SQL."""

import duckdb

from navmill.llm import sql
from tests.compare import assert_same_table


def assert_matches_reference_sql(result, name, data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        assert_same_table(
            result.toArrow(), connection.sql(sql.statement(name)).to_arrow_table()
        )
