"""Check that each query with a SQL equivalent returns the same rows as its reference SQL.

The edge-case ("awkward") dataset is queried with broadcast joins disabled, which selects the
plans used for large inputs.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from navmill.queries import sql
from navmill.queries.catalog import QUERIES
from tests.compare import assert_same_table, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]
# These queries reject the malformed dates in the edge-case dataset; their own tests cover that.
STRICT_LOADERS = ("load_nav_history", "build_model", "full_rebuild", "validate_exports")
CASES = [
    *((name, "delivered") for name in QUERIES_WITH_SQL),
    *((name, "awkward") for name in QUERIES_WITH_SQL if name not in STRICT_LOADERS),
]


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir):
    return {"delivered": data_dir, "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    sessions = {"delivered": spark, "awkward": spark.newSession()}
    sessions["awkward"].conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(name, dataset):
        return QUERIES[name](sessions[dataset], folders[dataset]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(results, folders, name, tables):
    expected = run_sql(sql.statement(name), folders[tables])
    assert_same_table(results.pop((name, tables)).result(), expected)
