"""Check that every query with a plain SQL equivalent matches DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from registry_mart import limits, portable_sql
from registry_mart.named_queries import discover_queries
from registry_mart.session import overridden
from tests.support.results import assert_tables_equal, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & portable_sql.list_statement_names())

# Force small tables through the code paths for large and skewed data.
LARGE_DATA_CONFIG = {
    limits.BROADCAST_BYTES.setting: "0",
    limits.SAMPLED_BYTES_PER_CORE.setting: "0",
    limits.HOT_KEY_ROWS.setting: "10",
    limits.TASK_GRAPH_EDGES.setting: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
SCENARIOS = {
    "sample": ("sample_dir", {}),
    "odd": ("odd_dir", {}),
    "empty": ("empty_dir", {}),
    "as_if_large": ("odd_dir", LARGE_DATA_CONFIG),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def scenario(request, spark):
    """Yield the data directory and a future per selected query, run concurrently as one small query leaves most cores idle."""
    data_fixture, config = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(data_fixture)

    def run_query(name: str):
        session = spark.newSession()
        with overridden(session, config):
            return QUERIES[name](session, data_dir).toArrow()

    test_cases = (
        item for item in request.session.items if item.module is request.module
    )
    selected_queries = sorted({case.callspec.params["name"] for case in test_cases})
    with ThreadPoolExecutor(6) as pool:
        yield data_dir, {
            name: pool.submit(run_query, name) for name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(scenario, name):
    data_dir, futures = scenario
    assert_tables_equal(
        futures[name].result(), run_sql(portable_sql.load_statement(name), data_dir)
    )
