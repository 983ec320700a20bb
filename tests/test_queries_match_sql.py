"""Test every built-in query that has a SQL equivalent against that reference SQL."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tollbook.plans import rollups
from tollbook.plans.directory import discover_queries

QUERIES = discover_queries()
SQL_DEFINITIONS = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
SQL_DEFINITIONS |= {
    "window_bounds": rollups.GATEWAY_WINDOWS_SQL,
    "ensure_namespace": rollups.STATUS_METRICS_SQL,
    "sink_create": rollups.ROUTE_METRICS_SQL,
    "sink_append": rollups.ROUTE_METRICS_SQL,
}
QUERIES_WITH_SQL = [name for name, sql in SQL_DEFINITIONS.items() if sql]
REALISTIC_DATA_QUERIES = [
    "route_metrics",
    "status_metrics",
    "hourly_metrics_job",
    "empty_input_guard",
    "log_lines_ingest",
]


@pytest.fixture(scope="module")
def rows_compared(request, spark, awkward_data) -> dict[str, Future[int]]:
    """Run the selected comparisons concurrently, since a single query on this small dataset leaves most cores idle."""

    def compare_query(name: str) -> int:
        return assert_matches_sql(
            QUERIES[name](spark, awkward_data), awkward_data, SQL_DEFINITIONS[name]
        )

    selected = [
        test.callspec.params["name"]
        for test in request.session.items
        if "rows_compared" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_query, name) for name in selected}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_data(rows_compared, name):
    assert rows_compared[name].result() > 0


@pytest.mark.parametrize("name", REALISTIC_DATA_QUERIES)
def test_query_matches_sql_on_realistic_data(spark, small_data, name):
    assert_matches_sql(
        QUERIES[name](spark, small_data), small_data, SQL_DEFINITIONS[name]
    )
