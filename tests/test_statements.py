"""Tests that every exact query matches its expected SQL and has a scalable physical plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cinderlake.queries import get_expected_sql, find_queries
from tests.helpers import assert_matches_sql, supplied

QUERIES = find_queries()
QUERIES_WITH_EXPECTED_SQL = [
    name for name, query in QUERIES.items() if get_expected_sql(query)
]
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module", params=["supplied", "awkward"])
def dataset(request, awkward_dataset):
    return supplied("sf0.001") if request.param == "supplied" else awkward_dataset


@pytest.fixture(scope="module")
def runs(request, spark, dataset):
    """Map each selected query to a future of its (plan, rows). These small jobs finish faster when run concurrently."""

    def run_query(name):
        result_df = QUERIES[name](spark.newSession(), dataset)
        return (
            result_df._jdf.queryExecution().executedPlan().toString(),
            result_df.toArrow(),
        )

    tests = (test for test in request.session.items if "runs" in test.fixturenames)
    selected_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    # A session's first foreachBatch call is not thread-safe, so make it here on a stream that is never started.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_query_matches_expected_sql(runs, dataset, name):
    plan, rows = runs[name].result()
    assert not [node for node in UNSCALABLE_NODES if node in plan]
    assert_matches_sql(rows, get_expected_sql(QUERIES[name]), dataset)


@pytest.mark.parametrize(
    "name", ["report_column_profile", "report_field_changes", "lateness_cutoff_loss"]
)
def test_fixed_rows_are_returned_for_empty_tables(spark, empty_dataset, name):
    query = QUERIES[name]
    assert_matches_sql(
        query(spark, empty_dataset).toArrow(), get_expected_sql(query), empty_dataset
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_EXPECTED_SQL]
)
def test_approximate_query_returns_no_rows_for_empty_tables(spark, empty_dataset, name):
    assert QUERIES[name](spark, empty_dataset).collect() == []
