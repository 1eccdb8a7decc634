"""Compare each query with the SQL statement or brute-force reference implementation of the same name.

Each query runs on the generated tables in a standard Spark session, and on handwritten edge-case rows (``awkward``)
in the ``hostile`` session. Queries with a fixed result schema also run on the ``odd`` dataset.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lakeweir.queries import (
    governance,
    governance_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    landing,
    landing_sql,
    models,
    outputs,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from tests.brute_force import consent as plain_consent
from tests.brute_force import estimates
from tests.brute_force import governance as plain_governance
from tests.brute_force import landing as plain_landing
from tests.brute_force import topics as plain_topics
from tests.conftest import data_folder
from tests.result_shapes import RESULT_SCHEMAS
from tests.support import assert_rows_equal, assert_schema_and_unique_keys


def collect_definitions(*modules):
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if getattr(value, "__module__", module.__name__) == module.__name__
        and not name.startswith("_")
    }


QUERIES = {
    name: value
    for name, value in collect_definitions(
        ingest, history, landing, governance, streams, models, steps, outputs
    ).items()
    if callable(value)
}
STATEMENTS = collect_definitions(
    ingest_sql, history_sql, landing_sql, governance_sql, streams_sql, steps_sql
)
REFERENCE_IMPLEMENTATIONS = collect_definitions(
    plain_consent, plain_landing, plain_governance, plain_topics
)
BOUNDS = collect_definitions(estimates)


def parametrize_queries(query_names):
    cases = [
        (name, tables)
        for name in query_names
        for tables in ("sample", "awkward", "odd")
        if tables != "odd" or name in RESULT_SCHEMAS
    ]
    return pytest.mark.parametrize(("name", "tables"), cases)


@pytest.fixture(scope="session")
def runs(request, spark, hostile, sample, awkward):
    """Submit the selected queries to thread pools ahead of their tests, since a single query leaves most cores idle."""
    query_args = {
        "sample": (spark, sample.path),
        "awkward": (hostile, awkward.path),
        "odd": (spark, data_folder("odd")),
    }

    def run_query(name, tables):
        return QUERIES[name](*query_args[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        futures = {}
        for case in selected_cases:
            pool = (
                stream_pool
                if case["name"] in collect_definitions(streams)
                else batch_pool
            )
            futures[case["name"], case["tables"]] = pool.submit(run_query, **case)
        yield futures
        for future in futures.values():
            future.cancel()


@pytest.fixture
def result(lake, runs, name, tables):
    return runs[name, tables].result()


@pytest.fixture
def lake(request, tables):
    return request.getfixturevalue(tables)


@parametrize_queries(name for name in QUERIES if name in REFERENCE_IMPLEMENTATIONS)
def test_query_matches_brute_force(result, lake, name):
    assert_rows_equal(result, REFERENCE_IMPLEMENTATIONS[name](lake))


@parametrize_queries(name for name in QUERIES if name in BOUNDS)
def test_estimate_is_within_bounds(result, lake, name):
    BOUNDS[name](result.to_pylist(), lake)


@parametrize_queries(name for name in QUERIES if name.upper() in STATEMENTS)
def test_query_matches_reference_sql(result, lake, name):
    expected = lake.sql(STATEMENTS[name.upper()])
    assert result.column_names == expected.column_names
    assert_rows_equal(result, expected.to_pylist())


@parametrize_queries(name for name in QUERIES if name in RESULT_SCHEMAS)
def test_result_has_expected_schema_and_unique_keys(result, name):
    assert_schema_and_unique_keys(result, name)


@parametrize_queries(["stored_audit_findings"])
def test_every_failed_audit_check_is_stored(result, lake):
    files = plain_landing.files(lake)
    expected = [
        (file.file_id, check)
        for file in files
        for check in plain_landing.failed_checks(file, hard=False)
    ]
    assert_rows_equal(result.select(["file_id", "check"]), expected)
