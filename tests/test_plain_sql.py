"""Test that every job with a plain SQL equivalent returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from speciesmill.cli import discover_jobs
from speciesmill.plain_sql import load_statements
from tests.helpers import (
    CLUSTER_LIKE_CONF,
    assert_rows_equal,
    rows,
    run_sql,
    using_settings,
)

STATEMENTS = load_statements()


def submit_selected_jobs(request, spark, tables):
    """Return a future for the job of each selected test that uses the requesting fixture.

    The jobs are small, so running them concurrently is faster.
    """
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                lambda job: rows(job(spark, tables)), discover_jobs()[name]
            )
            for name in names
        }


@pytest.fixture(scope="module")
def service_results(request, spark, tables):
    return submit_selected_jobs(request, spark, tables)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_tables):
    with using_settings(spark, CLUSTER_LIKE_CONF):
        return submit_selected_jobs(request, spark, awkward_tables)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_tables):
    return submit_selected_jobs(request, spark, empty_tables)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_service_tables(service_results, tables, name):
    expected = run_sql(STATEMENTS[name], tables)
    assert expected
    assert_rows_equal(service_results[name].result(), expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_with_groups_split_across_partitions(
    awkward_results, awkward_tables, name
):
    expected = run_sql(STATEMENTS[name], awkward_tables)
    assert expected
    assert_rows_equal(awkward_results[name].result(), expected)


@pytest.mark.parametrize("name", sorted(set(STATEMENTS) - {"dataset_upload"}))
def test_matches_sql_on_empty_tables(empty_results, empty_tables, name):
    """dataset_upload is excluded because it rejects empty input, which is tested separately."""
    assert_rows_equal(
        empty_results[name].result(), run_sql(STATEMENTS[name], empty_tables)
    )
