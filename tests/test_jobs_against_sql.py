"""Tests that each job with reference SQL matches it exactly on realistic and edge-case data.

The edge-case ("awkward") feed runs with the query plans intended for large data. Jobs are mostly
idle on inputs this small, so several run concurrently, each in its own Spark session.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rosterflow.catalog import jobs
from rosterflow.expected import expected_sql
from tests.comparing import as_table, assert_same_table, run_sql
from tests.conftest import LARGE_DATA_SETTINGS

JOBS = jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if expected_sql(job)]
MAX_CONCURRENT_JOBS = 3


@pytest.fixture(scope="module")
def feeds(sample_dir, awkward_dir, empty_dir):
    return {"realistic": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, feeds, request):
    """Submit the jobs for this module's selected tests and yield futures keyed by (name, feed)."""

    def run_job(name, feed):
        session = spark.newSession()
        for setting, value in LARGE_DATA_SETTINGS.items() if feed == "awkward" else ():
            session.conf.set(setting, value)
        return as_table(JOBS[name](session, feeds[feed]))

    tests = (item for item in request.session.items if item.module is request.module)
    cases = [
        (test.callspec.params["name"], test.callspec.params["feed"]) for test in tests
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feed", ["realistic", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, feeds, name, feed):
    actual = results[name, feed].result()
    assert_same_table(actual, run_sql(expected_sql(JOBS[name]), feeds[feed]))
    assert actual.num_rows > 0 or feed == "empty"


@pytest.mark.parametrize("feed", ["empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_reference_sql_returns_no_rows_for_empty_input(results, name, feed):
    assert results[name, feed].result().num_rows == 0
