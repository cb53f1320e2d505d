"""Check that each job runs on edge-case and empty tables and matches its reference SQL, if any."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pytest

from cohortgate.cli import discover_jobs
from tests.support import assert_matches_sql

# Jobs without a data_dir parameter are excluded: they read raw input files instead of the tables.
JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "data_dir" in signature(job).parameters
}


def _get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job.__name__.upper(), None)
    return None


JOBS_WITH_SQL = [name for name, job in JOBS.items() if _get_reference_sql(job)]


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected jobs concurrently, since one job on small tables leaves most cores idle."""

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql(results, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        results[name, tables].result(), _get_reference_sql(JOBS[name]), data_dir
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(set(JOBS) - set(JOBS_WITH_SQL)))
def test_job_without_reference_sql_runs(results, name, tables):
    assert results[name, tables].result().num_columns > 0
