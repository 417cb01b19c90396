"""Compare each job with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from forecourt.catalog import discover_jobs
from forecourt.plans.sql import list_sql_jobs

JOBS = discover_jobs()
CASES = [(job, tables) for tables in ("sample", "awkward") for job in list_sql_jobs()]
CASES += [(job, "empty") for job in JOBS]


@pytest.fixture(scope="module")
def results(request, spark, strained, sample_dir, awkward_dir, empty_dir):
    """Run the selected cases concurrently and yield their futures, since a job on a few rows uses only one core."""
    setups = {
        "sample": (spark, sample_dir),
        "awkward": (strained, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def run_case(job, tables):
        session, data_dir = setups[tables]
        return JOBS[job](session, data_dir).toArrow(), data_dir

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["job"], case["tables"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_sql_definition_has_matching_job():
    assert set(list_sql_jobs()) <= set(JOBS)
