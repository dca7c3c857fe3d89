"""Tests that every job with a reference SQL query returns the same result as that query."""

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from roadtick.plans.catalogue import all_jobs
from tests.comparing import assert_matches_sql


def _jobs_with_sql() -> list:
    cases = []
    for name, job in all_jobs().items():
        sql = getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
        if sql:
            cases.append(pytest.param(job, sql, id=name))
    return cases


@pytest.fixture(scope="module")
def comparisons(
    request, spark, awkward_dir, sample_dir
) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons concurrently, as one job on small tables leaves most cores idle."""
    data_dirs = {"awkward": awkward_dir, "sample": sample_dir}

    def run_comparison(job, sql, dataset) -> None:
        assert_matches_sql(
            job(spark.newSession(), data_dirs[dataset]), data_dirs[dataset], sql
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        tuple(map(item.callspec.getparam, ("job", "sql", "tables")))
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_comparison, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "sample"])
@pytest.mark.parametrize(("job", "sql"), _jobs_with_sql())
def test_job_matches_reference_sql(comparisons, job, sql, tables):
    comparisons[job, sql, tables].result()
