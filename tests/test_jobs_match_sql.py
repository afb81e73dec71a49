"""Test that every job with an exact result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pytest

from adlantern.jobs import all_jobs
from adlantern.plain_sql import plain_sql, stated_relations
from tests.compare import assert_same_rows, rows_of, run_sql

EXACT_JOBS = {
    name: job for name, job in all_jobs().items() if name in stated_relations()
}


@pytest.fixture(scope="module")
def folders(messy_dir, data_dir):
    return {"messy": messy_dir, "sample": str(data_dir / "sf0.01")}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected test case. Small jobs mostly wait, so they run concurrently."""
    catalog_lock = Lock()

    def run_job(name, exports):
        # Temp views are session-scoped, so concurrent runs that register them need separate sessions.
        session = spark.newSession() if name == "dashboard_views" else spark
        with catalog_lock if name == "publish_catalog_tables" else nullcontext():
            df = EXACT_JOBS[name](session, folders[exports])
        return df.columns, rows_of(df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["exports"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("exports", ["messy", "sample"])
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(results, folders, name, exports):
    expected_columns, expected_rows = run_sql(folders[exports], plain_sql(name))
    columns, rows = results[name, exports].result()
    assert expected_rows, "these exports don't exercise the job"
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
