"""Compare each deterministic job with an independent reference implementation in SQL or plain Python."""

import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from leadmill.jobs import JOBS
from leadmill.sources.tables import SCHEMAS
from leadmill.sql_definitions import sql_definition
from tests.plain import companies, files, pages
from tests.support.limits import settings_for
from tests.support.tables import assert_same_rows

JOBS_WITH_SQL = [
    job
    for job in JOBS
    if Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql").exists()
]
REFERENCE_IMPLEMENTATIONS = {
    job: getattr(module, job.__name__)
    for module in (companies, files, pages)
    for job in JOBS
    if hasattr(module, job.__name__)
}


@pytest.fixture(scope="module")
def results(request, spark, table_folder) -> Iterator[dict[Callable, Future]]:
    """Yield a future per selected job on one dataset. Jobs run concurrently, as no small job saturates the cores."""
    session = spark.newSession()
    for key, value in settings_for(table_folder).items():
        session.conf.set(key, value)
    jobs = dict.fromkeys(
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(lambda job=job: job(session, table_folder).toArrow())
        for job in jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql_definition(job, table_folder, results):
    actual = results[job].result()
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.sql(f"CREATE VIEW {table} AS FROM '{table_folder}/{table}.parquet'")
        expected = conn.sql(sql_definition(job))
        assert actual.column_names == list(expected.columns)
        assert_same_rows(actual, expected.fetchall())


@pytest.mark.parametrize("job", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference_implementation(job, table_folder, results):
    assert_same_rows(
        results[job].result(), REFERENCE_IMPLEMENTATIONS[job](table_folder)
    )
