"""Tests that each job with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lendlake.catalog import JOBS, load_sql_definitions
from tests.support.spark import CLUSTER_LIKE_CONFIG, run_job, settings
from tests.support.tables import query_duckdb, to_multiset

DEFINITIONS = load_sql_definitions()

# These jobs have dedicated tests that use a reference implementation, a round trip or an accuracy threshold.
JOBS_WITHOUT_SQL = {
    "approx_distinct_borrowers",
    "approx_fine_percentiles",
    "book_recommendations",
    "category_demand_forecast",
    "circulation_replay",
    "daily_close",
    "late_return_risk",
    "load_tables",
    "member_segments",
    "run_all_reports",
    "save_tables",
    "stream_circulation",
    "table_changes",
}


@pytest.fixture(scope="module", params=["sf0.01", "odd", "empty"])
def runs(request, spark, export, tmp_path_factory):
    """Return an export path and a completed future per selected job. Small jobs mostly wait, so they run concurrently."""
    source = export(request.param)
    output_dir = tmp_path_factory.mktemp("outputs")
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if "runs" in item.fixturenames
    }

    def collect_job_result(job: str):
        return run_job(spark, job, source, output_dir).toArrow()

    with settings(
        spark, CLUSTER_LIKE_CONFIG if request.param == "odd" else {}
    ), ThreadPoolExecutor(6) as pool:
        return source, {
            job: pool.submit(collect_job_result, job) for job in sorted(selected_jobs)
        }


@pytest.mark.parametrize("job", DEFINITIONS)
def test_job_matches_sql_definition(runs, job):
    source, futures = runs
    actual = futures[job].result()
    expected = query_duckdb(source, DEFINITIONS[job])
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert to_multiset(actual.to_pylist()) == to_multiset(expected.to_pylist())
    assert (
        actual.num_rows or source.name != "sf0.01"
    ), "the sample should give every job something to return"


def test_every_job_has_sql_definition_or_dedicated_tests():
    assert JOBS.keys() - DEFINITIONS.keys() == JOBS_WITHOUT_SQL
