"""Test that every job with a reference SQL statement returns exactly the same rows as that statement."""

import pytest

from ridelens import statements
from ridelens.cli import jobs
from ridelens.session import run_concurrently
from tests.support import assert_matches_reference_sql

JOBS = jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in statements.names()]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, sample, awkward_tables, empty_tables, name):
    def check_job(folder):
        assert_matches_reference_sql(JOBS[name](spark, folder), name, folder)

    run_concurrently(
        spark,
        lambda: check_job(sample),
        lambda: check_job(awkward_tables),
        lambda: check_job(empty_tables),
    )


@pytest.mark.parametrize("name", sorted(set(JOBS) - set(JOBS_WITH_SQL)))
def test_jobs_without_reference_sql_handle_empty_tables(spark, empty_tables, name):
    rows = JOBS[name](spark, empty_tables).collect()
    fixed_row_counts = {"rank_weather_drivers": 12, "cohort_hourly_load": 18}
    assert len(rows) == fixed_row_counts.get(name, 0)
