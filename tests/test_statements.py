"""Every job with a reference SQL statement returns exactly that statement's result."""

import pytest

from emberwatch.jobs import JOBS
from emberwatch.statements import has_statement
from tests.support import assert_matches_statement

parametrize_sql_jobs = pytest.mark.parametrize(
    "job",
    [job for job in JOBS.values() if has_statement(job)],
    ids=lambda job: job.__name__,
)


@parametrize_sql_jobs
def test_matches_sql_on_sample_tables(spark, sample_data, job):
    assert_matches_statement(job, job(spark, sample_data), sample_data)


@parametrize_sql_jobs
def test_matches_sql_on_edge_cases_with_large_scale_paths(
    spark, awkward_data, large_scale_paths, job
):
    assert_matches_statement(job, job(spark, awkward_data), awkward_data)


@parametrize_sql_jobs
def test_matches_sql_on_empty_tables(spark, empty_data, job):
    assert_matches_statement(job, job(spark, empty_data), empty_data)
