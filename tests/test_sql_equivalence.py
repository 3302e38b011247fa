"""Test that every job with an equivalent SQL query returns the same result as that query."""

import pytest

from milepost.catalog import get_equivalent_sql, jobs
from tests.support import assert_rows_equal, run_sql

JOBS = [
    pytest.param(job, id=name)
    for name, job in jobs().items()
    if get_equivalent_sql(job)
]


def assert_matches_sql(spark, job, data_dir):
    columns, expected = run_sql(data_dir, get_equivalent_sql(job))
    result = job(spark, data_dir)
    assert expected, "the input does not exercise this job"
    assert result.columns == columns
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("job", JOBS)
def test_matches_sql_on_sample_tables(spark, sample_dir, job):
    assert_matches_sql(spark, job, sample_dir)


@pytest.mark.parametrize("job", JOBS)
def test_matches_sql_on_edge_cases_with_hot_key_splitting(
    spark, odd_dir, tight_limits, job
):
    assert_matches_sql(spark, job, odd_dir)
