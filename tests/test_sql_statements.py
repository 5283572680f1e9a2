"""Tests that each job with a reference SQL statement returns the same rows as that statement."""

import pytest

from tests.support import assert_matches_sql
from visatide.catalog import get_jobs, get_sql_statement


@pytest.mark.parametrize(
    "name", [name for name in get_jobs() if get_sql_statement(name)]
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(spark, sample_dir, name)
