"""Check that every job with a SQL definition returns the same rows as that query."""

import pytest

from roadtick.plans.catalog import get_jobs, load_sql_definitions
from tests.compare import assert_matches_sql

JOBS = get_jobs()
STATEMENTS = load_sql_definitions()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_definition(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, STATEMENTS[name])
