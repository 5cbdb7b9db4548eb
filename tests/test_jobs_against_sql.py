"""Tests that every job with a SQL equivalent matches its DuckDB reference query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from lagwright.cli import find_jobs
from tests.support import assert_matches_sql


def get_jobs_with_sql() -> list:
    """Return (job, statement) params for jobs with a matching constant in their ``_sql`` module."""
    params = []
    for name, job in find_jobs().items():
        module = f"{job.__module__}_sql"
        if find_spec(module) and hasattr(import_module(module), name.upper()):
            params.append(
                pytest.param(job, getattr(import_module(module), name.upper()), id=name)
            )
    return params


@pytest.mark.parametrize(("job", "statement"), get_jobs_with_sql())
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)
