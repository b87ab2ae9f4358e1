"""Check each job that has a reference SQL statement against that statement's result in DuckDB."""

import importlib
import importlib.util

import pytest

from foldwise.cli import JOB_MODULES, JOBS
from foldwise.streaming import jobs as streams
from tests.helpers import assert_matches_sql


def load_sql_statements():
    statements = {}
    for module in JOB_MODULES:
        if module is not streams and importlib.util.find_spec(f"{module.__name__}_sql"):
            sql_namespace = vars(importlib.import_module(f"{module.__name__}_sql"))
            statements |= {
                job: sql_namespace[job.upper()]
                for job in module.__all__
                if job.upper() in sql_namespace
            }
    return statements


STATEMENTS = load_sql_statements()


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, small_dir, side_by_side, job):
    side_by_side(
        "job",
        lambda name: assert_matches_sql(
            JOBS[name](spark, small_dir), STATEMENTS[name], small_dir
        ),
    )
