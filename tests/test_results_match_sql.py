"""Tests that each job with a reference SQL query matches it and uses a scalable physical plan."""

import re
from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from tableprep.jobs import JOB_MODULES, JOBS
from tests.support import (
    assert_matches_sql,
    large_table_paths,
    get_physical_plan,
    started_early,
)

SQL_QUERIES = {
    name: sql
    for module in JOB_MODULES
    if find_spec(f"{module.__name__}_sql")
    for name in module.__all__
    if (
        sql := getattr(
            import_module(f"{module.__name__}_sql"), f"{name.upper()}_SQL", None
        )
    )
}


def compare(spark, folder: str, name: str) -> None:
    result = JOBS[name](spark, folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
    assert_matches_sql(result, folder, SQL_QUERIES[name])


@pytest.fixture(scope="class")
def sample_comparisons(request, spark, data_dir):
    with started_early(request, partial(compare, spark, data_dir)) as futures:
        yield futures


@pytest.fixture(scope="class")
def odd_comparisons(request, spark, odd_dir):
    compare_job = partial(compare, spark, odd_dir)
    with large_table_paths(spark), started_early(request, compare_job) as futures:
        yield futures


@pytest.mark.parametrize("name", SQL_QUERIES)
class TestOnSampleTables:
    def test_job_matches_reference_sql(self, sample_comparisons, name):
        sample_comparisons[name].result()


@pytest.mark.parametrize("name", SQL_QUERIES)
class TestOnOddRowsWithoutBroadcasts:
    def test_job_matches_reference_sql(self, odd_comparisons, name):
        odd_comparisons[name].result()
