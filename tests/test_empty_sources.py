"""Tests that every job runs on empty sources and that fixed-size reports keep their row counts."""

import pytest

from tableprep.jobs import JOBS
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import started_early

PROPERTY_COLUMNS = 53
NUMERIC_COLUMNS = 50
MEASURES = 32

FIXED_ROW_COUNTS = {
    "nulls_by_column": PROPERTY_COLUMNS,
    "column_roles": PROPERTY_COLUMNS,
    "approx_distinct_counts": PROPERTY_COLUMNS,
    "describe_numeric": NUMERIC_COLUMNS,
    "approx_describe": NUMERIC_COLUMNS,
    "iqr_fences": MEASURES,
    "upper_outlier_report": MEASURES,
    "source_join_audit": 9,
    "property_explore": 15 * 14 // 2,
    "property_stage_audit": 4 * 22,
    "regression_explore": 8 * 7 // 2,
    "csv_infer_schema": 5,
    "summary_report": 5 * 3 + 4 * 8,
    "recode_yes_no": 18,
    "exact_quantiles": 101,
    "spearman_matrix": 21,
    "approx_spearman": 91,
    "sparse_threshold_sweep": 16,
    "select_k_best": 8,
    "fit_linear": 9,
    "eliminate_features": 8,
    "baseline_errors": 3,
    "box_stats": 7,
}


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    tables = {
        name: {column: [] for column in columns}
        for name, columns in make_edge_case_tables(small_dir).items()
    }
    write_tables(output_dir, small_dir, tables)
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    with started_early(
        request, lambda name: JOBS[name](spark, empty_dir).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_sources(empty_results, name):
    assert len(empty_results[name].result()) == FIXED_ROW_COUNTS.get(name, 0)
