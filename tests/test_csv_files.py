"""Tests for strict CSV parsing, regardless of how files are partitioned across tasks."""

import hashlib
from pathlib import Path

import pytest

from tableprep.plans.customers import CUSTOMER_FILE_SCHEMA, csv_infer_schema, csv_load
from tableprep.session import create_small_df
from tableprep.sources import csv_files
from tableprep.sources.csv_archives import get_archive_records, restore_files
from tableprep.sources.tables import read_table
from tests.odd_tables import HEADER
from tests.support import assert_rows_equal, rows, settings, values


@pytest.mark.parametrize("block_bytes", ["40", "1000000"])
def test_only_first_line_of_each_file_is_header(spark, tmp_path, block_bytes):
    (tmp_path / "a.csv").write_text(
        f'{HEADER}\r\n0,1,"F, ""x""",30,1.5,\r\n\r\n{HEADER}\r\n'
    )
    (tmp_path / "b.csv").write_text("0,2,M,1,1,1\n0,3,M,1,1,1\n0,4,M,old,1,1")
    overrides = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with settings(spark, overrides):
        lines = csv_files.read_lines(spark.read, str(tmp_path))
        parsed = csv_files.parse_records(
            csv_files.filter_data_lines(lines), CUSTOMER_FILE_SCHEMA
        )
        valid_rows = [
            ("a.csv", 1, 'F, "x"', 30, 1.5, None),
            ("b.csv", 3, "M", 1, 1.0, 1),
        ]
        assert_rows_equal(csv_files.good_rows(parsed), valid_rows)
        assert_rows_equal(
            csv_files.bad_lines(parsed), [("a.csv", HEADER), ("b.csv", "0,4,M,old,1,1")]
        )
        unexpected = csv_files.unexpected_headers(lines, CUSTOMER_FILE_SCHEMA.names)
        assert rows(unexpected) == [("b.csv", "0,2,M,1,1,1")]


def test_large_file_round_trips_through_part_files(spark, odd_dir, workspace):
    archive = read_table(spark, odd_dir, "mall_customer_csv")
    restored = restore_files(
        archive, workspace.table("files", "text"), lines_per_part=10
    )
    digest = hashlib.sha256(b"plain.csv").hexdigest()
    parts = list(Path(restored.files.folders()[0]).glob(f"*{digest}/*/part-*"))
    assert len(parts) > 30
    assert all(part.read_text().startswith(HEADER) for part in parts)
    restored_lines = csv_files.filter_data_lines(restored.lines(spark.read))
    assert_rows_equal(
        restored_lines, rows(get_archive_records(archive).drop("line_no"))
    )


def test_type_inference_widens_on_single_value_and_ignores_nulls(spark):
    data = [("1", "1", "1", None), (None, "2.5", "1e3", None)]
    df = create_small_df(spark, data, "a string, b string, c string, d string")
    inferred = csv_files.infer_types(df)
    assert (
        csv_files.to_ddl_schema(inferred)
        == "`a` bigint, `b` double, `c` string, `d` string"
    )


def test_csv_load_writes_valid_rows_quarantine_and_unexpected_headers(
    spark, odd_dir, workspace
):
    parsed = csv_load(spark, odd_dir, workspace.root)
    assert_rows_equal(
        workspace.table("customers").read(), rows(csv_files.good_rows(parsed))
    )
    assert_rows_equal(
        workspace.table("quarantine").read(), rows(csv_files.bad_lines(parsed))
    )
    reported_files = values(workspace.table("unexpected_headers").read(), "file_name")
    assert sorted(reported_files) == ["", "007", "header only.csv"]


def test_csv_infer_schema_writes_rows_with_inferred_types(spark, small_dir, workspace):
    inferred = csv_infer_schema(spark, small_dir, workspace.root).orderBy("field_no")
    stored = workspace.table("customers").read()
    assert stored.dtypes == rows(inferred.select("column_name", "inferred_type"))
    assert stored.count() == sum(inferred.first()[3:])
