"""Tests that standard CSV files round-trip and that splits do not depend on the source format."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType

from tableprep.__main__ import main
from tableprep.plans import acquisition, customers
from tableprep.plans.customers_sql import CSV_LOAD_SQL
from tableprep.sources.csv_files import bad_lines, good_rows
from tableprep.sources.csv_import import import_csv, read_csv
from tests.split_rules import assert_scaled_by_train, assert_split_sizes
from tests.support import assert_rows_equal, rows, run_sql, source, values
from tests.test_preparation_jobs import to_row_tuples, filter_strictly_within_bounds


@pytest.mark.parametrize("index, line_end", [("", "\r\n"), (",", "\n")])
def test_infers_column_names_and_types(spark, tmp_path, index, line_end):
    lines = ['line,"a.b, c",value', "1,2,x", ",2.5,7", "short"]
    file_name = "a+b 100% " + "顧客" * 15 + ".csv"
    (tmp_path / file_name).write_bytes(
        line_end.join(index + line for line in lines).encode()
    )
    parsed = read_csv(spark, str(tmp_path))
    assert parsed.dtypes[1:4] == [
        ("line", "bigint"),
        ("a.b, c", "double"),
        ("value", "string"),
    ]
    assert rows(good_rows(parsed)) == [
        (file_name, 1, 2, "x"),
        (file_name, None, 2.5, "7"),
    ]
    assert values(bad_lines(parsed), "bad_line") == [index + "short"]


def test_imports_pandas_csv_with_exponents_line_breaks_and_dates(workspace, tmp_path):
    data = {
        "error": [5e-05, -np.inf, 1.5e300],
        "note": ['two\nlines, "quoted"', " NULL \\", "a\r\nb\r"],
        "code": ["007", "010", None],
        "account": [str(10**20 + i) for i in range(3)],
        "sold": [True, False, True],
        "nothing": [None] * 3,
        "day": ["03/12/2017", "02/30/2017", "01/01/0000"],
    }
    pd.DataFrame(data).to_csv(tmp_path / "t.csv")
    imported = import_csv(
        workspace, str(tmp_path / "t.csv"), None, ["code"], {"day": "MM/dd/yyyy"}
    )
    expected = data | {"day": [datetime(2017, 3, 12), None, None]}
    assert rows(imported) == list(zip(*expected.values()))
    types = [
        "double",
        "string",
        "string",
        "string",
        "boolean",
        "double",
        "timestamp_ntz",
    ]
    assert workspace.load_report("column_types") == dict(zip(data, types))
    unparsed = [("day", "02/30/2017", 1), ("day", "01/01/0000", 1)]
    assert_rows_equal(workspace.table("unparsed_dates").read(), unparsed)


def test_quarantines_rows_with_type_mismatch(workspace, tmp_path):
    (tmp_path / "t.csv").write_text("age,town\n30,a\nold,b\n")
    imported = import_csv(
        workspace, str(tmp_path / "t.csv"), StructType.fromDDL("age int")
    )
    assert rows(imported) == [(30, "a")]
    assert rows(workspace.table("quarantine").read()) == [("t.csv", "old,b")]


def test_property_export_round_trips_without_schema(spark, small_dir, workspace):
    exported = acquisition.csv_export_round_trip(spark, small_dir, workspace.root)
    (export_dir,) = workspace.table("properties", "csv").folders()
    imported = import_csv(
        workspace, export_dir, text_columns=["propertycountylandusecode"]
    )
    assert imported.columns == exported.columns
    assert sorted(rows(imported)) == sorted(rows(exported))


def test_customer_splits_match_between_csv_and_parquet(spark, small_dir, tmp_path):
    source(small_dir, "mall_customers")[::-1].to_csv(tmp_path / "shoppers.csv")
    from_csv = customers.mall_customer_prep(spark, "", source=f"csv:{tmp_path}", k=1)
    from_parquet = customers.mall_customer_prep(spark, small_dir, k=1)
    assert sorted(rows(from_csv)) == sorted(rows(from_parquet))


def test_source_to_splits_builds_scaled_splits_from_customer_files(
    spark, odd_dir, workspace
):
    result = customers.source_to_splits(spark, odd_dir, workspace.root)
    measures = ["age", "annual_income", "spending_score"]
    valid_pdf = (
        run_sql(odd_dir, CSV_LOAD_SQL).df().query("bad_line.isna()").iloc[:, 1:6]
    )
    dense_pdf = valid_pdf.dropna(subset=["gender", *measures], thresh=3)
    expected = filter_strictly_within_bounds(
        dense_pdf.astype(dict.fromkeys(measures, float)), measures
    )
    assert sorted(rows(result.select(*expected.columns)), key=str) == sorted(
        to_row_tuples(expected.astype({"age": int, "spending_score": int})), key=str
    )
    actual = result.toPandas()
    assert list(actual.columns[5:]) == [
        "gender_flags",
        "split",
        *(f"{m}_scaled" for m in measures),
    ]
    assert_split_sizes(actual)
    genders = sorted(expected.gender.dropna().unique())[1:]
    assert [*map(list, actual.gender_flags)] == [
        [g == value for g in genders] for value in actual.gender
    ]
    for name in measures:
        assert_scaled_by_train(actual[name], actual[f"{name}_scaled"], actual.split)
    for table, age_col in (("splits", "age"), ("scaled_splits", "age_scaled")):
        stored = workspace.table(table).read()
        assert sum(name.startswith("gender") for name in stored.columns) == len(genders)
        assert_rows_equal(
            stored.select("age", "split"), rows(result.select(age_col, "split"))
        )
    assert "junk" in values(workspace.table("quarantine").read(), "bad_line")


def test_cli_settings_configure_arbitrary_source_table(spark, workspace, tmp_path):
    pdf = pd.DataFrame({"tag": "t", "size": range(20), "rare": [1.0, *[None] * 19]})
    pdf.assign(remark=["x", *[None] * 19]).to_parquet(tmp_path / "t.parquet")
    settings = [f"source=parquet:{tmp_path}/t.parquet", 'labels=["tag"]', "k=0"]

    def run_cli(*extra_settings: str) -> pd.DataFrame:
        cli_args = [f"--set={setting}" for setting in (*settings, *extra_settings)]
        main(["source_to_splits", "--data", "", "--out", workspace.root, *cli_args])
        return workspace.table("result").read().toPandas()

    result = run_cli()
    assert sorted(result["size"]) == list(range(5, 15))
    assert (
        result[["rare", "remark", "remark_flags", "rare_scaled"]].isna().all(axis=None)
    )
    assert workspace.load_report("dropped_columns") == {"sparse": ["rare", "remark"]}
    pdf[:5].to_parquet(tmp_path / "t.parquet")
    assert len(run_cli()) == 10
    assert list(run_cli("refresh=true")["size"]) == [2]
