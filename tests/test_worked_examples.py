"""Tests that run jobs on small synthetic inputs and compare against hand-computed results."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tableprep.jobs import JOBS
from tableprep.operators.explore import explore
from tests.odd_tables import write_tables
from tests.support import assert_rows_equal, make_double_df, values

AREA_COLUMN = "calculatedfinishedsquarefeet"
MAY = datetime(2017, 5, 2)
EARLY_JUNE = datetime(2017, 6, 3)
LATE_JUNE = datetime(2017, 6, 25)
SALE_DAYS = ["04-01", "06-01", *["05-01"] * 5, "06-20", "01-01"]

INPUT_TABLES = {
    "properties_2017": {
        "parcelid": [1, 2, 3, 4, 5],
        "propertylandusetypeid": [261, 279, 246, 999, 261],
        "storytypeid": [7, None, 8, None, None],
        "fips": [6037.0, 6120.9, 6059.0, 6059.0, 6111.0],
        "regionidcounty": [10, 10, 20, 20, None],
        "regionidzip": [91, 92, 93, 94, 95],
        "latitude": [1.0, 1.0, 1.0, 1.0, None],
        "unitcnt": [1.0, None, 2.0, 1.0, 1.0],
        AREA_COLUMN: [100.0, 200.0, 300.0, 400.0, 1100.0],
    },
    "predictions_2017": {
        "id": [1, 2, 3, 4, 5, 6, 7, 8, 9],
        "parcelid": [1, 1, 2, 3, 5, 77, None, 1, 2],
        "transactiondate": [f"2017-{day}" for day in SALE_DAYS],
        "loaded_at": [
            MAY,
            EARLY_JUNE,
            MAY,
            EARLY_JUNE,
            MAY,
            None,
            MAY,
            LATE_JUNE,
            LATE_JUNE,
        ],
    },
    "unique_properties": {"parcelid": [2, 2, 88]},
    "propertylandusetype": {
        "propertylandusetypeid": [261, 279, 246, 500],
        "propertylandusedesc": [
            "House",
            "House",
            "Duplex (2 Units, Any Combination)",
            "Barn",
        ],
    },
    "heatingorsystemtype": {"heatingorsystemtypeid": [1]},
    "building_types": {
        "kind": ["story", "buildingclass"],
        "typeid": [7, 8],
        "typedesc": ["Attic", "Brick"],
    },
    "model_scores": {
        "score_id": [1, 2, 3, 4, 5],
        "parcelid": [1, 2, 5, 77, 1],
        "model_name": ["m"] * 5,
        "y": [10.0, 30.0, 50.0, 5.0, None],
        "yhat": [11.0, 23.0, 51.0, 1.0, 9.0],
    },
    "passengers": {
        "passenger_id": list(range(11)),
        "age": [*map(float, range(10)), 100.0],
        "fare": [*[10.0] * 9, 20.0, None],
        "sex": [*"bbbbbbbbaa", "c"],
    },
    "subscribers": {
        "customer_id": list("abcde"),
        "tenure": [0, 1, 2, 9, 20],
        "partner": ["Yes", "No", "No phone service", None, "Yes"],
        "paperless_billing": ["Yes", "yes", None, None, None],
    },
}


def write_null_padded_tables(output_dir: Path, small_dir: str, tables: dict) -> str:
    """Write the tables, filling unspecified columns with nulls."""
    for name, column_data in tables.items():
        nulls = [None] * len(next(iter(column_data.values())))
        column_names = pq.read_schema(f"{small_dir}/{name}.parquet").names
        write_tables(
            output_dir,
            small_dir,
            {name: dict.fromkeys(column_names, nulls) | column_data},
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def run(spark, small_dir, tmp_path_factory):
    input_dir = write_null_padded_tables(
        tmp_path_factory.mktemp("worked"), small_dir, INPUT_TABLES
    )
    return lambda name, *out_dir: JOBS[name](spark, input_dir, *out_dir)


def test_source_join_audit(run):
    expected = [
        ("propertylandusetypeid", 5, 0, 4, 1, 1, 2),
        ("storytypeid", 5, 3, 1, 1, 0, 1),
        ("predictions_2017", 9, 1, 7, 1, 1, 3),
        ("unique_properties", 3, 0, 2, 1, 4, 2),
    ]
    assert_rows_equal(
        run("source_join_audit").where("null_key_rows < child_rows"), expected
    )


def test_snapshot_keeps_latest_sale_for_sold_properties_with_coordinates(run):
    columns = [
        "parcelid",
        "transaction_id",
        "unique_flag",
        "storydesc",
        "buildingclassdesc",
    ]
    expected = [
        (1, 8, None, "Attic", None),
        (2, 3, "unique", None, None),
        (3, 4, None, None, None),
    ]
    assert_rows_equal(run("property_snapshot").select(columns), expected)


def test_stage_audit_reports_filtered_duplex_and_imputed_null(run):
    expected = [
        ("snapshot", 3, 1, 2, 1.5, 1.0, 2.0),
        ("clean", 2, 1, 1, 1.0, 1.0, 1.0),
        ("trimmed", 2, 1, 1, 1.0, 1.0, 1.0),
        ("imputed", 2, 0, 1, 1.0, 1.0, 1.0),
    ]
    unit_audit_df = run("property_stage_audit").where("column_name = 'unitcnt'")
    assert_rows_equal(unit_audit_df.drop("column_name"), expected)


def test_sales_per_county(run):
    named_counties = [
        (6037, "Los Angeles County, CA", 3),
        (6111, "Colusa County, CA", 1),
    ]
    assert_rows_equal(run("county_counts"), [*named_counties, (6120, "6120", 2)])


def test_merge_completes_partially_loaded_month_without_double_counting(
    spark, small_dir, workspace, tmp_path
):
    for num_rows in (7, 9):
        column_data = {
            name: values_[:num_rows]
            for name, values_ in INPUT_TABLES["predictions_2017"].items()
        }
        input_dir = write_null_padded_tables(
            tmp_path, small_dir, {"predictions_2017": column_data}
        )
        merged_df = JOBS["latest_transaction_merge"](spark, input_dir, workspace.root)
    may, june = date(2017, 5, 1), date(2017, 6, 1)
    expected = [(1, 8, may, june, 2), (2, 3, may, may, 1), (3, 4, june, june, 1)]
    expected += [(5, 5, may, may, 1)]
    assert_rows_equal(merged_df.drop("logerror", "transactiondate"), expected)


def test_residuals_and_residual_grid(run):
    expected = [(1, -1.0, 100.0, 91), (2, 7.0, 200.0, 92), (3, -1.0, 1100.0, 95)]
    expected += [(4, 4.0, None, None)]
    assert_rows_equal(
        run("residuals").select("score_id", "residual", AREA_COLUMN, "regionidzip"),
        expected,
    )
    expected_cells = [
        (2, 0, 11.0, -1.0, 1),
        (4, 9, 21.0, 6.2, 1),
        (9, 0, 46.0, -1.0, 1),
    ]
    expected_cells += [(0, 6, 1.0, 3.8, 1)]
    columns = ["yhat_bin", "residual_bin", "yhat_from", "residual_from", "n"]
    assert_rows_equal(run("residual_grid").select(columns), expected_cells)


def test_prediction_curve(run):
    points = [(0, 100.0, 10.0, 11.0), (1, 200.0, 30.0, 23.0), (9, 1100.0, 50.0, 51.0)]
    assert_rows_equal(
        run("prediction_curve"), [("m", bin_, 1, *means) for bin_, *means in points]
    )


def test_codes_with_same_description_are_grouped_into_one_segment(run):
    assert_rows_equal(
        run("errors_by_segment"), [("m", 10, "House", 2, 3.0, 5.0, 10.0, True)]
    )


def test_only_quantile_scaler_changes_histogram_shape(run):
    bins = run("scaling_comparison").toPandas().sort_values("bin").groupby("scaler")
    linear_counts = dict.fromkeys(
        ["none", "minmax", "standard", "robust"], [1, 1, 1, 1, 0, 0, 0, 0, 0, 1]
    )
    assert bins.n.agg(list).to_dict() == linear_counts | {
        "quantile": [1, 0, 1, 0, 0, 1, 0, 1, 0, 1]
    }
    max_edges = {
        "none": 1100,
        "minmax": 1,
        "standard": 680 / 125_600**0.5,
        "robust": 4,
        "quantile": 1,
    }
    assert bins.upper_edge.max().to_dict() == pytest.approx(max_edges)


def test_outlier_report_finds_single_value_above_upper_bound(run):
    expected = (AREA_COLUMN, 700.0, 1, 400.0, None, *[400.0] * 5)
    assert_rows_equal(
        run("upper_outlier_report").where(f"column_name = '{AREA_COLUMN}'"), [expected]
    )


def test_univariate_profile(run):
    tenure_bins = [(0, 0.0, 2), (1, 2.0, 1), (4, 8.0, 1), (9, 18.0, 1)]
    expected = [("numeric", bin_, None, edge, n) for bin_, edge, n in tenure_bins]
    expected += [("categorical", 0, "Yes", None, 1), ("categorical", 1, "yes", None, 1)]
    profile_df = run("univariate_profile").where("n > 0 AND column_name != 'partner'")
    assert_rows_equal(profile_df.drop("column_name"), expected)


def test_bivariate_profile_against_fare(run):
    expected = [
        ("sex", "categorical", 0, 0, "a", None, 2, 15.0),
        ("sex", "categorical", 1, 0, "b", None, 8, 10.0),
        *[("age", "numeric", age, 0, None, None, 1, 10.0) for age in range(9)],
        ("age", "numeric", 9, 9, None, None, 1, 20.0),
    ]
    assert_rows_equal(run("bivariate_profile"), expected)


def test_recode_yes_no_writes_recoded_table(run, workspace):
    run("recode_yes_no", workspace.root)
    recoded_df = workspace.table("recoded").read().orderBy("customer_id")
    assert values(recoded_df, "partner") == [1, 0, 0, None, 1]
    assert values(recoded_df, "paperless_billing") == ["1", "yes", None, None, None]


def test_saved_exploration_includes_bin_edges_and_confidence_intervals(
    spark, workspace
):
    df = make_double_df(
        spark, kind=[0, 0, 1, 1], size=[0, 1, 5, 10], y=[10, 30, 50, 110]
    )
    workspace.save_exploration("exploration", explore(df, "y", min_distinct=3))
    univariate_df, bivariate_df = (
        workspace.table(f"exploration/{prefix}variate").read()
        for prefix in ("uni", "bi")
    )
    bins_df = univariate_df.where("column_name = 'y' AND n > 0").select(
        "lower_edge", "upper_edge"
    )
    assert_rows_equal(
        bins_df, [(10.0, 20.0), (30.0, 40.0), (50.0, 60.0), (100.0, 110.0)]
    )
    intervals_df = bivariate_df.where("column_name = 'kind'").select(
        "mean_target", "ci_low", "ci_high"
    )
    assert_rows_equal(intervals_df, [(20.0, 0.4, 39.6), (80.0, 21.2, 138.8)])
    cell_df = bivariate_df.where("x_slot = 5").select(
        "x_upper_edge", "y_lower_edge", "x_mean", "y_mean"
    )
    assert_rows_equal(cell_df, [(6.0, 50.0, 4.0, 50.0)])
