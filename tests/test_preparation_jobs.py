"""End-to-end tests for preparation jobs: randomized steps against pandas, saved outputs and restarts."""

from functools import partial
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tableprep.__main__ import main
from tableprep.operators.split import split_exact
from tableprep.operators.summary import Summary
from tableprep.plans import (
    acquisition,
    charting,
    classification_prep,
    cleaning,
    customers,
    features,
    model_selection,
    property_prep,
    regression_prep,
)
from tableprep.plans.acquisition_sql import (
    LATEST_TRANSACTION_MERGE_SQL,
    SINGLE_FAMILY_EXTRACT_SQL,
)
from tableprep.plans.classification_prep_sql import SUBSCRIBER_PREP_SQL
from tableprep.plans.housing import COUNTY_NAMES
from tableprep.plans.property_prep_sql import PROPERTY_TRIM_IMPUTE_SQL
from tableprep.sources.tables import UpsertTable
from tests.odd_tables import BAD_DATES
from tests.split_rules import (
    assert_scaled_by_train,
    assert_split_sizes,
    assert_stratified,
    assert_split_independent,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    count_jobs,
    with_read_counter,
    get_physical_plan,
    rows,
    run_sql,
    source,
    values,
)


def filter_strictly_within_bounds(
    pdf: pd.DataFrame, columns: list[str]
) -> pd.DataFrame:
    q1 = pdf[columns].quantile(0.25)
    q3 = pdf[columns].quantile(0.75)
    in_bounds = (pdf[columns] > q1 - 1.5 * (q3 - q1)) & (
        pdf[columns] < q3 + 1.5 * (q3 - q1)
    )
    return pdf[in_bounds.all(axis=1)]


def to_row_tuples(pdf: pd.DataFrame) -> list[tuple]:
    records = pa.Table.from_pandas(pdf, preserve_index=False).to_pylist()
    return [tuple(row.values()) for row in records]


def test_property_model_ready_matches_reference_and_is_restartable(
    spark, odd_dir, workspace, monkeypatch
):
    prepared = property_prep.property_model_ready(spark, odd_dir, workspace.root)
    actual = prepared.toPandas().set_index("parcelid").sort_index()
    raw = (
        run_sql(odd_dir, PROPERTY_TRIM_IMPUTE_SQL)
        .df()
        .set_index("parcelid")
        .sort_index()
    )
    assert len(actual) > 50
    assert_split_sizes(actual)
    candidates = [
        name
        for name in property_prep.MEASURES
        if name not in property_prep.NEVER_SCALED
    ]
    scaled_columns = [name for name in candidates if raw[name].nunique() >= 5]
    for name in scaled_columns:
        assert_scaled_by_train(raw[name], actual[name], actual.split)
    unscaled = raw.drop(columns=[*scaled_columns, "trimmed_on"]).reset_index()
    assert_rows_equal(prepared.select(*unscaled.columns), to_row_tuples(unscaled))

    scaler = workspace.load_fit("scaler")
    assert set(scaler.extremes) == {*scaled_columns, "garagecarcnt"}
    scaled_table = workspace.table("scaled_splits")
    assert_rows_equal(
        scaler.transform(workspace.table("splits").read()), rows(scaled_table.read())
    )
    partitions = {path.name for path in Path(scaled_table.folders()[0]).glob("split=*")}
    assert partitions == {"split=train", "split=validate", "split=test"}
    assert "fullbathcnt" in workspace.load_report("dropped_columns")["sparse"]
    assert ",".join(sorted(workspace.load_report("fences"))) == raw.trimmed_on.iloc[0]
    row_counts = [
        workspace.table(f"summaries/{stage}/info").read().first().row_count
        for stage in ("clean", "trimmed", "imputed")
    ]
    assert row_counts[0] > row_counts[1] == row_counts[2] == len(actual)

    monkeypatch.setattr(acquisition, "read_properties", pytest.fail)
    assert_rows_equal(
        property_prep.property_model_ready(spark, odd_dir, workspace.root),
        rows(prepared),
    )


def test_stage_summaries_match_pandas_and_share_scans(spark, small_dir, workspace):
    run_job = partial(
        property_prep.property_model_ready, spark, small_dir, workspace.root, k=2
    )
    assert 0 < count_jobs(spark, run_job) <= 120

    cleaned = workspace.table("cleaned").read().toPandas()
    imputed = workspace.table("splits").read().drop("split").toPandas()
    trimmed = cleaned[cleaned.parcelid.isin(imputed.parcelid)]
    fence = workspace.load_report("fences")["taxamount"]
    assert fence["upper_fence"] == pytest.approx(3 * fence["q3"] - 2 * fence["q1"])
    for stage, pdf in {
        "clean": cleaned,
        "trimmed": trimmed,
        "imputed": imputed,
    }.items():
        summary = {
            n: workspace.table(f"summaries/{stage}/{n}").read() for n in Summary._fields
        }
        expected_stats = pdf.describe().T.astype({"count": int})
        assert_rows_equal(
            summary["statistics"], to_row_tuples(expected_stats.reset_index())
        )
        assert_rows_equal(
            summary["info"].select("column_name", "non_null_count"),
            [*pdf.count().items()],
        )
        assert_rows_equal(summary["head"], to_row_tuples(pdf.nsmallest(3, "parcelid")))
        missing_counts = list(zip(pdf.parcelid, pdf.isna().sum(axis=1)))
        assert_rows_equal(
            summary["missing_by_row"].drop("percent_cols_missing"), missing_counts
        )
        heating = summary["frequencies"].where("column_name = 'heatingorsystemdesc'")
        counts = pdf.heatingorsystemdesc.value_counts()
        assert_rows_equal(heating.drop("column_name"), [*counts.items()])
        bins = summary["bins"].where("column_name = 'taxamount'").orderBy("bin")
        assert values(bins, "n") == list(
            pdf.taxamount.value_counts(bins=10, sort=False)
        )


@pytest.mark.parametrize("size", [0, 200])
def test_scaler_is_fitted_on_saved_splits(spark, workspace, size):
    keys = spark.range(0, size, 1, 2).toDF("parcelid")
    test_ids = values(
        split_exact(keys, ["parcelid"]).where("split = 'test'"), "parcelid"
    )
    df = keys.selectExpr(
        "parcelid",
        "CASE parcelid % 9 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE parcelid END AS many",
        "double(nullif(parcelid % 5, 0)) AS four",
        f"if(parcelid = {max(test_ids, default=0)}, 9D, parcelid % 4) AS fifth_in_test",
        "double(NULL) AS absent",
    )
    instrumented_df, rows_read = with_read_counter(df)
    actual = (
        property_prep.split_and_scale(instrumented_df, workspace)
        .orderBy("parcelid")
        .toPandas()
    )
    assert len(actual) == size and rows_read.value <= 4 * size
    scaled_columns = list(workspace.load_fit("scaler").extremes)
    assert scaled_columns == (["many", "fifth_in_test"] if size else [])
    for name in scaled_columns:
        assert_scaled_by_train(df.toPandas()[name], actual[name], actual.split)


def test_preparation_reruns_when_saved_splits_have_no_scaler(
    spark, workspace, monkeypatch
):
    workspace.save_splits(
        "splits", spark.range(1).selectExpr("id parcelid", "'train' split")
    )
    monkeypatch.setattr(
        model_selection, "prepare", Mock(side_effect=RuntimeError("preparing"))
    )
    with pytest.raises(RuntimeError, match="preparing"):
        model_selection.property_model_selection(spark, "unread", workspace.root)


def test_outlier_filters_are_pushed_down_to_scan(spark, small_dir):
    assert "PushedFilters: [IsNotNull" in get_physical_plan(
        cleaning.remove_outliers(spark, small_dir)
    )


def test_cleaning_error_names_unknown_column(spark, odd_dir):
    with pytest.raises(ValueError, match="typo"):
        property_prep.property_clean(spark, odd_dir, unused=["typo"])


def test_regression_rows_are_trimmed_labelled_and_imputed_from_train(
    spark, odd_dir, workspace
):
    prepared = regression_prep.property_regression_prep(spark, odd_dir, workspace.root)
    extract = run_sql(odd_dir, SINGLE_FAMILY_EXTRACT_SQL).df()
    homes = extract.rename(columns=regression_prep.PLAIN_NAMES)
    inliers = filter_strictly_within_bounds(
        homes.query("bedrooms != 0 or bathrooms != 0"), regression_prep.TRIMMED
    )
    actual = prepared.toPandas()
    assert_split_sizes(actual)

    raw_years = actual.parcelid.map(inliers.groupby("parcelid").yearbuilt.first())
    imputed_years = np.trunc(
        inliers.yearbuilt.fillna(raw_years[actual.split == "train"].median())
    ).astype("Int64")
    fips = np.trunc(inliers.fips).astype("Int64")
    dates = inliers.transactiondate.where(inliers.transactiondate.str.len() == 10)
    expected = inliers.assign(
        yearbuilt=imputed_years,
        fips=fips,
        transactiondate=pd.to_datetime(
            dates, format="%Y-%m-%d", errors="coerce"
        ).dt.as_unit("us"),
        fips_location=[
            None if c is pd.NA else COUNTY_NAMES.get(c, str(c)) for c in fips
        ],
        property_age=2017 - imputed_years,
    )
    assert_rows_equal(prepared.drop("split"), to_row_tuples(expected))

    train_count = (actual.split == "train").sum()
    assert_rows_equal(workspace.table("splits").read(), rows(prepared.drop("parcelid")))
    assert sum(values(workspace.table("train_counties").read(), "n")) == train_count
    assert values(workspace.table("train_boxes").read(), "n") == [train_count] * 7
    assert workspace.table("train_histograms").read().count() == 7 * 5
    unparsed = values(workspace.table("unparsed_dates").read(), "transactiondate")
    assert sorted(unparsed) == BAD_DATES

    stats = regression_prep.regression_explore(
        spark, odd_dir, workspace.root
    ).toPandas()
    rho = actual[actual.split == "train"].corr(method="spearman", numeric_only=True)
    for pair in stats.query("report == 'spearman'").itertuples():
        assert pair.stat == pytest.approx(rho.loc[tuple(pair.column_name.split(","))])
    assert set(stats.query("report == 'histogram'").groupby("column_name").n.sum()) == {
        train_count
    }


def test_customers_are_trimmed_encoded_split_and_scaled(
    spark, odd_dir, workspace, monkeypatch
):
    prepared = customers.mall_customer_prep(spark, odd_dir, workspace.root)
    actual = prepared.toPandas().sort_values("customer_id")
    inliers = filter_strictly_within_bounds(
        source(odd_dir, "mall_customers"), customers.CUSTOMER_MEASURES
    )
    expected_numeric = inliers.drop(columns="gender").astype(int)
    assert_rows_equal(
        prepared.select(*expected_numeric.columns), to_row_tuples(expected_numeric)
    )
    assert_split_sizes(actual)
    genders = sorted(inliers.gender.dropna().unique())[1:]
    expected_flags = [
        [int(gender == value) for gender in genders] for value in inliers.gender
    ]
    assert list(map(list, actual.gender_flags)) == expected_flags
    for name in customers.CUSTOMER_MEASURES:
        assert_scaled_by_train(actual[name], actual[f"{name}_scaled"], actual.split)

    saved_columns = workspace.table("splits").read().columns
    assert sum(name.startswith("gender_") for name in saved_columns) == len(genders)
    assert not {"gender", "customer_id"} & set(saved_columns)
    assert values(workspace.table("summary/head").read(), "customer_id") == [0, 1, 2]
    monkeypatch.setattr(customers, "read_table", pytest.fail)
    assert_rows_equal(
        customers.mall_customer_prep(spark, odd_dir, workspace.root), rows(prepared)
    )


def test_subscriber_splits_are_stratified_by_churn_and_keep_duplicates(
    spark, odd_dir, workspace
):
    splits = classification_prep.subscriber_churn_splits(spark, odd_dir, workspace.root)
    passthrough_columns = [
        "customer_id",
        "churn",
        *classification_prep.SUBSCRIBER_MEASURES,
    ]
    expected_sql = (
        f"SELECT {', '.join(passthrough_columns)} FROM ({SUBSCRIBER_PREP_SQL})"
    )
    assert_matches_sql(splits.select(passthrough_columns), odd_dir, expected_sql)
    actual = splits.toPandas()
    assert_stratified(actual, "churn")
    for name in classification_prep.SUBSCRIBER_MEASURES:
        assert_scaled_by_train(actual[name], actual[f"{name}_scaled"], actual.split)

    rejected = values(workspace.table("quarantine").read(), "total_charges")
    assert set(rejected) == {"", "  ", "1,200", "1e3", "5."}
    assert len(rejected) + len(actual) == len(source(odd_dir, "subscribers"))
    unknown_answers = workspace.table("unknown_answers").read().drop("n")
    assert rows(unknown_answers) == [("paperless_billing", "yes")]


@pytest.mark.parametrize(
    "job, table, gone, indicator",
    [
        (
            classification_prep.passenger_prep,
            "passengers",
            {"passenger_id", "sex"},
            "sex_b.c",
        ),
        (
            classification_prep.flower_prep,
            "flowers",
            {"measurement_id", "species_id"},
            "species_é",
        ),
        (
            classification_prep.subscriber_prep,
            "subscribers",
            {"customer_id"},
            "gender_NULL",
        ),
    ],
)
def test_saved_tables_have_indicators_but_no_ids(
    spark, odd_dir, workspace, job, table, gone, indicator
):
    count = job(spark, odd_dir, workspace.root).count()
    saved_df = workspace.table(table).read()
    assert not gone & set(saved_df.columns)
    assert saved_df.count() == count > sum(values(saved_df, indicator)) > 0


def test_split_jobs_save_all_rows_and_columns(spark, odd_dir, workspace):
    def run_and_check(job, table: str) -> pd.DataFrame:
        actual = job(spark, odd_dir, workspace.root).toPandas()
        source_pdf = source(odd_dir, table)
        saved_df = workspace.table("splits").read()
        assert sorted(actual.iloc[:, 0]) == sorted(source_pdf.iloc[:, 0])
        assert saved_df.columns == [*source_pdf.columns, "split"]
        return actual

    parcels = run_and_check(features.split_random, "properties_2017")
    assert_split_sizes(parcels)
    assert_split_independent(parcels, parcels.parcelid % 2)
    assert_stratified(
        run_and_check(features.split_stratified, "passengers"), "survived"
    )
    assert rows(workspace.table("single_row_classes").read()) == [(7,)]
    deduplicated = run_and_check(
        features.approx_split, "predictions_2017"
    ).drop_duplicates()
    assert deduplicated.transaction_id.is_unique
    assert_split_independent(deduplicated, deduplicated.transaction_id % 2)


def test_interrupted_merge_stays_readable_and_resumes(
    spark, odd_dir, workspace, monkeypatch
):
    original_upsert = UpsertTable.upsert
    attempted_batches = []

    def fail_on_third_upsert(table, df, batch):
        attempted_batches.append(batch)
        original_upsert(
            table,
            df.where("raise_error('stop')") if len(attempted_batches) == 3 else df,
            batch,
        )

    monkeypatch.setattr(UpsertTable, "upsert", fail_on_third_upsert)
    with pytest.raises(Exception, match="stop"):
        acquisition.latest_transaction_merge(spark, odd_dir, workspace.root)
    table = UpsertTable(
        spark, workspace.path("latest_transactions"), acquisition.merge_revisions
    )
    assert {month.toordinal() for month in values(table.read(), "changed_month")} == {
        *attempted_batches[:2]
    }

    merged = acquisition.latest_transaction_merge(spark, odd_dir, workspace.root)
    assert attempted_batches[3] == attempted_batches[2]
    assert_matches_sql(merged, odd_dir, LATEST_TRANSACTION_MERGE_SQL)
    assert_rows_equal(
        acquisition.latest_transaction_merge(spark, odd_dir, workspace.root),
        rows(merged),
    )


def test_saved_box_plot_points_match_outlier_counts(spark, odd_dir, workspace):
    box_stats = charting.box_stats(spark, odd_dir, workspace.root)
    outlier_counts = box_stats.selectExpr(
        "column_name", "n_below + n_above AS n"
    ).where("n > 0")
    assert_rows_equal(
        workspace.table("points").read().groupBy("column_name").count(),
        rows(outlier_counts),
    )


def test_distance_histograms_count_all_non_null_values(spark, odd_dir, workspace):
    cleaning.upper_outlier_report(spark, odd_dir, workspace.root)
    bins = workspace.table("distance_histograms").read().toPandas()
    non_null_counts = source(odd_dir, "properties_2017").count()
    assert all(
        n == non_null_counts[name]
        for name, n in bins.groupby("column_name").n.sum().items()
    )


def test_cli_saves_job_output(spark, odd_dir, workspace, capsys):
    main(["scatter_summary", "--data", odd_dir, "--out", workspace.root])
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() > 0
    assert [len(edges) for edges in workspace.load_report("bin_edges").values()] == [
        11,
        11,
    ]
