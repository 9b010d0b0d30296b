"""Tests that approximate statistics stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from tableprep.operators import sketches
from tableprep.plans import charting, cleaning, features, profiling
from tests.support import assert_rows_equal, rows, source

RANK_ERROR = 0.005


@pytest.fixture(params=["odd_dir", "data_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def properties(folder) -> pd.DataFrame:
    return source(folder, "properties_2017")


def assert_near_quantile(
    estimate: float, column: pd.Series, probability: float
) -> None:
    non_null = column.dropna().astype(float)
    lower_bound = non_null.quantile(probability - RANK_ERROR, "lower")
    assert (
        lower_bound <= estimate <= non_null.quantile(probability + RANK_ERROR, "higher")
    )


def test_approx_describe_matches_pandas(spark, folder, properties):
    for name, n, mean, low, *quartiles, high in rows(
        profiling.approx_describe(spark, folder)
    ):
        column = properties[name]
        assert n == column.count()
        if n == 0:
            assert {mean, low, high, *quartiles} == {None}
            continue
        assert (mean, low, high) == pytest.approx(
            (column.mean(), column.min(), column.max())
        )
        for estimate, probability in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_near_quantile(estimate, column, probability)


def test_approx_distinct_counts_within_tolerance(spark, folder, properties):
    result = rows(profiling.approx_distinct_counts(spark, folder))
    assert sorted(name for name, *_ in result) == sorted(properties)
    for name, estimate, role in result:
        exact = properties[name].nunique()
        assert abs(estimate - exact) <= 0.05 * exact
        assert (role == "numeric") == (exact >= 10 and properties[name].dtype != object)


def test_approx_frequent_values_within_tolerance(spark, folder, properties):
    result = profiling.approx_frequent_values(spark, folder).toPandas()
    for name in (name for name in properties if "id" in name):
        counts = properties[name].value_counts()
        estimates = result[result.column_name == name]
        total = counts.sum()
        assert set(counts.index[counts >= 0.01 * total]) <= set(estimates.code_value)
        for row in estimates.itertuples():
            assert row.n == total
            assert abs(row.count_estimate - counts[row.code_value]) <= 0.0025 * total
            assert counts[row.code_value] >= 0.005 * total


def test_sketches_stay_accurate_on_sorted_input_far_above_capacity(spark):
    size = 1_000_000
    code_expr = "if(id < 10000 OR id >= 995100, id DIV 500000, id) AS code"
    df = spark.range(size).selectExpr("id", code_expr)
    _, _, _, *quantiles = sketches.estimate_description(df.select("id")).first()
    np.testing.assert_allclose(
        quantiles, np.linspace(0, size - 1, 5), atol=0.002 * size
    )
    assert (quantiles[0], quantiles[-1]) == (0, size - 1)
    assert dict(rows(sketches.estimate_distinct(df)))["id"] == pytest.approx(
        size, rel=0.03
    )
    frequent_items = rows(sketches.estimate_frequent_items(df, df.columns))
    assert frequent_items == [("code", 0, pytest.approx(10_000, abs=2500), size)]


def test_outlier_removal_is_exact_given_estimated_quartiles(spark, folder, properties):
    result = cleaning.approx_remove_outliers(spark, folder).toPandas()
    inliers = properties
    for prefix, name in (("value", "taxvaluedollarcnt"), ("tax", "taxamount")):
        (q1,), (q3,) = result[f"{prefix}_q1"].unique(), result[f"{prefix}_q3"].unique()
        assert_near_quantile(q1, properties[name], 0.25)
        assert_near_quantile(q3, properties[name], 0.75)
        inliers = inliers[
            inliers[name].between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1), "neither")
        ]
    assert sorted(result.parcelid) == sorted(inliers.parcelid)


def test_approx_spearman_within_tolerance(spark, folder, properties):
    exact = properties[profiling.BROADLY_CORRELATED].corr(method="spearman")
    result = rows(profiling.approx_spearman(spark, folder))
    assert len(result) == 91
    for a, b, n, rho in result:
        assert (n, rho) == (
            len(properties[[a, b]].dropna()),
            pytest.approx(exact[a][b], abs=0.02),
        )


def test_approx_quantile_scaling_is_uniform(spark, folder):
    result = features.approx_scale_quantile(spark, folder).toPandas()
    assert len(result) == len(source(folder, "predictions_2017"))
    assert result.scaled.isna().equals(result.logerror.isna())
    non_null = result.dropna().sort_values("logerror")
    assert non_null.scaled.is_monotonic_increasing
    assert (non_null.scaled.iloc[0], non_null.scaled.iloc[-1]) == (0, 1)
    lower_bound = (non_null.logerror.rank(method="min") - 2) / len(
        non_null
    ) - RANK_ERROR
    upper_bound = (non_null.logerror.rank(method="max") + 1) / len(
        non_null
    ) + RANK_ERROR
    assert non_null.scaled.between(lower_bound, upper_bound).all()


def test_bootstrap_intervals_approach_normal_intervals_for_large_categories(
    spark, folder
):
    bootstrap_df = charting.target_bootstrap_interval(spark, folder)
    normal_df = charting.target_by_category(spark, folder)
    assert_rows_equal(
        bootstrap_df.drop("ci_low", "ci_high"),
        rows(normal_df.drop("ci_low", "ci_high")),
    )
    merged = bootstrap_df.toPandas().merge(
        normal_df.toPandas(), on=["column_name", "category", "n"]
    )
    width_ratio = merged.query("n >= 100").eval(
        "(ci_high_x - ci_low_x) / (ci_high_y - ci_low_y)"
    )
    assert len(width_ratio) > 0
    assert width_ratio.between(0.85, 1.15).all()
