"""Tests for least squares, feature ranking and error metrics on tables with known results."""

import sys

import numpy as np
import pytest

from tableprep.operators import evaluate
from tableprep.operators.feature_selection import (
    elimination_ranks,
    f_test_report,
    select_top_k,
)
from tableprep.operators.linear import Moments, fit_line_per_group
from tests.support import NAN, assert_rows_equal, make_double_df, rows, values

RNG = np.random.default_rng(4)
A, B = RNG.normal(size=(2, 200))


def compute_moments(spark, y, **features) -> Moments:
    return Moments.of(make_double_df(spark, y=y, **features), list(features), "y")


def test_fit_is_numerically_stable_across_feature_scales_and_offsets(spark):
    moments = compute_moments(
        spark, 2 * A - B + 5, huge=3e7 + 1e5 * A, tiny=1e-6 * B, same=[0.1] * 200
    )
    model = moments.solve()
    assert model.coefficients == pytest.approx(
        {"huge": 2e-5, "tiny": -1e6, "same": 0}, rel=1e-9
    )
    assert model.intercept == pytest.approx(5 - 600)


def test_collinear_features_get_minimum_norm_solution(spark):
    features = {"a": A, "tenfold": 10 * A, "b": B, "sum": A + B}
    y = 3 * A + B + np.sin(np.arange(200))
    centred = np.column_stack([x - x.mean() for x in features.values()])
    expected = np.linalg.lstsq(centred, y - y.mean(), rcond=1e-10)[0]
    actual = compute_moments(spark, y, **features).solve().coefficients
    np.testing.assert_allclose(list(actual.values()), expected, rtol=1e-8)


def test_incomplete_rows_are_skipped_and_counted(spark):
    moments = compute_moments(spark, [1, None, 3], x=[NAN, 2, None])
    assert (moments.n, moments.skipped, moments.target_mean) == (0, 3, None)
    assert values(moments.solve().transform(make_double_df(spark, x=[1])), "yhat") == [
        None
    ]


def test_f_scores_and_p_values(spark):
    y = [1, 3, 2, 4]
    moments = compute_moments(
        spark, y, x=[1, 2, 3, 4], perfect=[0.3 * v for v in y], same=[7] * 4
    )
    assert_rows_equal(
        f_test_report(spark, moments, k=2),
        [
            ("x", 4, 32 / 9, 0.2, True),
            ("perfect", 4, sys.float_info.max, 0.0, True),
            ("same", 4, 0.0, 1.0, False),
        ],
    )


def test_f_test_is_not_significant_with_only_two_rows(spark):
    report = f_test_report(
        spark, compute_moments(spark, [1, 2], a=[1, 2], b=[3, 5]), k=1
    )
    assert rows(report) == [("a", 2, 0, 1, False), ("b", 2, 0, 1, True)]


def test_ties_keep_the_later_feature(spark):
    assert select_top_k({"a": -2, "b": 1, "c": 1 - 1e-15, "d": 0}, 2) == ["a", "c"]
    moments = compute_moments(spark, 4 * A + B, first=A, twin=A, weak=B)
    assert elimination_ranks(moments, keep=1) == {"first": 2, "twin": 1, "weak": 3}


def test_small_and_zero_variance_groups_get_null_coefficients(spark):
    df = make_double_df(
        spark,
        g=[1, 1, 1, 2, 2, 3, 3, 3],
        x=[1, 2, 3, 1, 2, 5, 5, 5],
        y=[3, 5, 7, 0, 2, 4, 4, 4],
    )
    assert_rows_equal(
        fit_line_per_group(df, "x", "y", ["g"]),
        [
            (1.0, 3, 2.0, 1.0, 0.0, (8 / 3) ** 0.5),
            (2.0, 2, None, None, None, 1.0),
            (3.0, 3, None, None, None, 0.0),
        ],
    )


def test_perfect_fit_has_zero_rmse(spark):
    df = make_double_df(
        spark, g=[1] * 3, x=[2000, 2000, 5000], y=[500_000, 500_000, 900_000]
    )
    assert values(
        fit_line_per_group(df.coalesce(1), "x", "y", ["g"]), "model_rmse"
    ) == [0]


def test_error_metrics(spark):
    df = make_double_df(spark, y=[1, 2, 3, NAN], yhat=[1, 2, 4, 9])
    metrics = evaluate.error_metrics(evaluate.error_totals(df)).select(
        "metric", "model_metrics"
    )
    expected = {"SSE": 1, "ESS": 5, "TSS": 6, "MSE": 1 / 3, "RMSE": 3**-0.5}
    assert dict(rows(metrics)) == pytest.approx(expected)
    baseline = values(evaluate.baseline_metrics(df, "y"), "baseline_metrics")
    assert baseline == pytest.approx([2, 2 / 3, (2 / 3) ** 0.5])
    assert values(
        evaluate.error_totals(df, baseline=0), "baseline_sse"
    ) == pytest.approx([14])


def test_mean_prediction_never_beats_baseline(spark):
    groups = np.arange(200) % 40
    means = [A[groups == group].mean() for group in groups]
    totals = evaluate.error_totals(
        make_double_df(spark, g=groups, y=A, yhat=means), by=["g"]
    )
    comparison = evaluate.compare_to_baseline(totals, ["g"])
    assert set(rows(comparison.select("better", "better_overall"))) == {(False, False)}


def test_infinite_target_fails_fit_and_does_not_beat_baseline(spark):
    df = make_double_df(spark, y=[1, np.inf, 3], yhat=[1, 2, 3])
    with pytest.raises(ValueError, match="infinite"):
        Moments.of(df, ["yhat"], "y")
    assert values(evaluate.with_rmse_verdict(evaluate.error_totals(df)), "better") == [
        False
    ]
