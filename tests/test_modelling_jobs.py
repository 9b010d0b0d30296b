"""Tests that the modelling jobs match a NumPy least-squares reference implementation."""

import numpy as np
import pandas as pd
import pytest

from tableprep.plans import evaluation, model_selection, modelling
from tableprep.plans.housing import ASSESSED_VALUE
from tableprep.plans.modelling import FEATURES
from tests.split_rules import assert_split_sizes
from tests.support import assert_rows_equal, rows, run_sql, source


@pytest.fixture(params=["odd_dir", "data_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def properties(folder) -> pd.DataFrame:
    sold_expr = "(parcelid IN (SELECT parcelid FROM predictions_2017)) IS TRUE AS sold"
    columns = ", ".join(["parcelid", *FEATURES, f"{ASSESSED_VALUE} AS y", sold_expr])
    query = f"SELECT {columns} FROM properties_2017"
    return run_sql(folder, query).df().set_index("parcelid").sort_index()


def fit_least_squares(
    train: pd.DataFrame, features: list[str]
) -> tuple[pd.Series, float]:
    x, y = train[features], train.y
    coefficients = np.linalg.lstsq((x - x.mean()) / x.std(), y - y.mean())[0] / x.std()
    return coefficients, y.mean() - x.mean() @ coefficients


def predict(pdf: pd.DataFrame, coefficients: pd.Series, intercept: float) -> pd.Series:
    return pdf[coefficients.index] @ coefficients + intercept


def rmse(errors: pd.Series) -> float:
    return float(np.sqrt((errors**2).mean()))


def f_tail_probability(score: float, dof: int) -> float:
    """Return the upper-tail probability of F(1, dof) by integrating Student's t density over an angle."""

    def integrate_from(start: float) -> float:
        angles = np.linspace(start, np.pi / 2, 2_000_001)
        return np.trapezoid(np.cos(angles) ** (dof - 1), angles)

    return integrate_from(np.arctan(np.sqrt(score / dof))) / integrate_from(0)


def test_f_test(spark, folder, properties, workspace):
    complete = properties.dropna()
    r = complete[FEATURES].corrwith(complete.y)
    scores = (len(complete) - 2) * r**2 / (1 - r**2)
    best_features = [name for name in FEATURES if name in scores.nlargest(3)]
    for name, n, score, p, selected in rows(
        modelling.select_k_best(spark, folder, workspace.root)
    ):
        assert (n, score, selected) == (
            len(complete),
            pytest.approx(scores[name]),
            name in best_features,
        )
        assert p == pytest.approx(
            f_tail_probability(score, n - 2), rel=1e-5, abs=1e-300
        )
    assert workspace.load_report("selection") == {"features": best_features}
    excluded_count = workspace.load_report("rows")["left_out_for_missing_values"]
    assert excluded_count == len(properties) - len(complete)


def test_linear_fit(spark, folder, properties):
    complete = properties.dropna()
    coefficients, intercept = fit_least_squares(complete, FEATURES)
    train_rmse = rmse(complete.y - predict(complete, coefficients, intercept))
    terms = [*coefficients.items(), ("intercept", float(intercept))]
    expected = [(term, value, len(complete), train_rmse) for term, value in terms]
    assert_rows_equal(modelling.fit_linear(spark, folder), expected)


def test_recursive_feature_elimination(spark, folder, properties):
    remaining, expected = list(FEATURES), []
    for rank in range(6, 1, -1):
        weakest = fit_least_squares(properties.dropna(), remaining)[0].abs().idxmin()
        remaining.remove(weakest)
        expected.append((weakest, rank, False))
    expected += [(name, 1, True) for name in remaining]
    assert_rows_equal(modelling.eliminate_features(spark, folder), expected)


def test_elimination_path(spark, folder, properties):
    scaled = properties.dropna().copy()
    train_min = scaled[scaled.sold][FEATURES].min()
    train_max = scaled[scaled.sold][FEATURES].max()
    scaled[FEATURES] = (scaled[FEATURES] - train_min) / (train_max - train_min)
    remaining, expected = list(FEATURES), []
    while remaining:
        coefficients, intercept = fit_least_squares(scaled[scaled.sold], remaining)
        errors = scaled.y - predict(scaled, coefficients, intercept)
        weakest = coefficients.abs().idxmin()
        metrics = rmse(errors[scaled.sold]), rmse(errors[~scaled.sold])
        expected.append((len(remaining), ",".join(remaining), weakest, *metrics))
        remaining.remove(weakest)
    assert_rows_equal(modelling.elimination_path(spark, folder), expected)


def test_holdout_model_beats_train_mean_baseline_on_test_split(
    spark, folder, properties, workspace
):
    result = modelling.value_model_holdout(spark, folder, workspace.root)
    actual = result.toPandas().set_index("parcelid").sort_index()
    complete = properties.dropna()
    assert_split_sizes(actual)
    train = complete[actual.split == "train"]
    top_correlations = train[FEATURES].corrwith(train.y).abs().nlargest(3)
    best_features = [name for name in FEATURES if name in top_correlations]
    assert set(actual.features) == {",".join(best_features)}
    assert list(workspace.load_fit("model").coefficients) == best_features
    np.testing.assert_allclose(
        actual.yhat, predict(complete, *fit_least_squares(train, best_features))
    )
    np.testing.assert_allclose(actual.baseline, train.y.mean())

    test = actual[actual.split == "test"]
    rmse_row = (
        workspace.table("errors")
        .read()
        .where("split = 'test' AND metric = 'RMSE'")
        .first()
    )
    assert rmse_row.model_metrics == pytest.approx(rmse(test.y - test.yhat))
    assert rmse_row.baseline_metrics == pytest.approx(rmse(test.y - test.baseline))
    assert rmse_row.better_overall


def test_all_properties_are_scored_with_saved_model(
    spark, folder, properties, workspace, monkeypatch
):
    scored = modelling.score_all_properties(spark, folder, workspace.root)
    actual = scored.toPandas().set_index("parcelid").sort_index()
    train_mask = properties.sold & properties.y.notna()
    imputed = properties.fillna(properties[train_mask][FEATURES].median())
    assert actual.in_fit.equals(train_mask)
    expected = predict(imputed, *fit_least_squares(imputed[train_mask], FEATURES))
    np.testing.assert_allclose(actual.yhat, expected)
    monkeypatch.setattr(modelling, "fit_value_model", pytest.fail)
    assert_rows_equal(
        modelling.score_all_properties(spark, folder, workspace.root), rows(scored)
    )


def test_evaluation_reports_excluded_rows(spark, odd_dir, workspace):
    evaluation.regression_errors(spark, odd_dir, workspace.root)
    incomplete = (
        source(odd_dir, "model_scores")[["model_name", "y", "yhat"]].isna().any(axis=1)
    )
    assert sum(workspace.load_report("rows_left_out").values()) == incomplete.sum()


def test_forward_selection_matches_refitting_every_fold(
    spark, folder, properties, workspace
):
    complete = properties.dropna()
    selected = []
    expected = []
    folds = [
        complete.loc[keys] for keys in np.array_split(complete.index.to_numpy(), 5)
    ]

    def r_squared(fold: pd.DataFrame, features: list[str]) -> float:
        errors = fold.y - predict(
            fold, *fit_least_squares(complete.drop(fold.index), features)
        )
        return 1 - (errors**2).mean() / fold.y.var(ddof=0)

    for round_no in (1, 2, 3):
        candidates = [name for name in FEATURES if name not in selected]
        scores = {
            n: float(np.mean([r_squared(f, [*selected, n]) for f in folds]))
            for n in candidates
        }
        selected.append(max(scores, key=scores.get))
        expected += [
            (round_no, n, len(complete), scores[n], n == selected[-1])
            for n in candidates
        ]
    assert_rows_equal(
        modelling.forward_select_features(spark, folder, workspace.root), expected
    )
    assert workspace.load_report("selection") == {"features": selected}
    excluded_count = workspace.load_report("rows")["left_out_for_missing_values"]
    assert excluded_count == len(properties) - len(complete)


def test_best_candidate_model_is_evaluated_on_test_split_and_saved(
    spark, odd_dir, workspace, monkeypatch
):
    result = model_selection.property_model_selection(spark, odd_dir, workspace.root)
    actual = result.toPandas().set_index("parcelid").sort_index()
    splits = workspace.table("splits").read()
    raw = (
        splits.toPandas()
        .set_index("parcelid")
        .sort_index()
        .rename(columns={ASSESSED_VALUE: "y"})
    )
    assert actual[["split", "y"]].equals(raw[["split", "y"]])
    complete = raw.dropna(subset=[*FEATURES, "y"])
    train = complete[complete.split == "train"]

    ranges = (train[FEATURES].max() - train[FEATURES].min()).where(
        raw[FEATURES].nunique() >= 5, 1
    )
    ranges[["latitude", "longitude", "yearbuilt"]] = 1
    remaining = list(FEATURES)
    while len(remaining) > 3:
        remaining.remove(
            (fit_least_squares(train, remaining)[0] * ranges).abs().idxmin()
        )
    best_features = train[FEATURES].corrwith(train.y).abs().nlargest(3).index
    errors = {}
    candidates = {
        "k_best": [name for name in FEATURES if name in best_features],
        "elimination": remaining,
    }
    for model, features in candidates.items():
        yhat = predict(complete, *fit_least_squares(train, features))
        assert set(actual[f"{model}_features"]) == {",".join(features)}
        np.testing.assert_allclose(
            actual[f"{model}_yhat"], yhat.reindex(actual.index), rtol=1e-7
        )
        errors[model] = (complete.y - yhat).groupby(complete.split).agg(rmse)
    best_model = min(errors, key=lambda model: errors[model]["validate"])
    assert set(actual.chosen) == {best_model}

    metrics_df = (
        workspace.table("errors").read().union(workspace.table("test_errors").read())
    )
    rmse_rows = [(model, *entry) for model in errors for entry in errors[model].items()]
    expected = [row for row in rmse_rows if row[1] != "test" or row[0] == best_model]
    assert_rows_equal(
        metrics_df.where("metric = 'RMSE'").select("model", "split", "model_metrics"),
        expected,
    )
    predictions = dict(
        rows(workspace.load_fit("model").transform(splits).select("parcelid", "yhat"))
    )
    expected_yhat = actual[f"{best_model}_yhat"].dropna()
    assert [predictions[parcel] for parcel in expected_yhat.index] == pytest.approx(
        list(expected_yhat)
    )
    monkeypatch.setattr(model_selection, "prepare", pytest.fail)
    rerun_result = model_selection.property_model_selection(
        spark, odd_dir, workspace.root
    )
    assert_rows_equal(rerun_result, rows(result))
