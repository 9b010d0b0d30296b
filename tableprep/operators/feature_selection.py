"""Feature ranking and selection from precomputed ``Moments``, without rescanning the data."""

import sys
from collections.abc import Mapping, Sequence
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tableprep.operators.linear import PERFECT_FIT_TOLERANCE, LinearModel, Moments
from tableprep.session import create_small_df

# Scores within this relative tolerance differ only by rounding error and are treated as tied.
_TIE_TOLERANCE = 1e-10
_MIN_P_VALUE = 1e-300


def _weakest_feature(scores: Mapping[str, float]) -> str:
    """Return the feature with the smallest absolute score, or the first one if several tie."""
    min_score = min(map(abs, scores.values()))
    return next(
        name
        for name, score in scores.items()
        if abs(score) <= min_score * (1 + _TIE_TOLERANCE)
    )


def select_top_k(scores: Mapping[str, float], k: int) -> list[str]:
    """Return the top ``k`` features by absolute score, in input order; ties favour later ones."""
    remaining = dict(scores)
    while len(remaining) > k:
        del remaining[_weakest_feature(remaining)]
    return list(remaining)


def f_scores(moments: Moments) -> dict[str, float]:
    """Compute each feature's univariate F statistic against the target.

    A perfect correlation scores the largest double. With fewer than three rows, all scores are 0.
    """

    def f_statistic(r: float) -> float:
        unexplained_variance = 1 - r * r
        if unexplained_variance < PERFECT_FIT_TOLERANCE:
            return sys.float_info.max
        return (moments.n - 2) * r * r / unexplained_variance

    return {
        name: f_statistic(r) if moments.n > 2 else 0.0
        for name, r in moments.correlations().items()
    }


def f_test_report(spark: SparkSession, moments: Moments, k: int) -> DataFrame:
    """Return each feature's F score, its p-value, and whether it is in the top ``k``."""
    scores = f_scores(moments)
    selected = select_top_k(scores, k)
    scores_df = create_small_df(
        spark,
        [(name, moments.n, score, name in selected) for name, score in scores.items()],
        "feature string, n bigint, f double, selected boolean",
    )
    # Upper tail of F(1, n - 2), using the regularized incomplete beta function bundled with Spark.
    p_value_sql = f"""
        CASE WHEN f = 0 THEN 1D WHEN f = {sys.float_info.max!r} THEN 0D
        ELSE double(reflect('org.apache.commons.math3.special.Beta', 'regularizedBeta',
                            (n - 2) / (n - 2 + f), (n - 2) / 2D, 0.5D)) END"""
    return scores_df.selectExpr("*", f"{p_value_sql} AS p").selectExpr(
        "feature",
        "n",
        "f AS statistical_f_values",
        f"if(p < {_MIN_P_VALUE}, 0D, p) AS p_values",
        "selected",
    )


class EliminationStep(NamedTuple):
    """The model fitted on the remaining features, and the feature to eliminate next."""

    model: LinearModel
    weakest: str


def eliminate(moments: Moments) -> list[EliminationStep]:
    """Run recursive feature elimination (RFE) until no features remain.

    Each step refits the model and drops the feature with the smallest absolute coefficient.
    Coefficients are in the features' own units; scale the features first to make them comparable.
    """
    remaining, steps = list(moments.features), []
    while remaining:
        model = moments.solve(remaining)
        steps.append(EliminationStep(model, _weakest_feature(model.coefficients)))
        remaining.remove(steps[-1].weakest)
    return steps


def elimination_ranks(moments: Moments, keep: int) -> dict[str, int]:
    """Return RFE ranks: 1 for the ``keep`` selected features, 2 for the last eliminated, etc."""
    ranks = {
        step.weakest: max(len(step.model.coefficients) - keep + 1, 1)
        for step in eliminate(moments)
    }
    return {name: ranks[name] for name in moments.features}


def elimination_report(spark: SparkSession, ranks: Mapping[str, int]) -> DataFrame:
    """Convert the output of ``elimination_ranks`` to a DataFrame with a ``selected`` flag."""
    rows = [(name, rank, rank == 1) for name, rank in ranks.items()]
    return create_small_df(
        spark, rows, "feature string, feature_ranking int, selected boolean"
    )


def cross_validated_r2(folds: Sequence[Moments], features: Sequence[str]) -> float:
    """Return the mean held-out R squared, fitting ``features`` on all other folds each time."""
    train_moments = [
        Moments.pooled([*folds[:i], *folds[i + 1 :]]) for i in range(len(folds))
    ]
    return fmean(
        fold.r_squared(train.solve(features))
        for fold, train in zip(folds, train_moments)
    )


class ForwardStep(NamedTuple):
    """Each candidate's score when added to the selected features, and the candidate chosen."""

    scores: dict[str, float]
    added: str


def select_forward(folds: Sequence[Moments], n_features: int) -> list[ForwardStep]:
    """Forward-select ``n_features`` features by ``cross_validated_r2``; ties favour earlier ones."""
    remaining, steps = list(folds[0].features), []
    while remaining and len(steps) < n_features:
        selected = [step.added for step in steps]
        scores = {
            name: cross_validated_r2(folds, [*selected, name]) for name in remaining
        }
        best_score = max(scores.values())
        best_features = (
            name
            for name in remaining
            if best_score - scores[name] <= PERFECT_FIT_TOLERANCE * max(-best_score, 1)
        )
        steps.append(ForwardStep(scores, next(best_features)))
        remaining.remove(steps[-1].added)
    return steps
