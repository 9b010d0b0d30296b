"""Least-squares regression from moments: one scan supports fits on any subset of the features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tableprep.functions.expressions import (
    column,
    constant_sql,
    tree_reduce_sql,
    number,
    number_sql,
)
from tableprep.operators.cells import unpivot_numeric
from tableprep.operators.columns import require_columns
from tableprep.operators.filters import filter_non_null
from tableprep.operators.fitted import Fitted

# Correlation matrix eigenvalues below this are rounding error and indicate collinear features.
_COLLINEARITY_TOLERANCE = 1e-11
# A fraction of unexplained variance below this is rounding error and indicates a perfect fit.
PERFECT_FIT_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LinearModel(Fitted):
    """Linear model with unscaled coefficients. The intercept is ``None`` if fitted on no rows."""

    coefficients: dict[str, float]
    intercept: float | None

    def prediction(self) -> Column:
        """Return the predicted target, or null if a feature or the intercept is missing."""
        terms = [
            f"{constant_sql(c)} * {number_sql(name)}"
            for name, c in self.coefficients.items()
        ]
        return F.expr(
            f"{constant_sql(self.intercept)} + {tree_reduce_sql('+', terms, '0')}"
        )

    def rmse(self, target: str, condition: Column | None = None) -> Column:
        """Return an RMSE aggregate over all rows, or only those matching ``condition``."""
        residual = number(target) - self.prediction()
        squared = residual * residual
        return F.sqrt(
            F.avg(squared if condition is None else F.when(condition, squared))
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the prediction as ``yhat``."""
        return df.withColumn("yhat", self.prediction())


@dataclass(frozen=True)
class Moments:
    """Means and covariances of the features and target (last index) over ``n`` complete rows."""

    features: list[str]
    n: int
    skipped: int
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str], target: str) -> Self:
        """Compute the moments in one scan. Rows with any missing value count as ``skipped``."""
        return cls.of_parts(df, features, target, F.lit(0), 1)[0]

    @classmethod
    def of_parts(
        cls,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        split_id: Column,
        parts: int,
    ) -> list[Self]:
        """Compute moments per zero-based ``split_id`` in one scan. ``parts`` should be small."""
        require_columns(df, [*features, target])
        exprs = [number_sql(name) for name in [*features, target]]
        aliases = [f"x{i}" for i in range(len(exprs))]
        is_complete = tree_reduce_sql(
            "AND", [f"{expr} IS NOT NULL" for expr in exprs], "true"
        )
        input_df = df.select(*map(F.expr, [*exprs, is_complete]), split_id).toDF(
            *aliases, "ok", "part"
        )
        stats = (
            unpivot_numeric(input_df, aliases, input_df.columns, with_missing=True)
            .withColumn("value", F.expr("if(ok, value, NULL)"))
            .groupBy("part", "column_no")
            .agg(
                F.expr("count(value) AS n"),
                F.expr("count(*) - count(value) AS skipped"),
                F.expr("if(min(value) = max(value), min(value), avg(value)) AS mean"),
                F.expr("min(value) < max(value) AS varies"),
                F.array(*[F.covar_pop("value", x) for x in aliases]).alias(
                    "covariances"
                ),
            )
            .collect()
        )
        stats.sort(key=lambda row: row.column_no)
        return [
            cls._from_rows(features, [r for r in stats if r.part == i])
            for i in range(parts)
        ]

    @classmethod
    def _from_rows(cls, features: Sequence[str], stats: Sequence[Row]) -> Self:
        n, skipped = (stats[0].n, stats[0].skipped) if stats else (0, 0)
        if n == 0:
            dim = len(features) + 1
            return cls(list(features), 0, skipped, np.zeros(dim), np.zeros((dim, dim)))
        is_varying = np.array([row.varies for row in stats])
        covariance = np.array([row.covariances for row in stats]) * np.outer(
            is_varying, is_varying
        )
        if not np.isfinite(covariance).all():
            raise ValueError(
                f"Cannot fit on infinite values in the target or in {list(features)}"
            )
        means = np.array([row.mean for row in stats])
        return cls(list(features), n, skipped, means, (covariance + covariance.T) / 2)

    @classmethod
    def pooled(cls, parts: Sequence[Self]) -> Self:
        """Pool the moments of non-empty splits. Constant columns keep exactly zero variance."""
        n = sum(part.n for part in parts)
        weights = np.array([part.n / n for part in parts])
        offsets = np.array([part.means - parts[0].means for part in parts])
        centered = offsets - weights @ offsets
        within_cov = np.tensordot(weights, [part.covariance for part in parts], axes=1)
        means = parts[0].means + weights @ offsets
        skipped = sum(part.skipped for part in parts)
        return cls(
            parts[0].features,
            n,
            skipped,
            means,
            within_cov + (centered.T * weights) @ centered,
        )

    def r_squared(self, model: LinearModel) -> float:
        """Return the R-squared of any model on these rows, or 0 if the target is constant."""
        weights = np.array(
            [*(-model.coefficients.get(name, 0) for name in self.features), 1]
        )
        mse = (
            weights @ self.covariance @ weights
            + (weights @ self.means - model.intercept) ** 2
        )
        return (
            float(1 - mse / self.covariance[-1, -1]) if self.covariance[-1, -1] else 0.0
        )

    @property
    def target_mean(self) -> float | None:
        """The target mean (the baseline prediction), or ``None`` if there are no rows."""
        return float(self.means[-1]) if self.n else None

    def varying_features(self) -> list[str]:
        """Return the features with non-zero variance."""
        return [
            name for i, name in enumerate(self.features) if self.covariance[i, i] > 0
        ]

    def correlations(self) -> dict[str, float]:
        """Return each feature's Pearson correlation with the target, or 0 if either is constant."""
        stddevs = np.sqrt(np.diag(self.covariance))
        scales = stddevs[:-1] * stddevs[-1]
        return {
            name: float(np.clip(covariance / scale, -1, 1)) if scale else 0.0
            for name, covariance, scale in zip(
                self.features, self.covariance[-1], scales
            )
        }

    def solve(self, features: Sequence[str] | None = None) -> LinearModel:
        """Fit ordinary least squares with an intercept on ``features`` (default: all).

        If the solution is not unique, return the minimum-norm coefficients.
        """
        features = self.features if features is None else features
        varying = [name for name in self.varying_features() if name in features]
        idx = [self.features.index(name) for name in varying]
        slopes = _min_norm_solution(
            self.covariance[np.ix_(idx, idx)], self.covariance[idx, -1]
        )
        coefficients = dict.fromkeys(features, 0.0) | dict(
            zip(varying, slopes.tolist())
        )
        intercept = float(self.means[-1] - slopes @ self.means[idx]) if self.n else None
        return LinearModel(coefficients, intercept)


def _min_norm_solution(covariance: np.ndarray, target_cov: np.ndarray) -> np.ndarray:
    """Solve the normal equations, standardized so feature scale isn't mistaken for collinearity."""
    stddevs = np.sqrt(np.diag(covariance))
    eigvals, eigvecs = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    is_nonzero = eigvals > _COLLINEARITY_TOLERANCE
    components = eigvecs[:, is_nonzero].T @ (target_cov / stddevs) / eigvals[is_nonzero]
    slopes = eigvecs[:, is_nonzero] @ components / stddevs
    null_basis, _ = np.linalg.qr(eigvecs[:, ~is_nonzero] / stddevs[:, None])
    return slopes - null_basis @ (null_basis.T @ slopes)


def fit_line_per_group(
    df: DataFrame, feature: str, target: str, by: Sequence[str]
) -> DataFrame:
    """Fit a simple linear regression per group, with its RMSE and that of the group-mean baseline.

    Groups with fewer than three rows or a constant feature get a null fit. This is a single
    aggregation with map-side combine, so no group's rows are ever gathered in one task.
    """
    group_cols = [column(name) for name in by]
    points_df = filter_non_null(df, [*by, feature, target]).select(
        *group_cols, number(feature).alias("_x"), number(target).alias("_y")
    )
    moments_df = points_df.groupBy(*group_cols).agg(
        F.expr("count(*) AS n"),
        F.expr("avg(_x) AS mean_x"),
        F.expr("avg(_y) AS mean_y"),
        F.expr("if(count(*) >= 3 AND min(_x) < max(_x), var_pop(_x), NULL) AS var_x"),
        F.expr("if(min(_y) < max(_y), var_pop(_y), 0) AS var_y"),
        F.expr("if(min(_y) < max(_y), covar_pop(_x, _y), 0) AS covariance"),
    )
    fits_df = moments_df.selectExpr(
        "*",
        "try_divide(covariance, var_x) AS slope",
        "var_y - slope * covariance AS mse",
    )
    return fits_df.select(
        *group_cols,
        "n",
        "slope",
        F.expr("mean_y - slope * mean_x AS intercept"),
        F.expr(
            f"sqrt(if(mse < {PERFECT_FIT_TOLERANCE} * var_y, 0, mse)) AS model_rmse"
        ),
        F.expr("sqrt(var_y) AS baseline_rmse"),
    )
