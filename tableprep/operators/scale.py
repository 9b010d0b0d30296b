"""Scalers fitted on one DataFrame, usually the training set, and applied to any. Nulls are kept."""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.expressions import (
    array_sql,
    constant_array,
    constant_sql,
    number,
    number_sql,
)
from tableprep.operators.columns import with_sql
from tableprep.operators.fitted import Fitted
from tableprep.operators.profile import MinMaxByColumn, aggregate_columns, extremes
from tableprep.operators.quantiles import (
    QuantilesByColumn,
    compute_quantiles,
    quartiles,
)

N_QUANTILES = 1000


class LinearScaler(Fitted):
    """Base class for scalers of the form ``(x - centre) / spread``.

    A zero spread is treated as 1. A column that had no values at fit time becomes null.
    """

    @abstractmethod
    def centres_and_spreads(self) -> dict[str, tuple[float | None, float | None]]:
        """Return ``(centre, spread)`` for each column."""

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Scale the fitted columns, in place or into ``<column><suffix>``, without clipping."""
        scaled_exprs = {}
        for name, (centre, spread) in self.centres_and_spreads().items():
            centred_expr = f"{number_sql(name)} - {constant_sql(centre)}"
            scaled_exprs[name + suffix] = (
                f"({centred_expr}) / {constant_sql(spread or 1)}"
            )
        return with_sql(df, scaled_exprs)


@dataclass(frozen=True)
class MinMaxScaler(LinearScaler):
    """Maps each column's fitted minimum to 0 and its maximum to 1."""

    extremes: MinMaxByColumn

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        known_extremes: MinMaxByColumn | None = None,
    ) -> Self:
        """Compute each column's min and max in one scan, skipping those in ``known_extremes``."""
        precomputed = known_extremes or {}
        min_max = precomputed | extremes(
            df, [name for name in columns if name not in precomputed]
        )
        return cls({name: min_max[name] for name in columns})

    def centres_and_spreads(self) -> dict[str, tuple[float | None, float | None]]:
        """Return the minimum and range of each column."""
        return {
            name: (low, None if low is None else high - low)
            for name, (low, high) in self.extremes.items()
        }


@dataclass(frozen=True)
class StandardScaler(LinearScaler):
    """Standardizes each fitted column to mean 0 and population variance 1."""

    means_and_deviations: dict[str, list[float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute each column's mean and standard deviation in one scan.

        Constant columns are detected by comparing min and max, which have no rounding error.
        """
        stats = aggregate_columns(df, columns, "avg", "stddev_pop", "min", "max")
        return cls(
            {
                name: [low, 0.0] if low == high else [mean, stddev]
                for name, (mean, stddev, low, high) in stats.items()
            }
        )

    def centres_and_spreads(self) -> dict[str, tuple[float | None, float | None]]:
        """Return the mean and population standard deviation of each column."""
        return {name: tuple(stats) for name, stats in self.means_and_deviations.items()}


@dataclass(frozen=True)
class RobustScaler(LinearScaler):
    """Scales each column by its interquartile range, which is robust to outliers."""

    quartiles: QuantilesByColumn

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute the exact quartiles of each column."""
        return cls(quartiles(df, columns))

    def centres_and_spreads(self) -> dict[str, tuple[float | None, float | None]]:
        """Return the median and interquartile range of each column."""
        return {
            name: (
                (quantiles[1], quantiles[2] - quantiles[0])
                if quantiles
                else (None, None)
            )
            for name, quantiles in self.quartiles.items()
        }


@dataclass(frozen=True)
class QuantileScaler(Fitted):
    """Maps each column to a uniform distribution on [0, 1] using evenly spaced quantiles.

    The minimum maps to 0 and the maximum to 1. A value equal to several quantiles maps to the
    midpoint of their levels, and values between quantiles are interpolated.
    """

    landmarks: QuantilesByColumn

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        n_quantiles: int = N_QUANTILES,
        rank_error: float = 0.0,
    ) -> Self:
        """Compute ``n_quantiles`` quantiles per column, capped at its number of values.

        The quantiles are exact unless ``rank_error`` is nonzero.
        """
        parts = n_quantiles - 1
        return cls(
            compute_quantiles(
                df, columns, parts, at_most_values=True, rank_error=rank_error
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale the fitted columns. Values outside the fitted range are clipped to 0 or 1."""
        for name, quantiles in self.landmarks.items():
            if quantiles:
                df = _apply_quantile_transform(df, name, quantiles)
            else:
                df = with_sql(df, {name: constant_sql(None)})
        return df


def _knots(quantiles: list[float]) -> dict[str, Column]:
    """Return array literals of the distinct quantiles and the first index of each."""
    first_indices = [
        next(ties)[0] for _, ties in groupby(enumerate(quantiles), key=lambda x: x[1])
    ]
    return {
        "_knots": constant_array([quantiles[j] for j in first_indices], "double"),
        "_firsts": constant_array([*first_indices, len(quantiles)], "int"),
    }


def _apply_quantile_transform(
    df: DataFrame, name: str, quantiles: list[float]
) -> DataFrame:
    max_index = max(len(quantiles) - 1, 1)
    # Binary search using aggregate(). If unrolled into projections, the expression would triple
    # in size per step in any filter that the optimizer pushes down through them.
    step_sizes = array_sql(
        str(1 << bit) for bit in reversed(range(max_index.bit_length()))
    )
    search_step = "(_i, _step) -> if(get(_knots, _i + _step) <= _x, _i + _step, _i)"
    lower_knot_index = F.expr(f"aggregate({step_sizes}, 0, {search_step})")
    scaled_expr = f"""
        CASE WHEN _x <= {constant_sql(quantiles[0])} THEN 0D
             WHEN _x >= {constant_sql(quantiles[-1])} THEN {max_index}
             WHEN _x = _knots[_at] THEN (_firsts[_at] + _firsts[_at + 1] - 1) / 2
             WHEN _x > _knots[_at]
             THEN _firsts[_at + 1] - 1 + (_x - _knots[_at]) / (_knots[_at + 1] - _knots[_at])
        END / {max_index}"""
    return (
        df.withColumns({**_knots(quantiles), "_x": number(name)})
        .withColumn("_at", lower_knot_index)
        .withColumn(name, F.expr(scaled_expr))
        .drop("_knots", "_firsts", "_x", "_at")
    )
