"""Exploratory chart data: bar charts for categorical columns, binned counts for continuous ones."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tableprep.operators.cells import with_column_names
from tableprep.operators.charts import category_bars, histogram, scatter_grid
from tableprep.operators.columns import numeric_columns, scalar_columns
from tableprep.operators.correlation import spearman
from tableprep.operators.filters import filter_non_null
from tableprep.operators.ordering import index_distinct_values
from tableprep.operators.profile import (
    ColumnStats,
    find_continuous_columns,
    compute_column_stats,
)
from tableprep.session import checkpoint, run_concurrently


class ColumnRoles(NamedTuple):
    """Column names by role. String and low-cardinality numeric columns are categorical."""

    categorical: list[str]
    numeric: list[str]


def classify_columns(
    df: DataFrame,
    min_distinct: int,
    exclude: Sequence[str] = (),
    at_least: Mapping[str, int] | None = None,
    counted: Collection[str] = (),
) -> ColumnRoles:
    """Classify scalar columns as categorical or numeric.

    A numeric column needs at least ``min_distinct`` distinct values, or it counts as categorical.
    ``at_least`` and ``counted`` avoid extra scans, as in ``find_continuous_columns``.
    """
    columns = scalar_columns(df, exclude)
    numeric = find_continuous_columns(df, min_distinct, columns, at_least, counted)
    return ColumnRoles([name for name in columns if name not in numeric], numeric)


def _ordered_bars(
    df: DataFrame, columns: Sequence[str], target: str | None
) -> DataFrame:
    bars_df = category_bars(df, columns, target)
    indexed_df = index_distinct_values(
        bars_df, ["num_value", "long_value", "text_value"], "slot"
    )
    return with_column_names(indexed_df, columns)


def _roles_and_bars(
    df: DataFrame,
    target: str,
    min_distinct: int,
    column_stats: Mapping[str, ColumnStats],
) -> tuple[ColumnRoles, DataFrame]:
    """Compute bars for candidate categorical columns, then classify them by their bar count."""
    distinct_lower_bounds = {
        name: column_stats[name].distinct_at_least for name in numeric_columns(df)
    }
    candidates = scalar_columns(
        df, [name for name, n in distinct_lower_bounds.items() if n >= min_distinct]
    )
    bars_df = checkpoint(_ordered_bars(df, candidates, target))
    distinct_lower_bounds |= dict(bars_df.groupBy("column_name").count().collect())
    roles = classify_columns(
        df, min_distinct, at_least=distinct_lower_bounds, counted=candidates
    )
    return roles, bars_df.filter(bars_df["column_name"].isin(roles.categorical))


def _univariate_table(bars_df: DataFrame, bins_df: DataFrame) -> DataFrame:
    categorical_df = bars_df.selectExpr(
        "column_name",
        "'categorical' AS column_role",
        "slot",
        "text_value",
        "num_value",
        "n",
    )
    numeric_df = bins_df.selectExpr(
        "column_name",
        "'numeric' AS column_role",
        "bin AS slot",
        "lower_edge AS num_value",
        "n",
        "lower_edge",
        "upper_edge",
    )
    return categorical_df.unionByName(numeric_df, allowMissingColumns=True)


def _bivariate_table(bars_df: DataFrame, grid_df: DataFrame) -> DataFrame:
    categorical_df = bars_df.selectExpr(
        "column_name",
        "'categorical' AS column_role",
        "slot AS x_slot",
        "0 AS y_slot",
        "* EXCEPT (column_name, slot, long_value)",
    )
    numeric_df = grid_df.selectExpr("'numeric' AS column_role", "*").withColumnsRenamed(
        {"x_bin": "x_slot", "y_bin": "y_slot"}
    )
    return categorical_df.unionByName(numeric_df, allowMissingColumns=True)


def univariate_profile(
    df: DataFrame, min_distinct: int = 5, exclude: Sequence[str] = ()
) -> DataFrame:
    """Compute value counts for categorical columns and histograms for numeric columns.

    ``slot`` is the axis position: the value's index in ascending order, or the bin index.
    """
    roles = classify_columns(df, min_distinct, exclude)
    bars_df, bins_df = run_concurrently(
        df.sparkSession,
        lambda: _ordered_bars(df, roles.categorical, None),
        lambda: histogram(df, roles.numeric),
    )
    return _univariate_table(bars_df, bins_df)


def bivariate_profile(
    df: DataFrame, target: str, min_distinct: int = 10, exclude: Sequence[str] = ()
) -> DataFrame:
    """Compute the target mean per category, and a 2D histogram for each numeric column."""
    roles = classify_columns(df, min_distinct, [*exclude, target])
    bars_df, grid = run_concurrently(
        df.sparkSession,
        lambda: _ordered_bars(filter_non_null(df, [target]), roles.categorical, target),
        lambda: scatter_grid(df, roles.numeric, target),
    )
    return _bivariate_table(bars_df, grid.cells)


@dataclass(frozen=True)
class Exploration:
    """The column roles and aggregates needed to plot a table's charts."""

    roles: ColumnRoles
    univariate: DataFrame
    bivariate: DataFrame
    correlations: DataFrame

    def figures(self) -> DataFrame:
        """Return all chart data in long format: ``report, column_name, x_index, y_index, n, stat``."""
        bivariate_df = self.bivariate.selectExpr(
            "if(column_role = 'categorical', 'category', 'scatter') AS report",
            "column_name",
            "x_slot AS x_index",
            "y_slot AS y_index",
            "n",
            "if(column_role = 'categorical', mean_target, NULL) AS stat",
        )
        histograms_df = self.univariate.filter("column_role = 'numeric'").selectExpr(
            "'histogram'", "column_name", "slot", "0", "n", "NULL"
        )
        pair_name_sql = (
            "least(column_a, column_b) || ',' || greatest(column_a, column_b)"
        )
        correlations_df = self.correlations.selectExpr(
            "'spearman'", pair_name_sql, "0", "0", "n", "rho"
        )
        return bivariate_df.union(histograms_df).union(correlations_df)


def explore(
    df: DataFrame, target: str, min_distinct: int = 10, uncorrelated: Sequence[str] = ()
) -> Exploration:
    """Compute univariate and bivariate chart data on shared axes, plus Spearman correlations.

    The correlation matrix covers all numeric columns except those in ``uncorrelated``.
    """
    column_stats = compute_column_stats(df, [target, *numeric_columns(df, [target])])
    correlation_cols = numeric_columns(df, uncorrelated)
    cols_with_missing = [
        name for name in correlation_cols if column_stats[name].missing
    ]

    def build_charts() -> tuple[ColumnRoles, DataFrame, DataFrame]:
        roles, bars_df = _roles_and_bars(df, target, min_distinct, column_stats)
        features = [name for name in roles.numeric if name != target]
        bounds = {name: [stats.low, stats.high] for name, stats in column_stats.items()}
        bins_df = histogram(df, roles.numeric, known_extremes=bounds)
        grid = scatter_grid(
            df, features, target, whole_axes=True, outlines=column_stats
        )
        return (
            roles,
            _univariate_table(bars_df, bins_df),
            _bivariate_table(bars_df, grid.cells),
        )

    chart_data, correlations_df = run_concurrently(
        df.sparkSession,
        build_charts,
        lambda: spearman(df, correlation_cols, cols_with_missing),
    )
    return Exploration(*chart_data, correlations_df)
