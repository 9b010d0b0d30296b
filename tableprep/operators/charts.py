"""Aggregate chart data into summary tables, since the raw rows are too many to plot."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.bins import (
    Edges,
    bin_edge,
    bin_index,
    left_closed_edges,
    right_closed_edges,
)
from tableprep.functions.expressions import column, number, number_sql, pick, quoted
from tableprep.operators.cells import (
    VALUE_COLUMNS,
    with_column_names,
    unpivot_numeric,
    unpivot_typed,
)
from tableprep.operators.columns import make_private_aliases, with_sql
from tableprep.operators.filters import filter_non_null
from tableprep.operators.fitted import Fitted
from tableprep.operators.profile import (
    MinMaxByColumn,
    ColumnStats,
    aggregate_columns,
    extremes,
    sample_std,
)
from tableprep.session import checkpoint

BINS = 10
# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def fill_empty_bins(counts: DataFrame, edges: Sequence[Edges]) -> DataFrame:
    """Add empty bins and lower and upper edges to the counts ``n`` by ``column_no`` and ``bin``."""
    num_bins = pick(
        [len(col_edges) - 1 if col_edges else 0 for col_edges in edges], "int"
    )
    empty_bins = (
        counts.sparkSession.range(0, len(edges), 1, 1)
        .selectExpr("int(id) AS column_no")
        .select(
            "column_no",
            F.posexplode(F.array_repeat(F.lit(0), num_bins)).alias("bin", "n"),
        )
    )
    grouped = empty_bins.union(counts.select(empty_bins.columns)).groupBy(
        "column_no", "bin"
    )
    return grouped.agg(
        bin_edge(edges, F.col("bin")).alias("lower_edge"),
        bin_edge(edges, F.col("bin") + 1).alias("upper_edge"),
        F.sum("n").alias("n"),
    )


def _count_bins(df: DataFrame, columns: Sequence[str], bin_expr: Column) -> DataFrame:
    binned = unpivot_numeric(df, columns).groupBy("column_no", bin_expr.alias("bin"))
    return binned.agg(F.count("*").alias("n"))


def histogram(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = BINS,
    right_closed: bool = False,
    known_extremes: MinMaxByColumn | None = None,
) -> DataFrame:
    """Compute an equal-width histogram for each column, including empty bins.

    Bins include their lower edge, and the last bin also includes the maximum; ``right_closed``
    bins include their upper edge instead. Passing each column's min and max as ``known_extremes``
    avoids a scan.
    """
    make_edges = right_closed_edges if right_closed else left_closed_edges
    bounds = known_extremes or extremes(df, columns)
    edges = [make_edges(*bounds[name], bins) for name in columns]
    counts = _count_bins(df, columns, bin_index(F.col("value"), edges, right_closed))
    return with_column_names(fill_empty_bins(counts, edges), columns)


def category_bars(
    df: DataFrame, columns: Sequence[str], target: str | None = None
) -> DataFrame:
    """Compute the row count ``n`` and the target mean per ``column_no`` and value.

    The value is in ``text_value`` or ``num_value``. The mean's 95% confidence interval uses the
    normal approximation and is null for single-row categories.
    """
    y = F.lit(None).cast("double") if target is None else number(target)
    bars = (
        unpivot_typed(df, columns, [y.alias("y")])
        .groupBy("column_no", *VALUE_COLUMNS)
        .agg(
            F.count("*").alias("n"),
            F.avg("y").alias("mean_target"),
            F.try_divide(Z_95 * sample_std("y"), F.sqrt(F.count("y"))).alias("margin"),
        )
    )
    return bars.selectExpr(
        "column_no",
        "text_value",
        "long_value",
        "coalesce(double_value, long_value) AS num_value",
        "n",
        "mean_target",
        "mean_target - margin AS ci_low",
        "mean_target + margin AS ci_high",
    )


@dataclass(frozen=True)
class ScatterGrid:
    """Binned scatter plots: the non-empty grid ``cells`` and each plot's x and y bin ``edges``."""

    cells: DataFrame
    edges: dict[str, dict[str, Edges]]


def scatter_grid(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    by: Sequence[str] = (),
    bins: int = BINS,
    whole_axes: bool = False,
    outlines: Mapping[str, ColumnStats] | None = None,
) -> ScatterGrid:
    """Compute a 2D histogram of each column against the target, over rows where both are non-null.

    Axes span the plotted points, or with ``whole_axes`` the full column ranges, so that they match
    the columns' histograms. The reference lines ``x_mean`` and ``y_mean`` are full-column means.
    Groups are counted separately but share axes and reference lines. With ``whole_axes``, passing
    precomputed statistics for the columns and the target as ``outlines`` avoids a scan.
    """
    y = number_sql(target)
    axis_exprs = {"y": y}
    for i, x in enumerate(map(number_sql, columns)):
        axis_exprs[f"x{i}"] = x
        if not whole_axes:
            axis_exprs[f"x{i}_plotted"] = f"nvl2({y}, {x}, NULL)"
            axis_exprs[f"y{i}_plotted"] = f"nvl2({x}, {y}, NULL)"
    axes_df = df.selectExpr(*[f"{sql} AS {name}" for name, sql in axis_exprs.items()])
    axis_stats = {}
    if outlines:
        precomputed = {"y": outlines[target]} | {
            f"x{i}": outlines[x] for i, x in enumerate(columns)
        }
        axis_stats = {
            axis: [stats.low, stats.high, stats.mean]
            for axis, stats in precomputed.items()
        }
    missing_axes = [axis for axis in axis_exprs if axis not in axis_stats]
    axis_stats |= aggregate_columns(axes_df, missing_axes, "min", "max", "avg")

    def compute_edges(plotted_axis: str, full_axis: str) -> Edges:
        low, high, _ = axis_stats.get(plotted_axis, axis_stats[full_axis])
        return left_closed_edges(low, high, bins)

    indices = range(len(columns))
    x_edges = [compute_edges(f"x{i}_plotted", f"x{i}") for i in indices]
    y_edges = [compute_edges(f"y{i}_plotted", "y") for i in indices]
    reference_cols = {
        "x_lower_edge": bin_edge(x_edges, F.col("x_bin")),
        "x_upper_edge": bin_edge(x_edges, F.col("x_bin") + 1),
        "y_lower_edge": bin_edge(y_edges, F.col("y_bin")),
        "y_upper_edge": bin_edge(y_edges, F.col("y_bin") + 1),
        "x_mean": pick([axis_stats[f"x{i}"][2] for i in indices], "double"),
        "y_mean": F.lit(axis_stats["y"][2]).cast("double"),
    }
    group_aliases = make_private_aliases(
        by, ["column_name", "x_bin", "y_bin", "n", "mean_target", *reference_cols]
    )
    keep = [
        *(column(name).alias(alias) for alias, name in group_aliases.items()),
        number(target).alias("y"),
    ]
    counts = (
        unpivot_numeric(filter_non_null(df, [target]), columns, keep)
        .groupBy(
            "column_no",
            *group_aliases,
            bin_index(F.col("value"), x_edges).alias("x_bin"),
            bin_index(F.col("y"), y_edges).alias("y_bin"),
        )
        .agg(F.count("*").alias("n"), F.avg("y").alias("mean_target"))
    )
    cells = with_column_names(
        counts.withColumns(reference_cols), columns
    ).withColumnsRenamed(group_aliases)
    edges = {name: {"x": x_edges[i], "y": y_edges[i]} for i, name in enumerate(columns)}
    return ScatterGrid(cells, edges)


def prediction_curve(
    df: DataFrame,
    feature: str,
    actual: str = "y",
    predicted: str = "yhat",
    by: Sequence[str] = (),
    bins: int = BINS,
) -> DataFrame:
    """Average actual and predicted values per non-empty feature bin. Groups share bin edges."""
    group_aliases = make_private_aliases(
        by, ["bin", "n", "mean_x", "mean_y", "mean_yhat"]
    )
    points = checkpoint(
        filter_non_null(df, [*by, feature, actual, predicted]).select(
            *(column(name).alias(alias) for alias, name in group_aliases.items()),
            number(feature).alias("_x"),
            number(actual).alias("_y"),
            number(predicted).alias("_yhat"),
        )
    )
    edges = left_closed_edges(*extremes(points, ["_x"])["_x"], bins)
    return (
        points.withColumn("column_no", F.lit(0))
        .groupBy(*group_aliases, bin_index(F.col("_x"), [edges]).alias("bin"))
        .agg(
            F.count("*").alias("n"),
            F.avg("_x").alias("mean_x"),
            F.avg("_y").alias("mean_y"),
            F.avg("_yhat").alias("mean_yhat"),
        )
        .withColumnsRenamed(group_aliases)
    )


def scaled_histograms(
    df: DataFrame,
    columns: Sequence[str],
    scalers: Mapping[str, Fitted],
    bins: int = BINS,
) -> DataFrame:
    """Compute each column's histogram unscaled (``none``) and after each named, fitted scaler.

    A value's position on the axis is rounded to nine decimals, so that floating-point error from
    a linear scaler does not move it to another bin.
    """
    plots = [(name, "none") for name in columns]
    unscaled_aliases = {name: f"_plot{i}" for i, name in enumerate(columns)}
    wide_df = df.selectExpr(
        *[f"{number_sql(name)} AS {alias}" for name, alias in unscaled_aliases.items()]
    )
    for label, scaler in scalers.items():
        scaled_exprs = {
            f"_plot{len(plots) + i}": quoted(name) for i, name in enumerate(columns)
        }
        wide_df = with_sql(
            scaler.transform(with_sql(wide_df, unscaled_aliases)), scaled_exprs
        )
        plots += [(name, label) for name in columns]

    plot_cols = [f"_plot{i}" for i in range(len(plots))]
    edges = [
        left_closed_edges(*bounds, bins)
        for bounds in extremes(wide_df, plot_cols).values()
    ]
    shifted_edges = [
        col_edges
        and [e - 0.5e-9 * (col_edges[-1] - col_edges[0]) / bins for e in col_edges]
        for col_edges in edges
    ]
    counts = _count_bins(wide_df, plot_cols, bin_index(F.col("value"), shifted_edges))
    labelled = fill_empty_bins(counts, edges).select(
        pick([label for _, label in plots], "string").alias("scaler"), "*"
    )
    return with_column_names(labelled, [name for name, _ in plots])
