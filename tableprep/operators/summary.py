"""Exploratory summary reports for tables of any schema."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.functions.bins import Edges, bin_index, right_closed_edges
from tableprep.functions.expressions import column, pick, make_unique_name
from tableprep.operators.cells import with_column_names, unpivot_typed
from tableprep.operators.charts import BINS, fill_empty_bins
from tableprep.operators.columns import numeric_columns, scalar_columns, with_sql
from tableprep.operators.missing import non_null_count_per_row, table_info
from tableprep.operators.profile import (
    describe_from_sums,
    compute_deviation_sums,
    get_head_candidates,
)
from tableprep.operators.quantiles import QuantilesByColumn, compute_quantiles
from tableprep.session import checkpoint, run_concurrently

HEAD_ROWS = 3


class Summary(NamedTuple):
    """The sections of a summary report. Persist them if they will be read more than once."""

    head: DataFrame
    info: DataFrame
    statistics: DataFrame
    frequencies: DataFrame
    bins: DataFrame
    missing_by_row: DataFrame

    def figures(self) -> DataFrame:
        """Return all metrics in long format: ``report, column_name, item, amount``."""
        info_expr = _stack_sql(
            non_null="non_null_count",
            missing="num_rows_missing",
            percent_missing="percent_rows_missing",
        )
        statistics_expr = _stack_sql(
            count="n",
            mean="mean_value",
            std="std_value",
            min="min_value",
            q1="q1",
            median="median_value",
            q3="q3",
            max="max_value",
        )
        missing_counts_df = self.missing_by_row.groupBy("num_cols_missing").count()
        section_dfs = [
            self.info.selectExpr("'info' AS report", "column_name", info_expr),
            self.statistics.selectExpr("'describe'", "column_name", statistics_expr),
            self.frequencies.selectExpr(
                "'values'", "column_name", "text_value", "double(n)"
            ),
            self.bins.selectExpr("'bins'", "column_name", "string(bin)", "double(n)"),
            missing_counts_df.selectExpr(
                "'row_nulls'", "'*'", "string(num_cols_missing)", "double(count)"
            ),
        ]
        return reduce(DataFrame.union, section_dfs)


def _stack_sql(**metrics: str) -> str:
    pairs = ", ".join(
        f"'{metric}', double({source_col})" for metric, source_col in metrics.items()
    )
    return f"stack({len(metrics)}, {pairs}) AS (item, amount)"


class TableView(NamedTuple):
    """A view defined by a row filter (``where``) and column overrides (``replaced``)."""

    where: Column
    replaced: Mapping[str, Column] = {}

    def of(self, df: DataFrame) -> DataFrame:
        """Apply the view's filter and column overrides to ``df``."""
        return df.filter(self.where).withColumns(dict(self.replaced))


class _ViewLayout(NamedTuple):
    """Maps a view to the wide table: its ``columns``, and a ``marker`` that is 1 in its rows."""

    marker: str
    columns: dict[str, str]


def _combine_views(
    df: DataFrame, views: Sequence[TableView]
) -> tuple[DataFrame, list[_ViewLayout]]:
    """Combine all views into one wide table, deduplicating shared expressions.

    Each view's columns are null in rows outside that view.
    """
    markers, projections, layouts = {}, {}, []

    def register_expr(
        registry: dict[str, tuple[str, Column]], prefix: str, expr: Column
    ) -> str:
        return registry.setdefault(str(expr), (f"{prefix}{len(registry)}", expr))[0]

    for view in views:
        marker = register_expr(markers, "_view", F.when(view.where, 1))
        exprs = {name: column(name) for name in df.columns} | dict(view.replaced)
        in_view = F.isnotnull(marker)
        aliases = {
            name: register_expr(projections, "_slot", F.when(in_view, expr))
            for name, expr in exprs.items()
        }
        layouts.append(_ViewLayout(marker, aliases))
    markers = dict(markers.values())
    wide_df = df.withColumns(markers).select(
        *markers, *[expr.alias(name) for name, expr in projections.values()]
    )
    return wide_df, layouts


def _edges(quantiles: QuantilesByColumn) -> list[Edges]:
    return [
        values and right_closed_edges(values[0], values[-1], BINS)
        for values in quantiles.values()
    ]


def _aggregate_bins_and_values(
    wide_df: DataFrame, quantiles: QuantilesByColumn
) -> DataFrame:
    """Compute deviation sums in one scan, by bin for numeric columns and by value for the rest."""
    nested_cols = set(wide_df.columns) - set(scalar_columns(wide_df))
    cells_df = unpivot_typed(
        with_sql(wide_df, {name: f"nvl2({name}, '', NULL)" for name in nested_cols}),
        wide_df.columns,
    )
    numeric_value = F.coalesce("double_value", "long_value")
    all_quantiles = {name: quantiles.get(name) for name in wide_df.columns}
    group_cols = bin_index(
        numeric_value, _edges(all_quantiles), right_closed=True
    ).alias("bin"), F.col("text_value")
    return checkpoint(
        compute_deviation_sums(
            cells_df.withColumn("value", numeric_value), all_quantiles, *group_cols
        )
    )


def _count_missing_by_row(
    wide_df: DataFrame, key: Sequence[str], layouts: list[_ViewLayout]
) -> list[DataFrame]:
    """Compute ``missing_by_row`` for every view in one scan."""

    def build_count_struct(layout: _ViewLayout) -> Column:
        missing_count = len(layout.columns) - non_null_count_per_row(
            wide_df, list(layout.columns.values())
        )
        key_cols = [F.col(layout.columns[name]).alias(name) for name in key]
        row_struct = F.struct(*key_cols, missing_count.alias("num_cols_missing"))
        return F.when(F.isnotnull(layout.marker), row_struct)

    view_structs = [
        build_count_struct(layout).alias(f"view{i}") for i, layout in enumerate(layouts)
    ]
    counts_df = checkpoint(wide_df.select(view_structs))
    percent_expr = (
        f"100D * num_cols_missing / {len(layouts[0].columns)} AS percent_cols_missing"
    )
    view_dfs = [
        counts_df.filter(F.isnotnull(name)).select(f"{name}.*")
        for name in counts_df.columns
    ]
    return [view_df.selectExpr("*", percent_expr) for view_df in view_dfs]


def _get_view_heads(
    df: DataFrame,
    key: Sequence[str],
    views: Sequence[TableView],
    key_dfs: Sequence[DataFrame],
) -> list[DataFrame]:
    """Return each view's first rows in one scan. Tasks emit only their local top rows per view."""
    view_no_col, rank_col = (
        make_unique_name(name, df.columns) for name in ("_view_no", "_rank")
    )
    matching_views = F.array_compact(
        F.array(*[F.when(view.where, i) for i, view in enumerate(views)])
    )
    window = Window.partitionBy(view_no_col).orderBy(*map(column, key))
    top_rows_df = checkpoint(
        get_head_candidates(df, key, HEAD_ROWS, key_dfs)
        .withColumn(view_no_col, F.explode(matching_views))
        .withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) <= HEAD_ROWS)
    )
    head_dfs = [
        view.of(top_rows_df).filter(F.col(view_no_col) == i)
        for i, view in enumerate(views)
    ]
    return [
        head_df.coalesce(1).sortWithinPartitions(rank_col).drop(view_no_col, rank_col)
        for head_df in head_dfs
    ]


def summarize_views(
    df: DataFrame,
    key: Sequence[str],
    views: Sequence[TableView],
    known_quantiles: QuantilesByColumn | None = None,
) -> list[Summary]:
    """Summarize several views of a table in the same number of scans as one ``summarize`` call.

    ``known_quantiles`` holds any precomputed ``compute_quantiles`` results (with ``parts=4``) for
    the first view. Views must not replace any ``key`` column.
    """
    wide_df, layouts = _combine_views(df, views)
    quantiles = {
        layouts[0].columns[name]: values
        for name, values in (known_quantiles or {}).items()
    }

    def compute_column_stats() -> tuple[DataFrame, dict[str, int]]:
        if remaining_cols := numeric_columns(
            wide_df, [*quantiles, *(layout.marker for layout in layouts)]
        ):
            quantiles.update(compute_quantiles(wide_df, remaining_cols, 4))
        stats_df = _aggregate_bins_and_values(wide_df, quantiles)
        totals = dict(stats_df.groupBy("column_no").sum("n").collect())
        return stats_df, {
            name: totals.get(i, 0) for i, name in enumerate(wide_df.columns)
        }

    def compute_row_reports() -> tuple[list[DataFrame], list[DataFrame]]:
        row_missing_dfs = _count_missing_by_row(wide_df, key, layouts)
        return row_missing_dfs, _get_view_heads(df, key, views, row_missing_dfs)

    (aggregates_df, non_null_counts), (missing_dfs, head_dfs) = run_concurrently(
        df.sparkSession, compute_column_stats, compute_row_reports
    )

    def select_aggregates(wide_cols: list[str]) -> DataFrame:
        column_indices = [
            wide_cols.index(name) if name in wide_cols else None
            for name in wide_df.columns
        ]
        return aggregates_df.withColumn(
            "column_no", pick(column_indices, "int")
        ).dropna(subset="column_no")

    def build_summary(
        view: TableView, layout: _ViewLayout, missing_df: DataFrame, head_df: DataFrame
    ) -> Summary:
        view_df, aliases = view.of(df), layout.columns
        numeric_cols = numeric_columns(view_df)
        non_numeric_cols = scalar_columns(view_df, exclude=numeric_cols)
        view_quantiles = {name: quantiles[aliases[name]] for name in numeric_cols}
        sums_df = select_aggregates([aliases[name] for name in numeric_cols])
        counts_df = select_aggregates(
            [aliases[name] for name in non_numeric_cols]
        ).select("column_no", "text_value", "n")
        info_df = table_info(
            view_df,
            (
                non_null_counts[layout.marker],
                [non_null_counts[alias] for alias in aliases.values()],
            ),
        )
        return Summary(
            head_df,
            info_df.coalesce(1).sortWithinPartitions("missing_rank", "column_no"),
            with_column_names(
                describe_from_sums(sums_df, view_quantiles), numeric_cols
            ),
            with_column_names(
                counts_df.orderBy("column_no", F.desc("n"), "text_value"),
                non_numeric_cols,
            ),
            with_column_names(
                fill_empty_bins(sums_df, _edges(view_quantiles)), numeric_cols
            ),
            missing_df.orderBy(F.desc("num_cols_missing"), *map(column, key)),
        )

    view_args = zip(views, layouts, missing_dfs, head_dfs)
    return run_concurrently(
        df.sparkSession, *[partial(build_summary, *args) for args in view_args]
    )


def summarize(df: DataFrame, key: Sequence[str]) -> Summary:
    """Summarize a table whose rows are identified by ``key``.

    Numeric columns get descriptive statistics and histograms, and other scalar columns get value
    counts. Missing values are counted per column and per row. Value counts and missing counts
    are sorted in descending order.
    """
    return summarize_views(df, key, [TableView(F.lit(True))])[0]
