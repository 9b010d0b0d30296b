"""Tests for binning, correlations and confidence intervals against pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest

from tableprep.operators import bootstrap, joins
from tableprep.operators.charts import category_bars, histogram, scatter_grid
from tableprep.operators.correlation import estimate_spearman, spearman
from tableprep.operators.evaluate import error_totals
from tableprep.operators.explore import explore
from tableprep.operators.outliers import IqrFences, get_box_plot_outliers
from tests.support import (
    NAN,
    assert_rows_equal,
    with_read_counter,
    make_double_df,
    get_physical_plan,
    rows,
)

EVENLY_SPACED_VALUES = list(range(11))
BIN_EDGE_VALUES = [i / 10 for i in range(31)]


@pytest.mark.parametrize(
    "x", [EVENLY_SPACED_VALUES, BIN_EDGE_VALUES, [0, 10], [3.3, 3.3], [0], [-7.7]]
)
def test_bins_match_numpy_and_pandas(spark, x):
    df = make_double_df(spark, x=[*x, None, NAN], none=[None] * (len(x) + 2))
    left = histogram(df, df.columns).toPandas().sort_values("bin")
    counts, edges = np.histogram(x, 10)
    assert list(left.n) == list(counts)
    np.testing.assert_allclose([*left.lower_edge, left.upper_edge.max()], edges)

    right = histogram(df, df.columns, right_closed=True).toPandas().sort_values("bin")
    binned, edges = pd.cut(x, 10, retbins=True)
    constant_counts = [0, 0, 0, 0, len(x), 0, 0, 0, 0, 0]
    assert list(right.n) == (
        constant_counts if min(x) == max(x) else list(binned.value_counts())
    )
    np.testing.assert_allclose(
        [*right.lower_edge, right.upper_edge.max()], edges, atol=1e-12
    )


def test_scatter_grid_edges_use_complete_pairs_and_means_use_full_columns(spark):
    df = make_double_df(spark, x=[0, 10, 80, None], y=[1, 1, None, 7])
    grid = scatter_grid(df, ["x"], "y", bins=2)
    assert grid.edges == {"x": {"x": [0, 5, 10], "y": [0.5, 1, 1.5]}}
    cells = grid.cells.select("x_bin", "y_bin", "n", "x_mean", "y_mean")
    assert_rows_equal(cells, [(0, 1, 1, 30.0, 3.0), (1, 1, 1, 30.0, 3.0)])


def test_explore_handles_all_categorical_or_all_numeric_columns(spark):
    for size, report in ((3, "category"), (30, "histogram")):
        figures = (
            explore(make_double_df(spark, x=range(size), y=range(size)), "y")
            .figures()
            .toPandas()
        )
        assert figures[figures.report == report].n.sum() == 2 * size


@pytest.mark.parametrize("size", [0, 300])
def test_explore_shares_scans_and_matches_individual_charts(spark, size):
    base_df = spark.range(0, size, 1, 2).selectExpr(
        "if(id % 7 = 0, NULL, double(id % 9)) AS nine",
        "if(id % 7 = 1, double('NaN'), id % 10) AS ten",
        "double(NULL) AS absent",
        "string(nullif(id % 12, 0)) AS text",
        "double(nullif(id * id % 101, 1)) AS y",
    )
    df = base_df.union(base_df)
    tracked_df, rows_read = with_read_counter(df)
    result = explore(tracked_df, "y")
    figures = result.figures().collect()
    assert rows_read.value == 6 * df.count()
    assert result.roles == (
        (["nine", "absent", "text"], ["ten", "y"]) if size else (df.columns, [])
    )

    def get_report_rows(name: str, *columns: str) -> list[tuple]:
        return [
            tuple(row[column] for column in columns)
            for row in figures
            if row.report == name
        ]

    bars = category_bars(df, result.roles.categorical, "y").select("n", "mean_target")
    assert_rows_equal(bars, get_report_rows("category", "n", "stat"))
    bins = histogram(df, result.roles.numeric).select("column_name", "bin", "n")
    assert_rows_equal(bins, get_report_rows("histogram", "column_name", "x_index", "n"))
    grid_cols = ["x_lower_edge", "y_upper_edge", "n", "x_mean", "y_mean"]
    cells = scatter_grid(df, ["ten"], "y", whole_axes=True).cells.select(grid_cols)
    assert_rows_equal(
        result.bivariate.where("column_role = 'numeric'").select(grid_cols), rows(cells)
    )
    assert_rows_equal(
        result.correlations, rows(spearman(df, ["nine", "ten", "absent", "y"]))
    )


def test_low_cardinality_columns_are_ranked_without_join(spark):
    edge_cases = [-np.inf, -0.0, 0.0, 5e-324, 0.1, np.inf, NAN, None, 0.1]
    regular = [1, 2, 2, 3, 4, 5, None, None, 4]
    result = spearman(
        make_double_df(spark, a=edge_cases, b=regular, c=[None] * 9), ["a", "b", "c"]
    )
    assert "Join" not in get_physical_plan(result)
    assert_rows_equal(
        result, [("b", "a", 7, 1.0), ("c", "a", 0, None), ("c", "b", 0, None)]
    )


@pytest.fixture(scope="module")
def related() -> pd.DataFrame:
    rng = np.random.default_rng(2)
    x = rng.lognormal(8, 1, 4000)
    return pd.DataFrame(
        {
            "x": x,
            "noisy": np.where(
                rng.random(4000) < 0.3, NAN, x * rng.lognormal(0, 1, 4000)
            ),
            "tied": np.where(x > 9000, rng.integers(2, 6, 4000), 1),
            "narrow": 6e13 - np.round(x + rng.normal(0, 3000, 4000)),
            "where x is near 3000": np.where(
                abs(x - 3000) < 9, x + rng.normal(0, 1, 4000), NAN
            ),
            "constant": 0.1,
            "absent": NAN,
        }
    )


@pytest.mark.parametrize(
    "correlate, tolerance", [(spearman, 1e-12), (estimate_spearman, 0.02)]
)
def test_spearman_ranks_pairwise_complete_rows(spark, related, correlate, tolerance):
    expected = related.corr(method="spearman")
    actual = rows(correlate(make_double_df(spark, **related), list(related)))
    assert len(actual) == 21
    for a, b, n, rho in actual:
        assert n == len(related[[a, b]].dropna())
        expected_rho = pytest.approx(expected[a][b], abs=tolerance)
        assert rho == (None if np.isnan(expected[a][b]) else expected_rho), (a, b)


@pytest.mark.parametrize("x", [[], [None]])
def test_spearman_lists_pairs_for_empty_or_all_null_input(spark, x):
    assert rows(spearman(make_double_df(spark, a=x, b=x), ["a", "b"])) == [
        ("b", "a", 0, None)
    ]


def test_spearman_shuffle_count_is_independent_of_column_count(
    spark, related, as_if_large
):
    df = make_double_df(spark, **related)
    narrow_plan, wide_plan = (
        get_physical_plan(spearman(df, list(related)[:count])) for count in (2, 7)
    )
    assert narrow_plan.count(" Exchange ") == wide_plan.count(" Exchange ") == 4


def test_spearman_handles_mixed_cardinality_with_duplicate_rows(
    spark, related, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    pdf = pd.concat([related, related[:500], related[:100]]).iloc[:, :4]
    expected = pdf.corr(method="spearman")
    actual = spearman(make_double_df(spark, **pdf), list(pdf))
    pairs = [(a, b, expected[a][b]) for i, a in enumerate(pdf) for b in list(pdf)[:i]]
    assert_rows_equal(actual.drop("n"), pairs)


def test_passthrough_columns_may_use_internal_names_but_not_output_names(spark):
    df = make_double_df(
        spark, x=[1, 2, 3, 4, 99], t=[1] * 5, y=[7] * 5, q1=[8] * 5, squares=[9] * 5
    )
    cells = scatter_grid(df, ["x"], "t", by=["y"], bins=1).cells
    assert rows(cells.select("y", "n", "mean_target")) == [(7, 5, 1)]
    assert rows(
        error_totals(df, "t", "t", by=["squares"]).select("squares", "sse")
    ) == [(9, 0)]
    fences = IqrFences.fit(df, ["x"])
    assert rows(get_box_plot_outliers(df, fences, ["q1"])) == [("x", 8, 99)]
    with pytest.raises(ValueError, match="rename"):
        error_totals(df.withColumnRenamed("q1", "n"), "t", "t", by=["n"])
    with pytest.raises(ValueError, match="rename"):
        get_box_plot_outliers(df.withColumnRenamed("q1", "value"), fences, ["value"])


def test_intervals_match_numpy_bootstrap(spark):
    rng = np.random.default_rng(3)
    category = np.array([1] * 50_000 + [2] * 40 + [3] * 2 + [4] + [NAN])
    y = rng.lognormal(0, 0.8, len(category))
    df = make_double_df(spark, key=range(len(y) + 1), c=[*category, 1], y=[*y, None])
    intervals = bootstrap.bootstrap_intervals(df, ["key"], ["c"], "y")
    actual = intervals.collect()
    assert len(actual) == 4
    for row in actual:
        sample = y[category == row.num_value]
        means = [rng.choice(sample, len(sample)).mean() for _ in range(4000)]
        low, high = np.quantile(means, [0.025, 0.975])
        assert (row.n, row.mean_target) == (len(sample), pytest.approx(sample.mean()))
        assert (row.ci_low, row.ci_high) == pytest.approx(
            (low, high), abs=0.1 * (high - low)
        )
    repartitioned = bootstrap.bootstrap_intervals(
        df.repartition(3), ["key"], ["c"], "y"
    )
    assert_rows_equal(repartitioned, rows(intervals))
