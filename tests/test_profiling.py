"""Tests for missing values, descriptive statistics, frequencies, column roles and summaries."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tableprep.operators import missing, profile
from tableprep.operators.summary import TableView, summarize, summarize_views
from tableprep.session import create_small_df
from tests.support import NAN, assert_rows_equal, make_double_df, rows, values


@pytest.fixture
def mixed(spark):
    return create_small_df(
        spark,
        [
            (2**62 + 1, 0.0, "", Decimal("1.50"), date(2020, 1, 2), [1]),
            (2**62, -0.0, "NULL", None, date(2020, 1, 2), None),
            (2**62 + 2, NAN, None, Decimal("2.50"), None, None),
        ],
        "id bigint, `x.y` float, value string, price decimal(5,2), day date, tags array<int>",
    )


def test_null_and_nan_are_missing_but_empty_string_is_not(mixed):
    info = missing.table_info(mixed)
    assert values(info, "num_rows_missing") == [0, 1, 1, 1, 1, 2]
    assert values(info, "missing_rank") == [6, 2, 2, 2, 2, 1]
    assert values(missing.missing_by_row(mixed, ["id"]), "num_cols_missing") == [
        0,
        2,
        4,
    ]


def test_distinct_counts_preserve_bigint_precision_and_merge_signed_zeros(mixed):
    profile_df = profile.compute_column_profile(mixed, ["id", "x.y", "value"])
    counts = dict(rows(profile_df.select("column_name", "distinct_count")))
    assert counts == {"id": 3, "x.y": 1, "value": 2}


def test_summary_infers_columns_from_schema(mixed):
    summary = summarize(mixed, ["id"])
    stats = {row[:3]: row[3] for row in rows(summary.figures())}
    assert stats["describe", "price", "median"] == 2
    assert stats["values", "day", "2020-01-02"] == 2
    assert stats["bins", "x.y", "4"] == 2
    assert stats["info", "tags", "missing"] == 2
    assert stats["row_nulls", "*", "4"] == 1
    assert values(summary.head, "id") == [2**62, 2**62 + 1, 2**62 + 2]
    assert values(summary.missing_by_row, "num_cols_missing") == [4, 2, 0]


@pytest.mark.parametrize("name", ["id", "value"])
def test_summary_handles_numeric_only_and_string_only_tables(mixed, name):
    assert summarize(mixed.select(name), [name]).figures().count() > 0


def test_describe_handles_constant_single_value_and_all_missing_columns(spark):
    df = make_double_df(spark, same=[0.1] * 30, one=[5] + [None] * 29, none=[NAN] * 30)
    stats_by_column = {name: stats for name, *stats in rows(profile.describe(df))}
    assert stats_by_column["same"] == [30, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1]
    assert stats_by_column["one"] == [1, 5, None, 5, 5, 5, 5, 5]
    assert stats_by_column["none"] == [0] + [None] * 7


def test_equally_frequent_values_share_a_rank(spark):
    counts = profile.ranked_value_counts(
        make_double_df(spark, x=[1, 1, 2, 2, 3, None]), ["x"]
    )
    assert_rows_equal(
        counts.select("double_value", "frequency_rank"), [(1.0, 1), (2.0, 1), (3.0, 3)]
    )


@pytest.mark.parametrize("least", [5, 10, 100])
def test_continuous_column_detection_is_exact_at_cardinality_threshold(spark, least):
    cardinalities = {"under": least - 1, "at": least, "over": least + 1, "many": 500}
    df = spark.range(1000).selectExpr(
        "string(id) s", *[f"id % {n} {c}" for c, n in cardinalities.items()]
    )
    assert profile.find_continuous_columns(df, least) == ["at", "over", "many"]


@pytest.mark.parametrize("base", ["0", "1e9", "4611686018427387904L"])
def test_quantile_scan_detects_continuous_columns_with_closely_spaced_values(
    spark, base
):
    cardinalities = {"under": 9, "at": 10, "many": 500}
    exprs = [f"{base} + id % {n} AS {name}" for name, n in cardinalities.items()]
    df = spark.range(1000).selectExpr("double(NULL) AS none", *exprs)
    quantiles, continuous = profile.compute_quantiles_and_continuous_columns(
        df, df.columns, parts=2, min_distinct=10
    )
    assert continuous == ["at", "many"]
    assert quantiles["none"] is None
    assert quantiles["at"] == [
        float(base.rstrip("L")) + offset for offset in (0, 4.5, 9)
    ]


@pytest.mark.parametrize("key_type", ["bigint", "double"])
def test_head_is_computed_per_view(spark, key_type):
    df = spark.range(99, -1, -1, 4).selectExpr(
        f"{key_type}(id) AS id", "nullif(id, 91) AS _rank"
    )
    imputed_view = TableView(F.col("id") >= 90, {"_rank": F.expr("nvl(_rank, -1)")})
    summaries = summarize_views(
        df, ["id"], [TableView(F.lit(True)), imputed_view, TableView(F.lit(False))]
    )
    assert [values(summary.head, "_rank") for summary in summaries] == [
        [0, 1, 2],
        [90, -1, 92],
        [],
    ]


def test_min_required_count_rounds_half_to_even(spark):
    assert [missing.min_required_count(0.5, total) for total in (5, 7)] == [2, 4]
    assert missing.min_required_count(0.07, 150) == 10
    with pytest.raises(ValueError):
        missing.min_required_count(75, 10)


def test_row_sparsity_is_measured_after_dropping_sparse_columns(spark):
    nulls = [None] * 3
    df = make_double_df(
        spark, key=range(5), a=[1, 1, *nulls], b=[1, None, 1, 1, 1], c=[None, 1, *nulls]
    )
    assert rows(missing.drop_sparse(df, labels=["key"])) == [(0, 1, 1)]


def test_missing_by_row_handles_wide_tables(spark):
    wide_df = spark.range(3).selectExpr(
        *[f"nullif(id, {i % 2}) AS c{i}" for i in range(1000)]
    )
    assert values(missing.missing_by_row(wide_df, []), "num_cols_missing") == [
        500,
        500,
        0,
    ]
