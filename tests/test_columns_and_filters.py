"""Tests for column selection, row filters and scalar parsing."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tableprep.functions.scalars import (
    YES_NO,
    code_to_label,
    parse_amount,
    parse_date,
    recode,
    truncate,
)
from tableprep.operators import columns, filters
from tableprep.session import create_small_df
from tests.support import NAN, make_double_df, rows, values


def apply_column_function(spark, function, inputs, sql_type="string") -> list:
    df = create_small_df(spark, [(value,) for value in inputs], f"x {sql_type}")
    return values(df.select(function(F.col("x")).alias("y")), "y")


def test_unknown_columns_raise(spark):
    df = make_double_df(spark, a=[1])
    with pytest.raises(ValueError, match="typo"):
        columns.drop_columns(df, ["a", "typo"])
    with pytest.raises(ValueError, match="typo"):
        columns.rename_columns(df, {"typo": "b"})


def test_column_names_allow_special_characters_and_can_be_swapped(spark):
    df = make_double_df(spark, **{"id.1": [NAN], "a b": [2], "c": [3]})
    assert columns.drop_columns(df, ["id.1"]).columns == ["a b", "c"]
    assert columns.rename_columns(df, {"a b": "c", "c": "a b"}).columns == [
        "id.1",
        "c",
        "a b",
    ]
    assert rows(columns.nan_as_null(df)) == [(None, 2, 3)]


def test_selects_columns_by_type_and_name(spark):
    df = create_small_df(
        spark, [], "ID int, width float, paid decimal(9,2), s string, l array<int>"
    )
    assert columns.numeric_columns(df, exclude=["width"]) == ["ID", "paid"]
    assert columns.scalar_columns(df) == ["ID", "width", "paid", "s"]
    assert columns.columns_containing(df, "id", exclude=["paid"]) == ["width"]
    assert columns.nan_as_null(df).dtypes == df.dtypes


def test_conform_to_schema_casts_and_adds_missing_columns(spark):
    conformed = columns.conform_to_schema(
        make_double_df(spark, a=[1.9], extra=[0]), "gone string, a bigint"
    )
    assert rows(conformed) == [(None, 1)]


@pytest.mark.parametrize(
    "function, listed, kept",
    [
        (filters.keep_values, [1], [1]),
        (filters.keep_values, [1, None], [1, None]),
        (filters.exclude_values, [1], [2, None]),
        (filters.exclude_values, [1, None], [2]),
        (filters.exclude_values, [], [1, 2, None]),
    ],
)
def test_value_filters_are_null_safe(spark, function, listed, kept):
    assert (
        values(function(make_double_df(spark, x=[1, 2, None]), "x", listed), "x")
        == kept
    )


def test_non_null_and_nonzero_filters_support_any_and_all(spark):
    df = make_double_df(
        spark, i=[1, 2, 3, 4, 5], a=[0, 0, None, NAN, 1], b=[0, 1, 0, None, 1]
    )
    assert values(filters.filter_non_null(df, ["a", "b"]), "i") == [1, 2, 5]
    assert values(filters.filter_non_null(df, ["a", "b"], "any"), "i") == [1, 2, 3, 5]
    assert values(filters.filter_nonzero(df, ["a", "b"]), "i") == [4, 5]
    assert values(filters.filter_nonzero(df, ["a", "b"], "any"), "i") == [2, 3, 4, 5]


def test_recode_requires_exact_match(spark):
    answers = ["Yes", "No internet service", "yes", "No ", None]
    assert apply_column_function(spark, lambda x: recode(x, YES_NO), answers) == [
        1,
        0,
        None,
        None,
        None,
    ]


def test_codes_are_truncated_and_labelled(spark):
    codes = [1.9, -2.9, NAN]
    labelled = apply_column_function(
        spark, lambda x: code_to_label(truncate(x), {1: "a"}), codes, "double"
    )
    assert labelled == ["a", "-2", None]


def test_parse_amount_accepts_only_plain_decimals(spark):
    assert apply_column_function(spark, parse_amount, [" ", " 1.5 ", "-2"]) == [
        0,
        1.5,
        -2,
    ]
    invalid = [None, "", "  ", "1,200", "$5", "1e3", ".5", "5.", "NaN", "5\n", "٣"]
    assert apply_column_function(spark, parse_amount, invalid) == [None] * len(invalid)


def test_parse_date_requires_valid_date_in_exact_format(spark):
    assert apply_column_function(spark, parse_date, ["2016-02-29"]) == [
        datetime(2016, 2, 29)
    ]
    invalid = [
        None,
        "",
        "2017-02-29",
        "0000-00-00",
        "2017-1-5",
        "2017-01-05 10:00",
        "2017-01-05\n",
    ]
    assert apply_column_function(spark, parse_date, invalid) == [None] * len(invalid)
