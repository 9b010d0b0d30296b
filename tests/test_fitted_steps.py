"""Tests for imputers, IQR fences, encoders and scalers, fitted on one table and applied to another."""

import json
from datetime import date

import pytest

from tableprep.operators import encode
from tableprep.operators.encode import OneHotEncoder
from tableprep.operators.fitted import Chain, Fitted
from tableprep.operators.impute import Imputer
from tableprep.operators.outliers import (
    IqrFences,
    OutlierFlagger,
    compute_box_plot_stats,
    build_fence_report,
)
from tableprep.operators.scale import (
    MinMaxScaler,
    QuantileScaler,
    RobustScaler,
    StandardScaler,
)
from tableprep.session import create_small_df
from tests.support import NAN, make_double_df, get_physical_plan, rows, values

SCALERS = [MinMaxScaler, StandardScaler, RobustScaler, QuantileScaler]


def make_string_df(spark, *strings):
    return create_small_df(spark, [(value,) for value in strings], "c string")


def test_mean_and_median_are_not_rounded_in_integer_columns(spark):
    df = create_small_df(spark, [(1971,), (1972,), (None,)], "year bigint")
    for fit in (Imputer.fit_mean, Imputer.fit_median):
        assert values(fit(df, ["year"]).transform(df), "year") == [1971, 1972, 1971.5]


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    day = date(2020, 1, 2)
    records = [("🏠", 2**62 + 2, day, None), ("ｚ", 2**62 + 1, day, None)]
    df = create_small_df(
        spark, records + [(None,) * 4] * 3, "s string, n bigint, d date, x double"
    )
    imputer = Imputer.fit_mode(df, df.columns)
    assert rows(imputer.transform(df))[-1] == records[1]
    assert rows(df.select(imputer.gaps(df)))[-1] == (3,)


def test_fences_exclude_boundary_and_missing_values_by_default(spark):
    df = make_double_df(spark, i=range(7), x=[1, 2, 3, 4, 7, None, NAN])
    fences = IqrFences.fit(df, exclude=["i"])
    assert fences.bounds("x") == (2, 3, 4, -1, 7)
    assert values(fences.transform(df), "i") == [0, 1, 2, 3]
    assert values(df.filter(fences.inside(inclusive=True)), "i") == [0, 1, 2, 3, 4]
    assert values(df.filter(fences.inside(keep_missing=True)), "i") == [
        0,
        1,
        2,
        3,
        5,
        6,
    ]
    assert rows(build_fence_report(df, fences)) == [("x", 2, 4, -1, 7, 2, 0, 0, 1, 4)]
    assert rows(compute_box_plot_stats(df, fences)) == [("x", 5, 2, 3, 4, 1, 7, 0, 0)]


def test_iqr_multiplier_changes_fences_and_distances(spark):
    df = make_double_df(spark, x=[1, 2, 3, 4, 7, NAN])
    distances = IqrFences.fit(df, k=0.5).with_upper_distances(df)
    assert values(distances, "x_outliers_upper") == [0, 0, 0, 0, 2, None]


def test_zero_iqr_drops_all_rows_unless_column_is_below_min_distinct(spark):
    df = make_double_df(spark, a=[5] * 12, b=[1] * 12, x=range(12))
    assert IqrFences.fit(df).transform(df).count() == 0
    assert IqrFences.fit(df, min_distinct=10).transform(df).count() == 12


def test_column_without_fences_flags_no_outliers(spark):
    flagged = OutlierFlagger.fit(make_double_df(spark, x=[None])).transform(
        make_double_df(spark, x=[1e9])
    )
    assert values(flagged, "outlier") == [False]


def test_first_category_null_and_unseen_values_encode_as_all_zeros(spark):
    encoder = OneHotEncoder.fit(make_string_df(spark, "b", "a", "c.d", None), ["c"])
    test_df = make_string_df(spark, "a", "c.d", None, "unseen")
    assert encoder.transform(test_df).columns == ["c", "c_b", "c_c.d"]
    assert values(encoder.with_flag_arrays(test_df), "c_flags") == [
        [0, 0],
        [0, 1],
        [0, 0],
        [0, 0],
    ]


def test_indicator_column_names_stay_unique_when_saved(spark, workspace):
    df = make_string_df(spark, "Ab", "aB", "ab_2", "it's `${x}`")
    saved_df = workspace.save(
        "t", OneHotEncoder.fit(df, ["c"], drop_first=False).transform(df)
    )
    assert saved_df.columns == ["c", "c_Ab", "c_aB_2", "c_ab_2_2", "c_it's `${x}`"]
    assert sorted(rows(saved_df))[1] == ("aB", 0, 1, 0, 0)


def test_numeric_categories_sort_by_value(spark):
    assert OneHotEncoder.fit(spark.range(8, 11), ["id"]).categories(spark) == {
        "id": [9, 10]
    }


def test_high_cardinality_column_is_encoded_with_join(spark, as_if_large):
    df = spark.range(12_001).selectExpr("id", "lpad(id, 5, '0') AS c", "0 AS _category")
    encoder = OneHotEncoder.fit(df, ["c"])
    encoded = encoder.with_flag_arrays(
        df.filter("id % 3000 = 0"), with_names=True
    ).orderBy("id")
    for row in encoded.collect():
        assert row.c_flags == [int(i == row.id) for i in range(1, 12_001)]
        assert row.c_flag_name == (f"c_{row.c}" if row.id else None)
    assert encoder.transform(df).columns[-2:] == ["c_11999", "c_12000"]


def test_high_cardinality_column_supports_sparse_encoding(spark):
    df = spark.range(1000, 1500).selectExpr("id", "string(id) AS c")
    encoded = encode.encode_sparse(df, ["id"], ["c"], encode.fit_vocabulary(df, ["c"]))
    assert values(encoded.orderBy("id"), "indicator_no") == [None, *range(499)]


def test_mixed_answer_columns_remain_strings(spark):
    df = create_small_df(
        spark, [("Yes", "No"), ("No", "Maybe")], "pure string, mixed string"
    )
    assert rows(encode.recode_answers(df, numeric=["pure"])) == [(1, "0"), (0, "Maybe")]


@pytest.mark.parametrize(
    "scaler, expected",
    [
        (MinMaxScaler, [-0.5, 0.25, 1.5]),
        (StandardScaler, [-2, -0.5, 2]),
        (RobustScaler, [-2, -0.5, 2]),
        (QuantileScaler, [0, 0.25, 1]),
    ],
)
def test_scalers_use_only_training_statistics(spark, scaler, expected):
    fitted = scaler.fit(make_double_df(spark, x=[0, 10, NAN]), ["x"])
    scaled = fitted.transform(make_double_df(spark, x=[-5, 2.5, 15, None, NAN]))
    assert values(scaled, "x") == [*expected, None, None]


@pytest.mark.parametrize("scaler", SCALERS)
def test_constant_columns_scale_to_zero_and_unfitted_columns_to_null(spark, scaler):
    fitted = scaler.fit(make_double_df(spark, x=[0.1] * 30, y=[None] * 30), ["x", "y"])
    assert rows(fitted.transform(make_double_df(spark, x=[0.1], y=[3]))) == [(0, None)]


def test_tied_quantiles_map_to_midpoint_of_their_levels(spark):
    fitted = QuantileScaler.fit(make_double_df(spark, x=[0, 2, 2, 2, 4]), ["x"])
    scaled = fitted.transform(make_double_df(spark, x=[1, 2, 3]))
    assert values(scaled, "x") == [0.125, 0.5, 0.875]
    assert fitted.transform(spark.range(5).toDF("x")).filter("x > 0.5").count() == 2


def test_chain_round_trips_through_json_and_transforms_without_shuffle(spark):
    df = spark.range(20).selectExpr("nullif(id, 3) / 7 AS x", "string(id % 3) AS c")
    steps = [
        OutlierFlagger.fit(df),
        Imputer.fit_median(df, ["x"]),
        OneHotEncoder.fit(df, ["c"]),
    ]
    chain = Chain(steps + [scaler.fit(df, ["x"]) for scaler in SCALERS])
    restored = Fitted.from_document(json.loads(json.dumps(chain.to_document())))
    assert restored == chain
    assert " Exchange " not in get_physical_plan(restored.transform(df))
