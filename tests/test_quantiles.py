"""Tests that exact quantiles match NumPy on edge-case distributions."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableprep.functions.expressions import quantize_sql
from tableprep.operators import quantiles as module
from tableprep.operators.quantiles import (
    compute_grouped_quartiles,
    compute_quantiles,
    quartiles,
)
from tests.support import NAN, assert_rows_equal, make_double_df, values

RNG = np.random.default_rng(1)
SAMPLE_SIZE = 3000
DISTRIBUTIONS = {
    "skewed": RNG.lognormal(10, 2, SAMPLE_SIZE),
    "both signs": RNG.standard_cauchy(SAMPLE_SIZE),
    "hot.value": np.where(
        RNG.random(SAMPLE_SIZE) < 0.4, 5.0, RNG.normal(5, 0.001, SAMPLE_SIZE)
    ),
    "neighbouring doubles": 1 + RNG.integers(200, size=SAMPLE_SIZE) * 2.0**-52,
    "far from zero": 6e13 + RNG.integers(10**6, size=SAMPLE_SIZE),
    "every magnitude": RNG.choice([-1, 1], SAMPLE_SIZE)
    * 10.0 ** RNG.uniform(-320, 307, SAMPLE_SIZE),
    "constant": np.full(SAMPLE_SIZE, 0.1),
}


def test_quartiles_interpolate_and_skip_missing_values(spark):
    df = make_double_df(
        spark, x=[4, 1, None, 3, NAN, 2], none=[None] * 6, one=[7] + [None] * 5
    )
    assert quartiles(df, df.columns) == {
        "x": [1.75, 2.5, 3.25],
        "none": None,
        "one": [7, 7, 7],
    }


def test_quartiles_handle_empty_input(spark):
    df = make_double_df(spark, x=[])
    assert quartiles(df, ["x"]) == {"x": None}
    assert quartiles(df, []) == {}


@pytest.mark.parametrize("parts, step_bits", [(4, 15), (999, 15), (10, 6)])
def test_quantiles_match_numpy(spark, monkeypatch, parts, step_bits):
    monkeypatch.setattr(module, "STEP_BITS", step_bits)
    actual = compute_quantiles(
        make_double_df(spark, **DISTRIBUTIONS), list(DISTRIBUTIONS), parts
    )
    for name, sample in DISTRIBUTIONS.items():
        expected = np.quantile(sample, np.arange(parts + 1) / parts)
        np.testing.assert_allclose(
            actual[name], expected, rtol=1e-9, atol=1e-322, err_msg=name
        )


def test_one_quantile_per_value_returns_exact_sorted_values(spark, monkeypatch):
    monkeypatch.setattr(module, "STEP_BITS", 8)
    actual = compute_quantiles(
        make_double_df(spark, **DISTRIBUTIONS),
        list(DISTRIBUTIONS),
        10**6,
        at_most_values=True,
    )
    assert actual == {name: sorted(sample) for name, sample in DISTRIBUTIONS.items()}


def test_approx_quantiles_are_deterministic_and_within_rank_error_with_exact_min_max(
    spark,
):
    df = make_double_df(spark, **DISTRIBUTIONS)
    actual = compute_quantiles(df, list(DISTRIBUTIONS), 50, rank_error=0.01)
    assert actual == compute_quantiles(
        df.repartition(5), list(DISTRIBUTIONS), 50, rank_error=0.01
    )
    probabilities = np.linspace(0, 1, 51)
    for name, sample in DISTRIBUTIONS.items():
        assert (actual[name][0], actual[name][-1]) == (sample.min(), sample.max())
        assert (
            np.quantile(sample, (probabilities - 0.01).clip(0), method="lower")
            <= actual[name]
        ).all()
        assert (
            np.quantile(sample, probabilities, method="higher") >= actual[name]
        ).all()


def test_infinities_sort_first_and_last(spark):
    df = make_double_df(spark, x=[np.inf, 1, -np.inf, 3, 1.7e308])
    assert compute_quantiles(df, ["x"], 4)["x"] == [-np.inf, 1, 3, 1.7e308, np.inf]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.floats(allow_nan=False), min_size=20, max_size=80), st.integers(2, 53)
)
def test_quantization_is_monotonic(spark, numbers, bits):
    df = make_double_df(spark, x=sorted(numbers))
    quantized = values(df.selectExpr(f"{quantize_sql('x', bits)} AS cell"), "cell")
    assert all(a <= b for a, b in zip(quantized, quantized[1:]))


def test_grouped_quartiles_handle_skewed_and_single_row_groups(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(module, "STEP_BITS", 8)
    x = DISTRIBUTIONS["hot.value"]
    groups = np.where(
        np.arange(SAMPLE_SIZE) % 3 == 0, None, np.arange(SAMPLE_SIZE) ** 0.8 // 1
    )
    expected = [
        (g, *np.quantile(x[groups == g], [0.25, 0.5, 0.75])) for g in set(groups)
    ]
    assert_rows_equal(
        compute_grouped_quartiles(make_double_df(spark, g=groups, x=x), "x", ["g"]),
        expected,
    )
