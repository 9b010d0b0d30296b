"""Tests that splits have exact sizes, are deterministic, and are independent of row values."""

from fractions import Fraction

import pytest

from tableprep.operators import split as module
from tableprep.operators.split import (
    SplitRatios,
    single_row_classes,
    split_by_hash,
    split_exact,
)
from tests.split_rules import (
    assert_split_sizes,
    assert_stratified,
    assert_split_independent,
)
from tests.support import assert_rows_equal, get_physical_plan, rows


@pytest.mark.parametrize("size", [0, 1, 2, 3, 113, 200])
def test_split_sizes_are_exact(spark, size):
    split_pdf = split_exact(spark.range(size), ["id"]).toPandas()
    assert sorted(split_pdf.id) == list(range(size))
    assert_split_sizes(split_pdf)


def test_split_assignment_depends_only_on_keys_and_seed(spark):
    df = spark.range(6000)
    split_df = split_exact(df, ["id"])
    assert "Exchange" not in get_physical_plan(split_df)
    assert_rows_equal(
        split_exact(df.orderBy(-df.id).repartition(5), ["id"]), rows(split_df)
    )
    assert rows(split_exact(df, ["id"], seed=1)) != rows(split_df)
    split_pdf = split_df.toPandas()
    assert_split_independent(split_pdf, split_pdf.id // 1000)
    assert_split_independent(split_pdf, split_pdf.id % 4)


def test_custom_split_ratios(spark):
    ratios = SplitRatios(kept=Fraction(1, 2), train=Fraction(1))
    split_df = split_exact(spark.range(101), ["id"], shares=ratios)
    assert_rows_equal(split_df.groupBy("split").count(), [("train", 50), ("test", 51)])
    with pytest.raises(ValueError):
        SplitRatios(kept=Fraction(1))


def test_heavily_duplicated_rows_are_split_independently(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, NULL, id % 500) AS x")
    split_df = split_exact(df, key=None)
    assert_rows_equal(split_df.select("x"), rows(df))
    assert_rows_equal(split_exact(df.repartition(3), key=None), rows(split_df))
    split_pdf = split_df.toPandas()
    assert_split_sizes(split_pdf)
    assert_split_independent(split_pdf, split_pdf.x.isna())


def test_rejects_non_unique_key(spark):
    with pytest.raises(ValueError, match="key=None"):
        split_exact(spark.range(50).selectExpr("id % 2 AS x"), ["x"])


def test_retries_on_tie_at_split_boundary(spark, monkeypatch):
    original_draw = module._draw

    def draw_ties_on_first_attempt(key, seed, attempt):
        return original_draw(key, seed, attempt) * attempt

    monkeypatch.setattr(module, "_draw", draw_ties_on_first_attempt)
    df = spark.range(100).selectExpr("id", "id % 2 AS label")
    assert_split_sizes(split_exact(df, ["id"]).toPandas())
    assert_stratified(split_exact(df, ["id"], stratify="label").toPandas(), "label")


def test_stratified_split_preserves_ratios_for_skewed_null_and_rare_classes(
    spark, as_if_large
):
    label_expr = (
        "CASE WHEN id < 1000 THEN 0 WHEN id > 1100 THEN int(pow(id, 0.85)) END AS label"
    )
    df = spark.range(3000).selectExpr("id", label_expr)
    split_df = split_exact(df, ["id"], stratify="label")
    assert_rows_equal(split_df.drop("split"), rows(df))
    assert_stratified(split_df.toPandas(), "label")


def test_single_row_classes_are_split_and_reported(spark):
    df = spark.range(12).selectExpr("id", "nullif(least(id, 2), 0) AS label")
    assert_stratified(split_exact(df, ["id"], stratify="label").toPandas(), "label")
    assert_rows_equal(single_row_classes(df, "label"), [(None,), (1,)])


def test_hash_split_is_stable_as_table_grows(spark):
    full_split_df = split_by_hash(spark.range(20_000), ["id"])
    assert_rows_equal(
        split_by_hash(spark.range(500), ["id"]), rows(full_split_df.where("id < 500"))
    )
    split_pdf = full_split_df.toPandas()
    assert_split_independent(split_pdf, split_pdf.id % 2)
