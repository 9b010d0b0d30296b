"""Single-scan approximate statistics with bounded error. Only fixed-size sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tableprep.functions.expressions import (
    array_sql,
    number_sql,
    quoted,
    nan_as_null_sql,
)
from tableprep.operators.cells import with_column_names, pad_missing_columns
from tableprep.operators.columns import numeric_columns
from tableprep.operators.joins import MAX_SKETCHES
from tableprep.operators.quantiles import FIVE_NUMBERS

# A KLL sketch of this size has a normalized rank error below 0.15%, with 99% confidence. Its
# count, min and max are exact.
KLL_SIZE = 2000
# 2 ** 15 HyperLogLog registers give a standard error of 0.6%.
HLL_PRECISION = 15

_MERGE_TASKS = 128


def _build_partial_sketches(
    df: DataFrame, value_exprs: Sequence[str], agg_template: str
) -> DataFrame:
    """Apply ``agg_template`` with each expression as ``{x}``, giving a few rows per ``column_no``.

    Building sketches in wide format is several times faster than unpivoting and grouping by
    column. They are merged in two stages so that no single task has to read them all.
    """
    inputs_df = df.selectExpr(
        *[f"{expr} AS x{i}" for i, expr in enumerate(value_exprs)]
    )
    sketches_expr = array_sql(
        f"struct({agg_template.format(x=name)})" for name in inputs_df.columns
    )
    partial_df = (
        inputs_df.coalesce(MAX_SKETCHES)
        .withColumn("merger", F.spark_partition_id() % _MERGE_TASKS)
        .groupBy("merger")
        .agg(F.expr(f"{sketches_expr} AS found"))
        .selectExpr("posexplode_outer(found) AS (column_no, found)")
        .select("column_no", "found.*")
    )
    return pad_missing_columns(partial_df, value_exprs)


def estimate_description(df: DataFrame) -> DataFrame:
    """Compute exact count, mean, min and max, and approximate quartiles, per numeric column."""
    columns = numeric_columns(df)
    agg_template = (
        f"sum({{x}}) AS total, kll_sketch_agg_double({{x}}, {KLL_SIZE}) AS sketch"
    )
    quantiles_expr = (
        "kll_sketch_get_quantile_double(kll, array(0D, 0.25D, 0.5D, 0.75D, 1D))"
    )
    stats_df = (
        _build_partial_sketches(
            df, [number_sql(name) for name in columns], agg_template
        )
        .groupBy("column_no")
        .agg(
            F.sum("total").alias("total"),
            F.kll_merge_agg_double("sketch", KLL_SIZE).alias("kll"),
        )
        .selectExpr(
            "*",
            "kll_sketch_get_n_double(kll) AS n",
            f"if(n > 0, {quantiles_expr}, NULL) AS cuts",
        )
        .selectExpr(
            "column_no",
            "n",
            "try_divide(total, n) AS mean_value",
            *[f"cuts[{j}] AS {name}" for j, name in enumerate(FIVE_NUMBERS)],
        )
    )
    return with_column_names(stats_df, columns)


def _as_bigint_sql(field: StructField) -> str:
    quoted_name = quoted(field.name)
    if isinstance(field.dataType, LongType):
        return quoted_name
    return f"nvl2({nan_as_null_sql(field)}, xxhash64({quoted_name}), NULL)"


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Compute a HyperLogLog ``distinct_estimate`` per column, near-exact at low cardinality."""
    hash_exprs = [_as_bigint_sql(field) for field in df.schema]
    estimates_df = (
        _build_partial_sketches(
            df, hash_exprs, f"hll_sketch_agg({{x}}, {HLL_PRECISION}) AS sketch"
        )
        .groupBy("column_no")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias(
                "distinct_estimate"
            )
        )
    )
    return with_column_names(estimates_df, df.columns)


def estimate_frequent_items(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find the heavy hitters in integer columns using a frequent-items sketch.

    Regardless of row order, the result includes every value that occurs at least
    ``min_support * n`` times among a column's ``n`` values, and none below half that threshold.
    The error in each count is less than a quarter of the threshold.
    """
    values_expr = f"CAST({array_sql(map(quoted, columns))} AS array<bigint>)"
    cells_df = df.coalesce(MAX_SKETCHES).selectExpr(
        f"posexplode({values_expr}) AS (column_no, value)"
    )
    top_k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(14 / min_support)
    frequent_df = (
        cells_df.filter("value IS NOT NULL")
        .groupBy("column_no")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"approx_top_k(value, {top_k}, {max_items_tracked}) top"),
        )
        .selectExpr("column_no", "inline(top) AS (code_value, count_estimate)", "n")
        .filter(F.col("count_estimate") >= 0.75 * min_support * F.col("n"))
    )
    return with_column_names(frequent_df, columns)
