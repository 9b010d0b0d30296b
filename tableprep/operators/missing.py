"""Count missing values and drop sparse columns and rows."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.expressions import (
    array_sql,
    column,
    tree_reduce_sql,
    pick,
    nan_as_null_sql,
)
from tableprep.operators.columns import drop_columns
from tableprep.session import checkpoint, create_small_df


def _aggregate_non_null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts_sql = array_sql(
        f"count({nan_as_null_sql(df.schema[name])})" for name in columns
    )
    return df.selectExpr("count(*) AS row_count", f"{counts_sql} AS counts")


def count_non_null(df: DataFrame, columns: Sequence[str]) -> tuple[int, dict[str, int]]:
    """Return the row count and each column's non-null count, treating NaN as null."""
    row_count, counts = _aggregate_non_null_counts(df, columns).collect()[0]
    return row_count, dict(zip(columns, counts))


def non_null_count_per_row(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an expression that counts each row's non-null values in ``columns``."""
    terms = [f"int({nan_as_null_sql(df.schema[name])} IS NOT NULL)" for name in columns]
    return F.expr(tree_reduce_sql("+", terms, "0"))


def table_info(
    df: DataFrame, known_counts: tuple[int, Sequence[int]] | None = None
) -> DataFrame:
    """Return each column's position, type, non-null and missing counts, and rank by missing count.

    Pass the row count and per-column non-null counts as ``known_counts`` to skip the scan.
    """
    types = [field.dataType.simpleString() for field in df.schema]
    if known_counts is None:
        counts_df = _aggregate_non_null_counts(df, df.columns)
    else:
        counts_df = create_small_df(
            df.sparkSession, [known_counts], "row_count bigint, counts array<bigint>"
        )
    per_column_df = counts_df.selectExpr(
        "*", "posexplode(counts) AS (column_no, non_null_count)"
    )
    return per_column_df.select(
        pick(df.columns, "string").alias("column_name"),
        "column_no",
        pick(types, "string").alias("type_name"),
        "row_count",
        "non_null_count",
        F.expr("row_count - non_null_count AS num_rows_missing"),
        F.expr(
            "try_divide(100D * (row_count - non_null_count), row_count) percent_rows_missing"
        ),
        F.expr(
            "1 + size(filter(counts, other -> other < non_null_count)) AS missing_rank"
        ),
    )


def missing_by_row(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each row's ``key`` with its count and percentage of missing values."""
    num_cols = len(df.columns)
    missing_count = (num_cols - non_null_count_per_row(df, df.columns)).alias(
        "num_cols_missing"
    )
    return df.select(*map(column, key), missing_count).withColumn(
        "percent_cols_missing", F.expr(f"100D * num_cols_missing / {num_cols}")
    )


def sort_by_missing_count(counts_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sort ``missing_by_row`` output by descending count, breaking ties on ``key`` to avoid skew.

    A sort reads its input twice, so the counts are checkpointed to avoid rescanning the wide table.
    """
    return checkpoint(counts_df).orderBy(F.desc("num_cols_missing"), *map(column, key))


def min_required_count(threshold: float | Fraction, total: int) -> int:
    """Return ``threshold * total``, rounded half to even."""
    if not 0 <= threshold <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {threshold}")
    return round(Fraction(str(threshold)) * total)


def _get_dense_columns(
    row_count: int, counts: Mapping[str, int], threshold: float | Fraction
) -> list[str]:
    return [
        name
        for name, count in counts.items()
        if count >= min_required_count(threshold, row_count)
    ]


def drop_sparse_columns(
    df: DataFrame, threshold: float = 0.5, labels: Sequence[str] = ()
) -> DataFrame:
    """Drop columns whose non-null fraction is below ``threshold``, always keeping ``labels``."""
    features = [name for name in df.columns if name not in labels]
    return drop_columns(
        df,
        set(features)
        - set(_get_dense_columns(*count_non_null(df, features), threshold)),
    )


def drop_sparse_rows(
    df: DataFrame, threshold: float = 0.75, labels: Sequence[str] = ()
) -> DataFrame:
    """Drop rows whose non-null fraction is below ``threshold``, ignoring the ``labels`` columns."""
    features = [name for name in df.columns if name not in labels]
    return df.filter(
        non_null_count_per_row(df, features)
        >= min_required_count(threshold, len(features))
    )


def drop_sparse(
    df: DataFrame,
    column_threshold: float = 0.5,
    row_threshold: float = 0.75,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Drop sparse columns, then drop rows that are sparse in the remaining columns."""
    return drop_sparse_rows(
        drop_sparse_columns(df, column_threshold, labels), row_threshold, labels
    )


def sweep_sparse_thresholds(df: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Report what ``drop_sparse`` would keep for each pair of thresholds, in two scans total."""
    row_count, counts = count_non_null(df, df.columns)
    dense_cols = {
        pct: _get_dense_columns(row_count, counts, Fraction(pct, 100))
        for pct in percents
    }
    per_row_df = df.select(
        *[
            non_null_count_per_row(df, dense_cols[p]).alias(f"filled_{p}")
            for p in dense_cols
        ]
    )

    def build_summary_sql(column_pct: int, row_pct: int) -> str:
        num_cols = len(dense_cols[column_pct])
        is_dense = f"filled_{column_pct} >= {min_required_count(Fraction(row_pct, 100), num_cols)}"
        return (
            f"struct({column_pct} AS column_pct, {row_pct} AS row_pct, {num_cols} AS columns_kept,"
            f" count_if({is_dense}) AS rows_kept,"
            f" coalesce(sum(if({is_dense}, {num_cols} - filled_{column_pct}, 0)), 0) AS cells_missing)"
        )

    summaries = array_sql(
        build_summary_sql(column_pct, row_pct)
        for column_pct in dense_cols
        for row_pct in dense_cols
    )
    return per_row_df.selectExpr(f"{summaries} AS outcomes").selectExpr(
        "inline(outcomes)"
    )
