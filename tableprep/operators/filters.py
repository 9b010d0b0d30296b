"""Row filters with explicit null handling."""

from collections.abc import Collection, Sequence
from typing import Literal

from pyspark.sql import DataFrame

from tableprep.functions.expressions import (
    column,
    tree_reduce_sql,
    quoted,
    nan_as_null_sql,
)

_OPERATORS = {"any": "OR", "all": "AND"}


def keep_values(df: DataFrame, name: str, values: Collection) -> DataFrame:
    """Keep rows whose value is in ``values``. Nulls are kept only if ``None`` is listed."""
    in_values = column(name).isin([value for value in values if value is not None])
    return df.filter(in_values | column(name).isNull() if None in values else in_values)


def exclude_values(df: DataFrame, name: str, values: Collection) -> DataFrame:
    """Drop rows whose value is in ``values``. Unlike ``NOT IN``, this keeps nulls unless listed."""
    not_in_values = ~column(name).isin([value for value in values if value is not None])
    if None in values:
        return df.filter(not_in_values & column(name).isNotNull())
    return df.filter(not_in_values | column(name).isNull())


def filter_non_null(
    df: DataFrame, columns: Sequence[str], how: Literal["any", "all"] = "all"
) -> DataFrame:
    """Keep rows where all, or any, of the columns are non-null. NaN is treated as null."""
    predicates = [f"{nan_as_null_sql(df.schema[name])} IS NOT NULL" for name in columns]
    return df.filter(tree_reduce_sql(_OPERATORS[how], predicates, "true"))


def filter_nonzero(
    df: DataFrame, columns: Sequence[str], how: Literal["any", "all"] = "all"
) -> DataFrame:
    """Keep rows where all, or any, of the columns are non-zero. Null counts as non-zero."""
    predicates = [f"{quoted(name)} IS DISTINCT FROM 0" for name in columns]
    return df.filter(tree_reduce_sql(_OPERATORS[how], predicates, "true"))
