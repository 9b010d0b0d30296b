"""Unpivot to long format (one row per cell) to aggregate any number of columns in a single scan.

``column_no`` identifies a cell's source column by its index in the requested list. Integers are
faster to shuffle and hash than names, so ``with_column_names`` restores the names at the end.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from tableprep.functions.expressions import array_sql, number_sql, pick, nan_as_null_sql

# Value columns produced by ``unpivot_typed``, and their SQL types.
VALUE_COLUMNS = {
    "long_value": "bigint",
    "double_value": "double",
    "text_value": "string",
}


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str | Column] = (),
    with_missing: bool = False,
) -> DataFrame:
    """Unpivot to one row per cell: the ``keep`` columns, ``column_no`` and a double ``value``."""
    values = F.expr(f"CAST({array_sql(map(number_sql, columns))} AS array<double>)")
    cells = df.select(*keep, F.posexplode(values).alias("column_no", "value"))
    return cells if with_missing else cells.filter("value IS NOT NULL")


def value_column_for(data_type: DataType) -> str:
    """Return the name of the column in ``VALUE_COLUMNS`` that stores values of this type."""
    if isinstance(data_type, IntegralType):
        return "long_value"
    return "double_value" if isinstance(data_type, NumericType) else "text_value"


def unpivot_typed(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str | Column] = (),
    with_missing: bool = False,
) -> DataFrame:
    """Unpivot mixed-type columns, storing each value in the matching ``VALUE_COLUMNS`` column.

    Integers keep full 64-bit precision. Dates, booleans and other types are cast to strings.
    """
    arrays, values, column_order = [], [], []
    for value_col, sql_type in VALUE_COLUMNS.items():
        indices = [
            i
            for i, name in enumerate(columns)
            if value_column_for(df.schema[name].dataType) == value_col
        ]
        casts = [
            f"CAST({nan_as_null_sql(df.schema[columns[i]])} AS {sql_type})"
            for i in indices
        ]
        arrays.append(
            F.expr(f"CAST({array_sql(casts)} AS array<{sql_type}>) AS {value_col}")
        )
        values.append(F.expr(f"get({value_col}, _position - {len(column_order)})"))
        column_order += indices
    cells = (
        df.select(*keep, *arrays)
        .selectExpr(
            "*",
            f"posexplode(CAST({array_sql(map(str, column_order))} AS array<int>))"
            " AS (_position, column_no)",
        )
        .withColumns(dict(zip(VALUE_COLUMNS, values)))
        .drop("_position")
    )
    return (
        cells
        if with_missing
        else cells.filter(" OR ".join(f"{c} IS NOT NULL" for c in VALUE_COLUMNS))
    )


def pad_missing_columns(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a null placeholder row per column, so empty columns still appear after aggregation."""
    placeholders = cells.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id) AS column_no"
    )
    return cells.unionByName(placeholders, allowMissingColumns=True)


def with_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``column_no`` with a leading ``column_name`` column."""
    return df.select(pick(columns, "string").alias("column_name"), "*").drop(
        "column_no"
    )
