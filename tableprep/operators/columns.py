"""Select, drop and rename columns. Unknown names raise an error rather than being ignored."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    AtomicType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from tableprep.functions.expressions import quoted, nan_as_null_sql


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any of ``names`` that are missing from the DataFrame."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"No such columns: {missing}. The table has {df.columns}")


def require_no_name_collisions(
    names: Iterable[str], output_names: Iterable[str]
) -> None:
    """Raise ``ValueError`` if a passthrough column name collides with one of ``output_names``."""
    if collisions := sorted({name.lower() for name in names} & set(output_names)):
        raise ValueError(
            f"The result has its own columns {collisions}; rename those of the input"
        )


def make_private_aliases(
    names: Sequence[str], output_names: Iterable[str]
) -> dict[str, str]:
    """Map private aliases to passthrough columns to avoid collisions with intermediate columns."""
    require_no_name_collisions(names, output_names)
    return {f"_passed{i}": name for i, name in enumerate(names)}


def _columns_of_type(df: DataFrame, kind: type, exclude: Iterable[str]) -> list[str]:
    excluded = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, kind) and f.name not in excluded
    ]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of all numeric columns, in schema order."""
    return _columns_of_type(df, NumericType, exclude)


def double_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of double columns, which are the measures if ids and codes are integers."""
    return _columns_of_type(df, DoubleType, exclude)


def text_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of string columns, in schema order."""
    return _columns_of_type(df, StringType, exclude)


def scalar_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of all columns except arrays, maps and structs, in schema order."""
    return _columns_of_type(df, AtomicType, exclude)


def columns_containing(
    df: DataFrame, substring: str, exclude: Iterable[str] = ()
) -> list[str]:
    """Return column names containing a case-sensitive substring, e.g. ``"id"`` for keys and codes."""
    excluded = set(exclude)
    return [name for name in df.columns if substring in name and name not in excluded]


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns, all of which must exist."""
    names = list(names)
    require_columns(df, names)
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, all of which must exist."""
    require_columns(df, mapping)
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def with_sql(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    merged = {name: quoted(name) for name in df.columns} | dict(expressions)
    return df.selectExpr(*[f"{sql} AS {quoted(name)}" for name, sql in merged.items()])


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return with_sql(df, {field.name: nan_as_null_sql(field) for field in df.schema})


def widen_numbers(df: DataFrame) -> DataFrame:
    """Upcast integers to bigint and floats to double, so types are consistent across sources."""
    upcasts = {IntegralType: "bigint", FloatType: "double"}
    casts = {
        n: sql_type
        for kind, sql_type in upcasts.items()
        for n in _columns_of_type(df, kind, ())
    }
    return with_sql(
        df, {name: f"{sql_type}({quoted(name)})" for name, sql_type in casts.items()}
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match a DDL ``schema``, filling missing columns with null.

    This gives downstream consumers a stable schema after steps whose columns depend on the data.
    """
    existing = set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({quoted(field.name) if field.name in existing else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in StructType.fromDDL(schema)
        ]
    )
