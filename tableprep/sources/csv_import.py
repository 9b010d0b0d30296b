"""Read general-purpose CSV files, as written by pandas, spreadsheets and this library.

Quoted fields may contain commas, doubled quotes and line breaks. Empty fields are read as null and
all other values are read verbatim. Records may span lines, so each file is read by a single task.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tableprep.functions.expressions import column
from tableprep.functions.scalars import parse_date
from tableprep.operators.cells import with_column_names
from tableprep.operators.columns import require_no_name_collisions, require_columns
from tableprep.operators.profile import value_counts
from tableprep.session import materialize
from tableprep.sources.csv_files import bad_lines, good_rows
from tableprep.sources.tables import FORMAT_OPTIONS
from tableprep.sources.workspace import Workspace

# Default names that Spark and pandas, respectively, assign to an unnamed first column.
_INDEX_NAMES = ("_c0", "Unnamed: 0")

# Regex for each type, narrowest first. A type is inferred only if all non-null values match.
_TYPE_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]++\z",
    "double": r"(?i)\A([+-]?(([0-9]++\.?[0-9]*+|\.[0-9]++)(e[+-]?[0-9]++)?|inf(inity)?)|nan)\z",
    "boolean": r"(?i)\A(?:true|false)\z",
}


def _read_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Materialize the files as ``file_name``, all non-index columns as strings and ``bad_line``."""
    options = {
        key: value for key, value in FORMAT_OPTIONS["csv"].items() if key != "lineSep"
    }
    reader = spark.read.options(**options, columnNameOfCorruptRecord="bad_line")
    if not (names := reader.csv(path).columns):
        raise ValueError(f"No CSV header in {path}")
    require_no_name_collisions(names, ["file_name", "bad_line"])
    raw_reader = reader.schema(
        StructType([StructField(n, StringType()) for n in [*names, "bad_line"]])
    )
    data_cols = map(column, names[names[0] in _INDEX_NAMES :])
    return materialize(
        raw_reader.csv(path).select(_file_name(), *data_cols, "bad_line")
    )


def _file_name() -> Column:
    encoded = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(encoded), encoded).alias("file_name")


def _infer_types(raw_df: DataFrame, columns: list[str]) -> dict[str, str]:
    """Infer the narrowest type that fits each column. All-null columns default to double.

    Integers that overflow bigint remain strings: they are treated as IDs, which would lose
    precision as doubles.
    """

    def infer_type(text: Column) -> Column:
        is_int, is_double, is_bool = (
            F.bool_and(text.rlike(p)) for p in _TYPE_PATTERNS.values()
        )
        num_bigints = F.count(
            F.when(text.rlike(_TYPE_PATTERNS["bigint"]), text.try_cast("bigint"))
        )
        return (
            F.when(
                is_int,
                F.when(num_bigints == F.count(text), "bigint").otherwise("string"),
            )
            .when(is_double | (F.count(text) == 0), "double")
            .when(is_bool, "boolean")
            .otherwise("string")
        )

    return dict(
        zip(
            columns,
            raw_df.agg(F.array(*map(infer_type, map(column, columns)))).first()[0],
        )
    )


def _cast_columns(
    raw_df: DataFrame, types: Mapping[str, str], date_formats: Mapping[str, str]
) -> DataFrame:
    """Cast columns to their types. If a cast fails, the record is nulled and ``bad_line`` set."""
    casts = {name: column(name).try_cast(dtype) for name, dtype in types.items()}
    failed = F.array(
        *[column(n).isNotNull() & v.isNull() for n, v in casts.items()], F.lit(False)
    )
    record = F.to_csv(
        F.struct(*map(column, types)), FORMAT_OPTIONS["csv"] | {"header": "false"}
    )
    bad_line = F.coalesce("bad_line", F.when(F.array_contains(failed, True), record))
    casts |= {name: parse_date(column(name), fmt) for name, fmt in date_formats.items()}
    typed_cols = [
        F.when(F.isnull("bad_line"), value).alias(name) for name, value in casts.items()
    ]
    return raw_df.withColumn("bad_line", bad_line).select(
        "file_name", *typed_cols, "bad_line"
    )


def _read(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    text_columns: Collection[str],
    date_formats: Mapping[str, str],
) -> tuple[DataFrame, DataFrame]:
    """Return the well-formed records as strings, and all records cast to their types."""
    raw_df = _read_as_strings(spark, path)
    well_formed = good_rows(raw_df).drop("file_name")
    known_types = {field.name: field.dataType.simpleString() for field in schema or []}
    known_types |= dict.fromkeys([*text_columns, *date_formats], "string")
    require_columns(well_formed, known_types)
    if untyped_cols := [
        name for name in well_formed.columns if name not in known_types
    ]:
        known_types |= _infer_types(well_formed, untyped_cols)
    types = {name: known_types[name] for name in well_formed.columns}
    return well_formed, _cast_columns(raw_df, types, date_formats)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    text_columns: Collection[str] = (),
    date_formats: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files with a common header into ``file_name``, the data columns and ``bad_line``.

    An unnamed first column is treated as a row index and dropped. Column types come from
    ``schema``, ``text_columns`` or ``date_formats``, and are otherwise inferred from a full scan.
    Unparsable dates become null. Split the result with ``good_rows`` and ``bad_lines``.
    """
    return _read(spark, path, schema, text_columns, date_formats or {})[1]


def import_csv(
    workspace: Workspace,
    path: str,
    schema: StructType | None = None,
    text_columns: Collection[str] = (),
    date_formats: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files like ``read_csv``, return the valid rows and quarantine the rest.

    Reports ``column_types`` and saves ``quarantine`` and ``unparsed_dates`` to the workspace.
    """
    formats = date_formats or {}
    raw_df, parsed = _read(workspace.spark, path, schema, text_columns, formats)
    valid_df = good_rows(parsed).drop("file_name")
    workspace.report("column_types", dict(valid_df.dtypes))
    failed = {
        n: F.when(parse_date(column(n), f).isNull(), column(n))
        for n, f in formats.items()
    }
    counts = value_counts(raw_df.withColumns(failed), list(formats))
    unparsed = with_column_names(
        counts.select("column_no", "text_value", "n"), list(formats)
    )
    workspace.save_all({"quarantine": bad_lines(parsed), "unparsed_dates": unparsed})
    return valid_df
