"""Strict parsing of CSV files that have a header and one record per line.

Files are read line by line, so large files can be split across tasks and a malformed line is
preserved without corrupting adjacent records. Reading and parsing also support streaming. In
*indexed* files, as written by pandas, the first field is an unnamed row index, which is dropped.
For general-purpose CSV written by other tools, see ``csv_import``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, DoubleType, LongType, StructType

from tableprep.functions.csv_fields import (
    has_field_count,
    is_number,
    is_integer,
    fields_equal,
    split_fields,
    unquote,
)
from tableprep.functions.expressions import pick, quoted
from tableprep.operators.cells import unpivot_typed, pad_missing_columns
from tableprep.session import materialize


def read_lines(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    name_expr: str = "_metadata.file_name",
) -> DataFrame:
    """Read CSV files into ``file_name``, ``line`` and ``is_header`` columns.

    ``name_expr`` is the SQL expression that populates ``file_name``.
    """
    lines = reader.text(path)

    # The text source has no line numbers. Each task reads its blocks sequentially, however, so the
    # header can be identified as the first line of a file's first block.
    def mark_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_id = 0
        for batch in filter(len, batches):
            block_ids = batch["opening"].to_numpy()
            is_header = (block_ids != 0) & (
                block_ids != np.append(prev_id, block_ids[:-1])
            )
            prev_id = block_ids[-1]
            yield batch.drop_columns("opening").append_column(
                "is_header", pa.array(is_header)
            )

    tagged_df = lines.selectExpr(
        f"{name_expr} AS file_name",
        "value AS line",
        "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0) AS opening",
    )
    return tagged_df.mapInArrow(
        mark_headers, "file_name string, line string, is_header boolean"
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and empty lines from the output of ``read_lines``."""
    return lines.where("NOT is_header AND line != ''").drop("is_header")


def _extract_fields(num_fields: int, indexed: bool) -> list[Column]:
    """Return the unquoted elements of the ``fields`` column, skipping the index if present."""
    return [unquote(F.get("fields", i + indexed)) for i in range(num_fields)]


def _is_castable(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, LongType):
        return text.isNull() | is_integer(text)
    if isinstance(data_type, DoubleType):
        return text.isNull() | is_number(text)
    return text.isNull() | text.try_cast(data_type).isNotNull()


def parse_records(
    lines: DataFrame, schema: StructType, indexed: bool = True
) -> DataFrame:
    """Parse ``line`` into the columns of ``schema`` plus a ``bad_line`` column.

    If a line has invalid quoting, the wrong field count or a type mismatch, its parsed columns are
    null and the raw line is stored in ``bad_line``.
    """
    line, valid = F.col("line"), F.col("good")
    fields = F.when(has_field_count(line, len(schema) + indexed), split_fields(line))
    field_map = {f"text{i}": field for i, field in enumerate(schema)}
    is_parsable = F.isnotnull("fields")
    for raw_col, field in field_map.items():
        is_parsable &= _is_castable(F.col(raw_col), field.dataType)
    values = [
        F.when(valid, F.col(c).cast(f.dataType)).alias(f.name)
        for c, f in field_map.items()
    ]
    return (
        lines.withColumn("fields", fields)
        .withColumns(dict(zip(field_map, _extract_fields(len(schema), indexed))))
        .withColumn("good", is_parsable)
        .select(
            *lines.drop("line").columns, *values, F.when(~valid, line).alias("bad_line")
        )
    )


def good_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid rows from ``parse_records``, including ``file_name``."""
    return parsed.where("bad_line IS NULL").drop("bad_line")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines from ``parse_records``, including ``file_name``."""
    return parsed.where("bad_line IS NOT NULL").select("file_name", "bad_line")


def parse_with_headers(
    lines: DataFrame, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Compute ``parse_records`` and ``unexpected_headers`` in a single scan of indexed files."""
    filtered_df = lines.where("is_header OR line != ''")
    with_header_df = filtered_df.selectExpr("*", "if(is_header, line, NULL) AS header")
    parsed = materialize(parse_records(with_header_df, schema))
    headers = parsed.selectExpr("file_name", "header AS line", "is_header")
    records = parsed.where("NOT is_header").drop("is_header", "header")
    return records, unexpected_headers(headers, schema.names)


def unexpected_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``file_name`` and ``header`` for files with a mismatched header.

    The expected header is an unnamed index followed by ``columns``.
    """
    unexpected = lines.where(
        F.col("is_header") & ~fields_equal(F.col("line"), ["", *columns])
    )
    return unexpected.selectExpr("file_name", "line AS header").distinct()


def parse_text_fields(
    lines: DataFrame, columns: Sequence[str], indexed: bool = True
) -> DataFrame:
    """Parse well-formed lines into string columns, dropping the index if present."""
    well_formed = lines.where(has_field_count(F.col("line"), len(columns) + indexed))
    fields_df = well_formed.select(split_fields(F.col("line")).alias("fields"))
    return fields_df.select(*_extract_fields(len(columns), indexed)).toDF(*columns)


def infer_types(df: DataFrame) -> DataFrame:
    """Count the values of each type in every string column and infer its narrowest type.

    All rows are scanned, because a type inferred from a sample can fail on an unsampled value.
    """
    text = F.col("text_value")
    value_type = (
        F.when(text.isNull(), "null")
        .when(is_integer(text), "integer")
        .when(is_number(text), "decimal")
        .otherwise("text")
    )
    unpivoted_df = unpivot_typed(df, df.columns, with_missing=True)
    type_counts = unpivoted_df.groupBy("column_no", value_type.alias("kind")).count()
    value_types = ["null", "integer", "decimal", "text"]
    pivoted_df = (
        pad_missing_columns(type_counts, df.columns)
        .groupBy("column_no")
        .agg(
            *[
                F.expr(f"sum(if(kind = '{t}', count, 0)) AS {t}_count")
                for t in value_types
            ]
        )
    )
    inferred_type_sql = (
        "CASE WHEN text_count > 0 OR integer_count + decimal_count = 0 THEN 'string'"
        " WHEN decimal_count > 0 THEN 'double' ELSE 'bigint' END AS inferred_type"
    )
    return pivoted_df.select(
        F.expr("column_no + 1 AS field_no"),
        pick(df.columns, "string").alias("column_name"),
        F.expr(inferred_type_sql),
        *[f"{t}_count" for t in value_types],
    )


def to_ddl_schema(types_df: DataFrame) -> str:
    """Convert the output of ``infer_types`` to a DDL schema string."""
    fields = sorted(
        types_df.select("field_no", "column_name", "inferred_type").collect()
    )
    return ", ".join(f"{quoted(name)} {type_name}" for _, name, type_name in fields)
