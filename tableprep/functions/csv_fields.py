"""Strict CSV line parsing with regular expressions.

Spark's CSV reader tolerates stray quotes and padded numbers, which lets malformed lines pass as
valid data. Here a field must be fully quoted, with inner quotes doubled, or contain no quotes.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive, to avoid backtracking and stack overflows on long malformed lines.
_FIELD = r'(?:"[^"\r\n]*+(?:""[^"\r\n]*+)*+"|[^,"\r\n]*+)'
_INTEGER = r"-?[0-9]{1,18}+"


def has_field_count(line: Column, count: int) -> Column:
    """Check that the line consists of exactly ``count`` well-formed fields."""
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{count - 1}}}\z")


def fields_equal(line: Column, expected: Sequence[str]) -> Column:
    """Check that the line's fields, quoted or not, exactly match the ``expected`` strings."""
    pattern = ",".join(f'(?:{text}|"{text}")' for text in map(re.escape, expected))
    return line.rlike(rf"\A{pattern}\z")


def split_fields(line: Column) -> Column:
    """Split a well-formed line into fields, preserving their quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Unquote a field without trimming it. An empty field, quoted or not, becomes null."""
    inner = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), inner)
        .otherwise(field)
    )


def is_integer(text: Column) -> Column:
    """Check for an optional minus sign and 1 to 18 digits, which always fits in a bigint."""
    return text.rlike(rf"\A{_INTEGER}\z")


def is_number(text: Column) -> Column:
    """Check for an integer, optionally followed by a decimal point and digits."""
    return text.rlike(rf"\A{_INTEGER}(?:\.[0-9]++)?\z")
