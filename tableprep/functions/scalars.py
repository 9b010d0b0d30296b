"""Recoding and strict parsing of scalar values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Binary encoding for yes/no columns.
YES_NO = {"Yes": 1, "No": 0, "No phone service": 0, "No internet service": 0}

_PLAIN_DECIMAL = r"\A *+-?[0-9]++(\.[0-9]++)? *+\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def recode(value: Column, mapping: Mapping) -> Column:
    """Map values through ``mapping`` by exact match; unmapped values become null."""
    recoded = F.when(F.lit(False), None)
    for new in dict.fromkeys(mapping.values()):
        recoded = recoded.when(
            value.isin([old for old in mapping if mapping[old] == new]), new
        )
    return recoded


def code_to_label(code: Column, labels: Mapping[int, str]) -> Column:
    """Map an integer code to its label, falling back to the code as a string."""
    return F.coalesce(recode(code, labels), code.cast("string"))


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal. A single space (nothing billed yet) is 0; other text is null."""
    return F.when(text == " ", 0.0).when(
        text.rlike(_PLAIN_DECIMAL), text.try_cast("double")
    )


def parse_date(text: Column, date_format: str | None = None) -> Column:
    """Parse a date in years 1 to 9999 as a midnight ``timestamp_ntz``, or null if invalid.

    The text must match the Spark pattern ``date_format``, or exactly yyyy-MM-dd if none is given.
    """
    if date_format is None:
        return F.when(text.rlike(_ISO_DATE), text.try_cast("timestamp_ntz"))
    parsed_date = F.try_to_date(text, date_format)
    return F.when(
        F.year(parsed_date).between(1, 9999), parsed_date.cast("timestamp_ntz")
    )


def truncate(value: Column) -> Column:
    """Truncate a number to a bigint. Nulls and out-of-range values become null."""
    return value.try_cast("bigint")
