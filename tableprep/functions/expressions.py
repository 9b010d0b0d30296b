"""Helpers for building expressions over columns with arbitrary names.

Expressions that are repeated for every column of a wide table are built as SQL strings (the
``_sql`` functions), because each Column method call is a separate round trip to the JVM.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

DOUBLE_BITS = 53


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this literal name."""
    return F.col(quoted(name))


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``name`` until it is not in ``existing_names``, ignoring case."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while name.lower() in lowercase_names:
        name += "_"
    return name


def number_sql(name: str) -> str:
    """Return SQL that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(double({quoted(name)}), NULL)"


def number(name: str) -> Column:
    """Cast a numeric column to double and replace NaN with null."""
    return F.expr(number_sql(name))


def nan_as_null_sql(field: StructField) -> str:
    """Return SQL that replaces NaN with null in any column, preserving its type."""
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"nanvl({quoted(field.name)}, NULL)"
    return quoted(field.name)


def constant_sql(value: float | None) -> str:
    """Return a SQL double literal for ``value`` with no loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def array_sql(terms: Iterable[str]) -> str:
    """Return SQL for an array of the given terms."""
    return f"array({', '.join(terms)})"


def tree_reduce_sql(operator: str, terms: Sequence[str], default: str) -> str:
    """Combine terms in a balanced tree, to limit nesting depth with thousands of terms."""
    if len(terms) <= 1:
        return f"({terms[0]})" if terms else default
    mid = len(terms) // 2
    left = tree_reduce_sql(operator, terms[:mid], default)
    right = tree_reduce_sql(operator, terms[mid:], default)
    return f"({left} {operator} {right})"


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal from a single JSON string, which the optimizer constant-folds once."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def pick(
    values: Iterable, element_type: str, index: str | Column = "column_no"
) -> Column:
    """Look up the element of a constant list at each row's 0-based ``index``."""
    return F.get(constant_array(values, element_type), index)


def quantize_sql(value: str, bits: int) -> str:
    """Return SQL that quantizes doubles into buckets of ``bits`` significant bits.

    The mapping is monotonically non-decreasing and does not depend on the data's range: each
    power-of-two interval is split into ``2 ** (bits - 1)`` buckets. Uses Veltkamp splitting, with
    the value scaled down first so that the product cannot overflow.
    """
    if bits >= DOUBLE_BITS:
        return value
    scaled = f"({value} * {constant_sql(2.0**-64)})"
    product = f"({scaled} * {constant_sql(2.0 ** (DOUBLE_BITS - bits) + 1)})"
    return f"nanvl({product} - ({product} - {scaled}), {scaled})"
