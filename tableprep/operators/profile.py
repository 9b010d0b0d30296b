"""Column profiling: exact statistics, value counts and numeric or categorical roles."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tableprep.functions.expressions import array_sql, column, number_sql, pick, quoted
from tableprep.operators.cells import (
    VALUE_COLUMNS,
    with_column_names,
    unpivot_numeric,
    unpivot_typed,
    pad_missing_columns,
)
from tableprep.operators.columns import numeric_columns
from tableprep.operators.joins import lookup_join
from tableprep.operators.quantiles import (
    FIVE_NUMBERS,
    QuantilesByColumn,
    materialize_coarse_buckets,
    compute_quantiles,
)
from tableprep.session import checkpoint

# The [min, max] of each column; both are None if the column has no non-null values.
MinMaxByColumn = dict[str, list[float | None]]


def sample_std(expr: str) -> Column:
    """Return a sample standard deviation aggregate that is exactly 0 for constant input."""
    return F.expr(f"stddev_samp({expr}) * int(min({expr}) < max({expr}))")


def aggregate_columns(
    df: DataFrame, columns: Sequence[str], *functions: str
) -> dict[str, list]:
    """Apply the named SQL aggregate functions to each numeric column in a single scan."""
    exprs = [
        array_sql(f"{f}({number_sql(name)})" for f in functions) for name in columns
    ]
    return (
        dict(zip(columns, df.selectExpr(array_sql(exprs)).collect()[0][0]))
        if columns
        else {}
    )


def extremes(df: DataFrame, columns: Sequence[str]) -> MinMaxByColumn:
    """Return each numeric column's ``[min, max]``."""
    return aggregate_columns(df, columns, "min", "max")


class ColumnStats(NamedTuple):
    """A numeric column's min, max, mean, missing count and a lower bound on its distinct count."""

    low: float | None
    high: float | None
    mean: float | None
    missing: int
    distinct_at_least: int


def _distinct_lower_bound_sql(name: str) -> str:
    return f"coalesce(bit_count(bit_or(shiftleft(1L, hash({quoted(name)})))) - 2, 0)"


def compute_column_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    """Compute column statistics in one scan so that several steps on the table can reuse them."""
    if not columns:
        return {}

    def build_stats_sql(name: str) -> str:
        x = number_sql(name)
        # Use sum / count instead of avg so the mean and missing count share one count aggregate.
        mean = f"try_divide(sum({x}), count({x}))"
        missing = f"count(*) - count({x})"
        return f"struct(min({x}), max({x}), {mean}, {missing}, {_distinct_lower_bound_sql(name)})"

    stats = df.selectExpr(array_sql(map(build_stats_sql, columns))).collect()[0][0]
    return {name: ColumnStats(*row) for name, row in zip(columns, stats)}


def _lookup_quantile(quantiles: QuantilesByColumn, index: int) -> Column:
    return pick([values and values[index] for values in quantiles.values()], "double")


def compute_deviation_sums(
    cells_df: DataFrame, quantiles: QuantilesByColumn, *by: Column
) -> DataFrame:
    """Sum deviations (``total``) and their ``squares`` per ``column_no``, with the count ``n``.

    ``quantiles`` must hold the five-number summaries of the same unpivoted numeric values.
    Deviations are measured from the median, which is always within one standard deviation of the
    mean, so plain sums are numerically stable.
    """
    deviations_df = cells_df.withColumn(
        "deviation", F.col("value") - _lookup_quantile(quantiles, 2)
    )
    return deviations_df.groupBy("column_no", *by).agg(
        F.expr("count(*) AS n"),
        F.expr("sum(deviation) AS total"),
        F.expr("sum(deviation * deviation) AS squares"),
    )


def describe_from_sums(sums_df: DataFrame, quantiles: QuantilesByColumn) -> DataFrame:
    """Derive ``describe`` output per ``column_no`` from deviation sums and their quantiles."""
    per_column_df = (
        pad_missing_columns(sums_df, list(quantiles))
        .groupBy("column_no")
        .agg(
            F.expr("coalesce(sum(n), 0) AS n"),
            *[F.sum(c).alias(c) for c in ("total", "squares")],
        )
    )
    return per_column_df.select(
        "column_no",
        "n",
        (_lookup_quantile(quantiles, 2) + F.try_divide("total", "n")).alias(
            "mean_value"
        ),
        F.expr(
            "sqrt(try_divide(squares - total * try_divide(total, n), n - 1)) AS std_value"
        ),
        *[
            _lookup_quantile(quantiles, i).alias(name)
            for i, name in enumerate(FIVE_NUMBERS)
        ],
    )


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of numeric columns."""
    columns = numeric_columns(df) if columns is None else columns
    quantiles = compute_quantiles(df, columns, 4)
    sums_df = compute_deviation_sums(unpivot_numeric(df, columns), quantiles)
    return with_column_names(describe_from_sums(sums_df, quantiles), columns)


def value_counts(
    df: DataFrame, columns: Sequence[str], with_missing: bool = False
) -> DataFrame:
    """Return the row count ``n`` of each distinct value, in the ``unpivot_typed`` format."""
    cells_df = unpivot_typed(df, columns, with_missing=with_missing)
    return cells_df.groupBy("column_no", *VALUE_COLUMNS).agg(F.count("*").alias("n"))


def ranked_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts with a per-column ``frequency_rank``: 1 + number of more frequent values.

    The window runs over distinct frequencies rather than values. These sum to at most the row
    count, so even a trillion rows yield fewer than 1.5 million of them per column.
    """
    counts_df = checkpoint(value_counts(df, columns))
    frequency_window = Window.partitionBy("column_no").orderBy(F.desc("n"))
    rank = F.sum("count").over(frequency_window) - F.col("count") + 1
    ranks_df = counts_df.groupBy("column_no", "n").count()
    ranks_df = checkpoint(
        ranks_df.select("column_no", "n", rank.alias("frequency_rank"))
    )
    return with_column_names(
        lookup_join(counts_df, ranks_df, ["column_no", "n"]), columns
    )


def compute_column_profile(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Profile each column: type; row, non-null and exact distinct counts; numeric mean/min/max."""
    columns = df.columns if columns is None else columns
    counts_df = pad_missing_columns(
        value_counts(df, columns, with_missing=True), columns
    ).selectExpr(
        "column_no",
        "coalesce(n, 0) AS n",
        "coalesce(double_value, long_value) AS value",
        " OR ".join(f"{value_col} IS NOT NULL" for value_col in VALUE_COLUMNS)
        + " AS filled",
    )
    stats_df = counts_df.groupBy("column_no").agg(
        F.expr("sum(n) AS row_count"),
        F.expr("sum(if(filled, n, 0)) AS non_null_count"),
        F.expr("count_if(filled) AS distinct_count"),
        F.expr("try_divide(sum(value * n), sum(if(filled, n, 0))) AS mean_value"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )
    types = [df.schema[name].dataType.simpleString() for name in columns]
    return stats_df.select(
        pick(columns, "string").alias("column_name"),
        pick(types, "string").alias("type_name"),
        "*",
    )


def filter_by_min_distinct(
    df: DataFrame,
    min_distinct: int,
    lower_bounds: Mapping[str, int],
    skip_cols: Collection[str] = (),
) -> list[str]:
    """Return the columns in ``lower_bounds`` that have at least ``min_distinct`` distinct values.

    Only columns whose lower bound is below the threshold are scanned. Pass columns already known
    to have too few distinct values as ``skip_cols`` to avoid scanning them.
    """
    distinct_counts = dict(lower_bounds)
    cols_to_scan = [
        name
        for name, n in distinct_counts.items()
        if n < min_distinct and name not in skip_cols
    ]
    if cols_to_scan:
        exact_counts = (
            value_counts(df, cols_to_scan).groupBy("column_no").count().collect()
        )
        distinct_counts |= {
            cols_to_scan[column_no]: count for column_no, count in exact_counts
        }
    return [name for name, n in distinct_counts.items() if n >= min_distinct]


def find_continuous_columns(
    df: DataFrame,
    min_distinct: int,
    columns: Sequence[str] | None = None,
    lower_bounds: Mapping[str, int] | None = None,
    exact_cols: Collection[str] = (),
) -> list[str]:
    """Return the numeric columns with at least ``min_distinct`` distinct values.

    All other columns are considered categorical. The result is exact but avoids shuffling
    high-cardinality columns. Each value is hashed into a 64-bit bitmap. The number of set bits,
    minus one each for null and NaN, is a lower bound on the distinct count, and only columns whose
    bound is below the threshold are counted exactly.

    Pass precomputed ``lower_bounds`` to skip the first scan. Columns in ``exact_cols``, whose
    bounds are already exact counts, are excluded from the second scan.
    """
    numeric_cols = numeric_columns(df)
    columns = (
        numeric_cols
        if columns is None
        else [name for name in columns if name in numeric_cols]
    )
    if not columns:
        return []
    if lower_bounds is None:
        bounds = df.selectExpr(
            array_sql(map(_distinct_lower_bound_sql, columns))
        ).collect()[0][0]
        lower_bounds = dict(zip(columns, bounds))
    return filter_by_min_distinct(
        df, min_distinct, {name: lower_bounds[name] for name in columns}, exact_cols
    )


def compute_quantiles_and_continuous_columns(
    df: DataFrame, columns: Sequence[str], parts: int, min_distinct: int
) -> tuple[QuantilesByColumn, list[str]]:
    """Combine ``compute_quantiles`` and ``find_continuous_columns``, sharing their scans.

    The coarse quantile buckets give lower and upper bounds on each column's distinct count. A
    column is rescanned only if ``min_distinct`` lies between its bounds.
    """
    if not columns:
        return {}, []
    buckets_df = materialize_coarse_buckets(df, columns)
    # Above 2 ** 53, multiple integers map to the same double.
    is_countable = "(whole OR low = high) AND greatest(-low, high) < pow(2, 53)"
    upper_bound = F.expr(f"sum(if({is_countable}, least(high - low + 1, size), size))")
    bounds_df = buckets_df.groupBy("column_no").agg(F.sum("bits_set"), upper_bound)
    bounds = {columns[column_no]: pair for column_no, *pair in bounds_df.collect()}
    bounds = {name: bounds.get(name, (0, 0)) for name in columns}
    lower_bounds = {name: n for name, (n, _) in bounds.items()}
    low_cardinality_cols = [name for name, (_, n) in bounds.items() if n < min_distinct]
    continuous_cols = filter_by_min_distinct(
        df, min_distinct, lower_bounds, low_cardinality_cols
    )
    return compute_quantiles(df, columns, parts, scanned=buckets_df), continuous_cols


def column_role(is_numeric: Column) -> Column:
    """Label a column's role as ``numeric`` or ``categorical``."""
    return F.when(is_numeric, "numeric").otherwise("categorical")


def get_head_candidates(
    df: DataFrame, key: Sequence[str], num_rows: int, subsets: Sequence[DataFrame]
) -> DataFrame:
    """Filter ``df`` to a superset of the first ``num_rows`` rows by ``key`` of each row subset.

    If the leading key column is an integer or string, only that column is read from ``subsets``.
    The largest value needed becomes a pushdown filter that lets the scan of the other columns skip
    most of the data. For other key types, ``df`` is returned unfiltered.
    """
    if not isinstance(df.schema[key[0]].dataType, (IntegralType, StringType)):
        return df
    leading_key = column(key[0])
    head_dfs = [
        subset.select(leading_key).orderBy(leading_key).limit(num_rows)
        for subset in subsets
    ]
    key_values = [
        value
        for (value,) in reduce(DataFrame.union, head_dfs).collect()
        if value is not None
    ]
    return df.filter(
        leading_key.isNull() | (leading_key <= max(key_values, default=None))
    )


def head(df: DataFrame, key: Sequence[str], num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by ``key``, minimizing reads of other columns."""
    return (
        get_head_candidates(df, key, num_rows, [df])
        .orderBy(*map(column, key))
        .limit(num_rows)
    )


def transpose_head(df: DataFrame, key: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Unpivot the first ``num_rows`` rows by ``key`` to one row per cell, with its ``row_no``."""
    head_df = head(df, key, num_rows)
    row_no = F.expr("int(monotonically_increasing_id()) + 1 AS row_no")
    cells_df = unpivot_typed(head_df, df.columns, [row_no], with_missing=True)
    column_name = pick(df.columns, "string").alias("column_name")
    return cells_df.select(column_name, "column_no", "row_no", *VALUE_COLUMNS)
