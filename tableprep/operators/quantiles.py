"""Exact quantiles without a global sort or collecting a column on a single node.

Spark's ``percentile`` merges all distinct values of a group in one task's memory. This module
instead builds a coarse histogram to locate the bucket that contains each target rank. Only those
buckets are refined, until each holds a single distinct value. Counts are partially aggregated
before the shuffle, so duplicate values and large groups add no cost. Most columns resolve in two
scans regardless of size, and no input needs more than four.

Window functions run over buckets, never over rows: initially a few hundred buckets per power of
two that the values span, then at most ``2 ** STEP_BITS`` per refined bucket.

A *run* is all occurrences of one value in sorted order. The search functions take a SQL
``predicate`` that tests whether the ``size`` positions starting at ``before``, out of a group's
``n``, include a target rank.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.expressions import (
    quantize_sql,
    column,
    constant_sql,
    number,
    pick,
)
from tableprep.operators.cells import unpivot_numeric
from tableprep.operators.joins import lookup_join, measure_bytes
from tableprep.session import checkpoint

FIRST_BITS = 9
STEP_BITS = 15

# Rank error at which a single scan is enough to resolve columns of amounts.
ONE_SCAN_ERROR = 0.004

# Column names of the five-number summary.
FIVE_NUMBERS = ["min_value", "q1", "median_value", "q3", "max_value"]

# Returns the unpivoted numeric cells of at least the columns at the given indices.
CellReader = Callable[[Sequence[int]], DataFrame]

# Ascending quantiles per column, or None for a column with no values.
QuantilesByColumn = dict[str, list[float] | None]


class Run(NamedTuple):
    """``size`` occurrences of ``value``, preceded by ``before`` smaller values out of ``n``."""

    before: int
    size: int
    n: int
    value: float


def _aggregate_buckets(
    values_df: DataFrame, group_cols: Sequence[str], cell: str, *extra_aggs: str
) -> DataFrame:
    aggregates = [
        "count(*) AS size",
        "min(value) AS low",
        "max(value) AS high",
        *extra_aggs,
    ]
    return values_df.groupBy(*group_cols, F.expr(f"{cell} AS cell")).agg(
        *map(F.expr, aggregates)
    )


def _preceding_count_sql(partition_cols: Sequence[str]) -> str:
    window_spec = f"PARTITION BY {', '.join(partition_cols)} ORDER BY low ROWS UNBOUNDED PRECEDING"
    return f"sum(size) OVER ({window_spec}) - size"


def _build_coarse_buckets(
    values_df: DataFrame, group: str, *extra_aggs: str
) -> DataFrame:
    window_exprs = [
        f"{_preceding_count_sql([group])} AS before",
        f"sum(size) OVER (PARTITION BY {group}) AS n",
    ]
    buckets_df = _aggregate_buckets(
        values_df, [group], quantize_sql("value", FIRST_BITS), *extra_aggs
    )
    return buckets_df.selectExpr("*", *window_exprs)


def _with_bucket(values_df: DataFrame, bits: int) -> DataFrame:
    return values_df.selectExpr("*", f"{quantize_sql('value', bits)} AS cell")


def _refine_buckets(
    joined_df: DataFrame, passthrough_cols: Sequence[str], bits: int
) -> DataFrame:
    """Re-bucket values joined to their parent bucket, grouping small buckets by exact value."""
    in_range_df = joined_df.filter("value BETWEEN low AND high").withColumnRenamed(
        "before", "start"
    )
    group_cols = [*passthrough_cols, "start"]
    bucket_expr = f"if(size <= {1 << STEP_BITS}, value, {quantize_sql('value', bits)})"
    offset_expr = f"start + {_preceding_count_sql(group_cols)} AS before"
    return (
        _aggregate_buckets(in_range_df, group_cols, bucket_expr)
        .selectExpr("*", offset_expr)
        .drop("start")
    )


def make_cell_reader(df: DataFrame, columns: Sequence[str]) -> CellReader:
    """Return a reader that scans only the requested columns."""

    def read_cells(column_indices: Sequence[int]) -> DataFrame:
        cells_df = unpivot_numeric(df, [columns[i] for i in column_indices])
        return cells_df.withColumn("column_no", pick(column_indices, "int"))

    return read_cells


def materialize_coarse_buckets(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Checkpoint the initial coarse buckets so callers can derive other statistics from them.

    A bucket holds ``size`` of the ``n`` values of its ``column_no``, ranging from ``low`` to
    ``high``. Each value is hashed into a 64-bit bitmap, so ``bits_set`` is a lower bound on the
    bucket's distinct count. ``whole`` is true if all of its values are integers.
    """
    bits_set_expr = "bit_count(bit_or(shiftleft(1L, hash(value)))) AS bits_set"
    all_integers_expr = "every(value = rint(value)) AS whole"
    return checkpoint(
        _build_coarse_buckets(
            unpivot_numeric(df, columns), "column_no", bits_set_expr, all_integers_expr
        )
    )


def _bucket_to_runs(cell: dict) -> list[Run]:
    run = Run(cell["before"], cell["size"], cell["n"], cell["low"])
    if cell["low"] == cell["high"]:
        return [run]
    return [
        run._replace(size=run.size - 1),
        Run(run.before + run.size - 1, 1, run.n, cell["high"]),
    ]


def find_column_runs(
    read_cells: CellReader,
    columns: int,
    predicate: str,
    rank_error: float = 0.0,
    scanned: DataFrame | None = None,
) -> dict[int, list[Run]]:
    """Return the sorted runs that match ``predicate`` for each non-empty column.

    Only buckets that contain a target rank are collected and broadcast for the next scan. A
    bucket holding at most a ``rank_error`` fraction of its column's values is not refined; all
    values except its maximum are approximated by its minimum.
    """
    runs, bits = defaultdict(list), FIRST_BITS
    buckets_df = (
        _build_coarse_buckets(read_cells(range(columns)), "column_no")
        if scanned is None
        else scanned
    )
    while True:
        is_resolved = f"low = high OR size <= n * {constant_sql(rank_error)} AS settled"
        matched = buckets_df.filter(predicate).selectExpr("*", is_resolved).toArrow()
        for bucket in matched.filter(matched["settled"]).to_pylist():
            runs[bucket["column_no"]] += _bucket_to_runs(bucket)
        unresolved = matched.filter(pc.invert(matched["settled"]))
        if unresolved.num_rows == 0:
            return {
                column_no: sorted(column_runs)
                for column_no, column_runs in runs.items()
            }
        values_df = _with_bucket(
            read_cells(sorted(set(unresolved["column_no"].to_pylist()))), bits
        )
        parents_df = F.broadcast(values_df.sparkSession.createDataFrame(unresolved))
        bits += STEP_BITS
        buckets_df = _refine_buckets(
            values_df.join(parents_df, ["column_no", "cell"]), ["column_no", "n"], bits
        )


def find_group_runs(
    values_df: DataFrame,
    group: str,
    predicate: str,
    targets_df: DataFrame | None = None,
) -> DataFrame:
    """Return the runs that match ``predicate``, with the group key and the fields of ``Run``.

    Scales to any number of groups. ``values_df`` must have non-null ``group`` and ``value``
    columns. ``targets_df`` has one row per group, with extra columns that ``predicate`` can
    reference; these are passed through to the result.
    """
    buckets_df = _build_coarse_buckets(values_df, group)
    passthrough_cols = [group, "n"]
    if targets_df is not None:
        buckets_df = buckets_df.join(targets_df, group)
        passthrough_cols = [*targets_df.columns, "n"]
    run_dfs, bits = [], FIRST_BITS
    while True:
        matched_df = checkpoint(buckets_df.filter(predicate))
        run_dfs.append(
            matched_df.filter("low = high").selectExpr(
                *passthrough_cols, "before", "size", "low value"
            )
        )
        unresolved_df = matched_df.filter("low < high")
        if (size_bytes := measure_bytes(unresolved_df)) == 0:
            return reduce(DataFrame.union, run_dfs)
        joined_df = lookup_join(
            _with_bucket(values_df, bits),
            unresolved_df,
            [group, "cell"],
            "inner",
            size_bytes,
        )
        bits += STEP_BITS
        buckets_df = _refine_buckets(joined_df, passthrough_cols, bits)


def _near_quantile_sql(parts: str) -> str:
    """Build a predicate for buckets less than one rank from any ``(n - 1) * j / parts``."""
    max_position = "greatest(n - 1, 1)"
    return (
        f"before = 0 OR"
        f" (before - 1) * {parts} DIV {max_position} < ((before + size) * {parts} - 1) DIV {max_position}"
    )


def _interpolate(runs: list[Run], parts: int) -> list[float]:
    offsets = [run.before for run in runs]
    quantiles = []
    for j in range(parts + 1):
        position, remainder = divmod((runs[0].n - 1) * j, max(parts, 1))
        lower = runs[bisect_right(offsets, position) - 1].value
        upper = (
            runs[bisect_right(offsets, position + 1) - 1].value if remainder else lower
        )
        quantiles.append(
            lower if lower == upper else lower + (upper - lower) * (remainder / parts)
        )
    return quantiles


def compute_cell_quantiles(
    read_cells: CellReader,
    columns: Sequence[str],
    parts: int,
    at_most_values: bool = False,
    rank_error: float = 0.0,
    scanned: DataFrame | None = None,
) -> QuantilesByColumn:
    """Compute quantiles from any source of numeric cells. See ``compute_quantiles``."""
    if parts < 1:
        raise ValueError(f"parts must be at least 1, not {parts}")
    predicate = _near_quantile_sql(
        f"least({parts}, n - 1)" if at_most_values else str(parts)
    )
    return dict.fromkeys(columns) | {
        columns[i]: _interpolate(
            runs, min(parts, runs[0].n - 1) if at_most_values else parts
        )
        for i, runs in find_column_runs(
            read_cells, len(columns), predicate, rank_error, scanned
        ).items()
    }


def compute_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    parts: int,
    at_most_values: bool = False,
    rank_error: float = 0.0,
    scanned: DataFrame | None = None,
) -> QuantilesByColumn:
    """Return the boundaries of ``parts`` equal-frequency intervals per column, from min to max.

    Quantile ``j`` is linearly interpolated at position ``(n - 1) * j / parts`` of the sorted
    values. With ``at_most_values``, a column never gets more quantiles than it has values.

    A nonzero ``rank_error`` saves scans by allowing the rank of each interior quantile to be off
    by that fraction of the values. Unlike with a sketch, the bound is guaranteed and the result
    is deterministic.

    Pass ``scanned`` to reuse the output of ``materialize_coarse_buckets`` for the same columns.
    """
    read_cells = make_cell_reader(df, columns)
    return compute_cell_quantiles(
        read_cells, columns, parts, at_most_values, rank_error, scanned
    )


def quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> QuantilesByColumn:
    """Return ``[q1, median, q3]`` for each column."""
    quantiles_by_column = compute_quantiles(df, columns, 4, rank_error=rank_error)
    return {
        name: quantiles and quantiles[1:4]
        for name, quantiles in quantiles_by_column.items()
    }


def compute_grouped_quartiles(df: DataFrame, name: str, by: Sequence[str]) -> DataFrame:
    """Compute exact ``q1``, ``median_value`` and ``q3`` per group, for any group count or size."""
    values_df = df.select(
        F.struct(*map(column, by)).alias("group_key"), number(name).alias("value")
    )
    runs_df = find_group_runs(
        values_df.filter("value IS NOT NULL"), "group_key", _near_quantile_sql("4")
    )

    def interpolate_quartile(j: int) -> Column:
        lower = F.expr(f"max(if(before <= (n - 1) * {j} DIV 4, value, NULL))")
        upper = F.expr(f"max(if(before <= ((n - 1) * {j} + 3) DIV 4, value, NULL))")
        fraction = F.expr(f"(max(n) - 1) * {j} % 4 / 4")
        return F.when(lower == upper, lower).otherwise(
            lower + (upper - lower) * fraction
        )

    quartile_exprs = {FIVE_NUMBERS[j]: interpolate_quartile(j) for j in (1, 2, 3)}
    quartiles_df = runs_df.groupBy("group_key").agg(
        *[expr.alias(alias) for alias, expr in quartile_exprs.items()]
    )
    return quartiles_df.select("group_key.*", *quartile_exprs)
