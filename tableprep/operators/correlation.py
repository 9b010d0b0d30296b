"""Spearman's rank correlation with pairwise deletion of missing values.

Ranking every pair separately would sort the table twice per pair. Instead, each column's
distinct values are counted once, with one count per *scope*: either all rows, or the non-null rows
of a column that contains nulls. A single running total ranks the values in all scopes, and each
row then only needs a rank lookup.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tableprep.functions.expressions import (
    DOUBLE_BITS,
    array_sql,
    quantize_sql,
    constant_array,
    number_sql,
    pick,
)
from tableprep.operators.joins import fits_broadcast, lookup_join, skew_join
from tableprep.operators.missing import count_non_null
from tableprep.operators.ordering import add_running_totals
from tableprep.session import materialize

_INITIAL_BITS = 11
_STEP_BITS = 7
# Spark map lookups are linear scans, so larger rank tables are joined instead.
_MAP_ENTRIES = 32


@dataclass(frozen=True)
class _Ranks:
    """Mean-centered average ranks of every column's values in every scope.

    Attributes:
        bits: for each column, the number of significant bits kept when quantizing its values.
        scopes: for each column, the scope in which other columns are ranked when paired with it.
        table: rank lookup table with ``column_no``, the quantized value ``cell`` and its ``ranks``
            by scope.
        totals: for each non-empty column, the number of distinct quantized values ``cells`` and,
            by scope, the row count ``n``, the sum of squared ranks ``spread``, and ``blur``: an
            upper bound on how much ties introduced by quantization reduced that sum.
    """

    bits: list[int]
    scopes: list[int]
    table: DataFrame
    totals: dict[int, Row]

    def angle(self, column_no: int) -> float:
        """Return an upper bound on the angle between the exact and quantized rank vectors."""
        stats = self.totals[column_no]
        return max(
            math.atan2(math.sqrt(b), math.sqrt(s))
            for b, s in zip(stats.blur, stats.spread)
        )

    def matrix(self, metric: str) -> list[list[float]]:
        """Return a ``totals`` metric for every column, in the scope of each paired column."""
        return [
            [
                self.totals[i][metric][scope] if i in self.totals else 0
                for scope in self.scopes
            ]
            for i in range(len(self.scopes))
        ]


def _columns_with_nulls(df: DataFrame, columns: Sequence[str]) -> list[str]:
    row_count, non_null_counts = count_non_null(df, columns)
    return [name for name in columns if non_null_counts[name] < row_count]


def _rank(
    df: DataFrame, columns: Sequence[str], gappy: list[str], bits: list[int]
) -> _Ranks:
    scope_flags = ["1", *[f"int({number_sql(name)} IS NOT NULL)" for name in gappy]]
    count_cols = [f"n{scope}" for scope in range(len(scope_flags))]

    def per_scope_sql(template: str, alias: str) -> str:
        exprs = (
            template.format(n=n, rank=f"ranks[{scope}]")
            for scope, n in enumerate(count_cols)
        )
        return f"{array_sql(exprs)} AS {alias}"

    value_counts = (
        df.selectExpr(
            *[f"{flag} AS {n}" for flag, n in zip(scope_flags, count_cols)],
            f"{array_sql(map(number_sql, columns))} AS numbers",
        )
        .selectExpr(*count_cols, "posexplode_outer(numbers) AS (column_no, value)")
        .filter("value IS NOT NULL")
        .groupBy("column_no", F.expr(f"{_quantize_by_column_sql(bits)} AS cell"))
        .agg(
            F.expr("min(value) < max(value) AS mixed"),
            *[F.sum(n).alias(n) for n in count_cols],
        )
    )
    ranks_sql = per_scope_sql("{n}_before + ({n} - {n}_total) / 2", "ranks")
    rank_table = materialize(
        add_running_totals(value_counts, ["cell"], count_cols).selectExpr(
            *value_counts.columns, ranks_sql
        )
    )
    totals = rank_table.groupBy("column_no").agg(
        F.expr("count(*) AS cells"),
        F.expr(per_scope_sql("sum({n})", "n")),
        F.expr(per_scope_sql("sum({n} * {rank} * {rank})", "spread")),
        F.expr(per_scope_sql("sum(if(mixed, pow({n}, 3) - {n}, 0)) / 12", "blur")),
    )
    scopes = [gappy.index(name) + 1 if name in gappy else 0 for name in columns]
    return _Ranks(
        bits, scopes, rank_table, {row.column_no: row for row in totals.collect()}
    )


def _quantize_by_column_sql(bits: list[int]) -> str:
    sql = quantize_sql("value", min(bits))
    for i, col_bits in enumerate(bits):
        if col_bits > min(bits):
            sql = f"if(column_no = {i}, {quantize_sql('value', col_bits)}, {sql})"
    return sql


def _with_high_cardinality_ranks(
    df: DataFrame, rank_table: DataFrame, indices: list[int]
) -> DataFrame:
    """Deduplicate rows, adding a ``copies`` count and the ranks of the columns at ``indices``.

    These columns are unpivoted so that a single join serves any number of them, then regrouped
    by a 128-bit row hash. The remaining columns are carried on the first unpivoted row only.
    """
    other_cols = [name for i, name in enumerate(df.columns) if i not in indices]
    hash_input = ", ".join(f"{name}, isnull({name})" for name in df.columns)
    entries = array_sql(f"struct({i} AS column_no, cell{i} AS cell)" for i in indices)
    hashes = [f"xxhash64({seed}, {hash_input}) AS row{seed}" for seed in (0, 1)]
    passthrough = [
        f"if(column_no = {indices[0]}, {name}, NULL) AS {name}" for name in other_cols
    ]
    cells = df.selectExpr("*", *hashes).selectExpr(
        "row0", "row1", *other_cols, f"inline({entries})"
    )
    cells = cells.selectExpr("row0", "row1", "column_no", "cell", *passthrough)
    lookup_df = rank_table.filter(F.col("column_no").isin(indices)).select(
        "column_no", "cell", "ranks"
    )
    return (
        skew_join(cells, lookup_df, ["column_no", "cell"])
        .groupBy("row0", "row1")
        .agg(
            F.expr(f"count_if(column_no = {indices[0]}) AS copies"),
            *[F.expr(f"max({name}) AS {name}") for name in other_cols],
            *[
                F.expr(f"first(if(column_no = {i}, ranks, NULL), true) AS ranks{i}")
                for i in indices
            ],
        )
    )


def _with_low_cardinality_ranks(
    df: DataFrame, rank_table: DataFrame, indices: list[int]
) -> DataFrame:
    """Add ranks for low-cardinality columns via map literals collected in one scan, with no join."""
    entries = rank_table.filter(F.col("column_no").isin(indices)).collect()
    rank_cols = {}
    for i in indices:
        lookup = {entry.cell: entry.ranks for entry in entries if entry.column_no == i}
        keys = constant_array(lookup, "double")
        values = constant_array(lookup.values(), "array<double>")
        rank_cols[f"ranks{i}"] = F.try_element_at(
            F.map_from_arrays(keys, values), F.col(f"cell{i}")
        )
    return df.withColumns(rank_cols)


def _ranked_rows(df: DataFrame, columns: Sequence[str], ranks: _Ranks) -> DataFrame:
    """Return each row's frequency weight ``copies`` and its ``ranks`` by column and scope."""
    indices = range(len(columns))
    entry_bytes = 8 * (max(ranks.scopes) + 9)
    lookup_sizes = [
        ranks.totals[i].cells * entry_bytes if i in ranks.totals else 0 for i in indices
    ]
    high_cardinality = [
        i for i in indices if not fits_broadcast(df.sparkSession, lookup_sizes[i])
    ]
    rows = df.selectExpr(
        *[
            f"{quantize_sql(number_sql(columns[i]), ranks.bits[i])} AS cell{i}"
            for i in indices
        ]
    )
    rows = (
        _with_high_cardinality_ranks(rows, ranks.table, high_cardinality)
        if high_cardinality
        else rows.selectExpr("*", "1 copies")
    )
    low_cardinality = [
        i
        for i in indices
        if i not in high_cardinality and lookup_sizes[i] <= _MAP_ENTRIES * entry_bytes
    ]
    rows = (
        _with_low_cardinality_ranks(rows, ranks.table, low_cardinality)
        if low_cardinality
        else rows
    )
    for i in sorted(set(indices) - {*high_cardinality, *low_cardinality}):
        lookup_df = ranks.table.filter(f"column_no = {i}").selectExpr(
            f"cell cell{i}", f"ranks ranks{i}"
        )
        rows = lookup_join(rows, lookup_df, [f"cell{i}"], lookup_bytes=lookup_sizes[i])
    return rows.selectExpr(
        "copies", f"{array_sql(f'ranks{i}' for i in indices)} AS ranks"
    )


def _rank_products(df: DataFrame, columns: Sequence[str], ranks: _Ranks) -> DataFrame:
    """Sum the rank ``products`` of each column ``i`` with column ``i + step``, per ``step``.

    Column indices wrap around, so steps up to half the column count cover every pair.
    """
    num_cols = len(columns)
    if not ranks.totals or num_cols < 2:
        steps = df.sparkSession.range(1, num_cols // 2 + 1)
        return steps.selectExpr(
            "int(id) AS step", f"array_repeat(0D, {num_cols}) AS products"
        )

    def product_sql(i: int) -> str:
        paired_scope = (
            f"{array_sql(map(str, ranks.scopes[i:] + ranks.scopes[:i]))}[step]"
        )
        paired_rank = f"ranks[({i} + step) % {num_cols}][{ranks.scopes[i]}]"
        return f"sum(copies * ranks[{i}][{paired_scope}] * {paired_rank})"

    return (
        _ranked_rows(df, columns, ranks)
        .selectExpr("*", f"explode(sequence(1, {num_cols // 2})) AS step")
        .groupBy("step")
        .agg(F.expr(f"{array_sql(map(product_sql, range(num_cols)))} AS products"))
    )


def _correlate(df: DataFrame, columns: Sequence[str], ranks: _Ranks) -> DataFrame:
    paired_index = f"(own + step) % {len(columns)}"
    pairs = (
        _rank_products(df, columns, ranks)
        .selectExpr("step", "posexplode(products) AS (own, product)")
        .filter(f"2 * step < {len(columns)} OR own < step")
        .selectExpr(
            f"greatest(own, {paired_index}) AS a",
            f"least(own, {paired_index}) AS b",
            "product",
        )
    )
    sum_squares_a = F.get(pick(ranks.matrix("spread"), "array<double>", "a"), "b")
    sum_squares_b = F.get(pick(ranks.matrix("spread"), "array<double>", "b"), "a")
    rho = F.try_divide("product", F.sqrt(sum_squares_a * sum_squares_b))
    return pairs.select(
        pick(columns, "string", "a").alias("column_a"),
        pick(columns, "string", "b").alias("column_b"),
        F.get(pick(ranks.matrix("n"), "array<bigint>", "a"), "b").alias("n"),
        F.when(F.abs(rho) > 1, F.signum(rho)).otherwise(rho).alias("rho"),
    )


def spearman(
    df: DataFrame, columns: Sequence[str], gappy: list[str] | None = None
) -> DataFrame:
    """Return the lower triangle of the exact correlation matrix: ``column_a, column_b, n, rho``.

    Ties get their average rank. ``rho`` is null where either column is constant.
    Passing ``gappy``, the complete list of columns that contain nulls, avoids a scan.
    """
    gappy = _columns_with_nulls(df, columns) if gappy is None else gappy
    ranks = _rank(df, columns, gappy, [DOUBLE_BITS] * len(columns))
    return _correlate(df, columns, ranks)


def estimate_spearman(
    df: DataFrame, columns: Sequence[str], tolerance: float = 0.02
) -> DataFrame:
    """Approximate ``spearman``, with every ``rho`` guaranteed within ``tolerance`` of its exact value.

    Values are quantized so that nearby ones share a rank, which keeps the rank tables small enough
    to broadcast and avoids shuffling rows. A correlation is the cosine of the angle between two
    rank vectors, so its error is bounded by the sum of the angles by which quantization rotates
    them. Columns whose bound is too large are re-ranked at higher precision, up to exact ranks.
    """
    gappy, bits = _columns_with_nulls(df, columns), [_INITIAL_BITS] * len(columns)
    while True:
        ranks = _rank(df, columns, gappy, bits)
        too_coarse = {i for i in ranks.totals if ranks.angle(i) > tolerance / 2}
        if not too_coarse:
            return _correlate(df, columns, ranks)
        bits = [
            col_bits + _STEP_BITS * (i in too_coarse) for i, col_bits in enumerate(bits)
        ]
