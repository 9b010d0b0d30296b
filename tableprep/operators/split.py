"""Deterministic train, validation and test splits.

Each row gets a pseudorandom draw from a hash of its key and the seed, so its assignment never
depends on row order, partitioning or task retries. For exact split sizes, the draws at the two
boundary ranks serve as thresholds. Finding them takes a few scans of only the key columns; a
table that has a key is never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.expressions import (
    column,
    constant_sql,
    quoted,
    nan_as_null_sql,
)
from tableprep.operators.joins import lookup_join
from tableprep.operators.ordering import (
    add_duplicate_index,
    add_row_numbers,
    add_running_totals,
)
from tableprep.operators.quantiles import (
    make_cell_reader,
    find_column_runs,
    find_group_runs,
)
from tableprep.session import checkpoint, materialize

TRAIN = "train"
VALIDATE = "validate"
TEST = "test"
SEED = 1349

_DRAW_BITS = 52
_ATTEMPTS = 4


@dataclass(frozen=True)
class SplitRatios:
    """Split proportions: ``kept`` is the non-test fraction, ``train`` the training part of that.

    Both row counts are rounded down. The defaults give 56% train, 24% validation and 20% test.
    """

    kept: Fraction = Fraction(8, 10)
    train: Fraction = Fraction(7, 10)

    def __post_init__(self) -> None:
        if not (0 < self.kept < 1 and 0 < self.train <= 1):
            raise ValueError(f"{self} leaves no rows for train or for test")

    def ends_sql(self, rows: str) -> tuple[str, str]:
        """Return SQL for the end positions of train and validation, given the row count."""
        validate_end = f"({rows} * {self.kept.numerator} DIV {self.kept.denominator})"
        return (
            f"({validate_end} * {self.train.numerator} DIV {self.train.denominator})",
            validate_end,
        )


def get_train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the train split, which are the only ones to use for fitting."""
    return df.filter(F.col("split") == TRAIN)


def _hash_sql(key: Sequence[str], seed: int, attempt: int = 0) -> str:
    # xxhash64 skips nulls, so add null flags to keep (1, null) and (null, 1) from colliding.
    hash_inputs = ", ".join(f"{quoted(name)}, isnull({quoted(name)})" for name in key)
    return f"xxhash64({seed:d}L, {attempt}, {hash_inputs})"


def _draw(key: Sequence[str], seed: int, attempt: int = 0) -> Column:
    """Hash the key to a uniform double in [1, 2), a range in which doubles are evenly spaced."""
    random_bits = (
        f"shiftrightunsigned({_hash_sql(key, seed, attempt)}, {64 - _DRAW_BITS})"
    )
    return F.expr(f"1 + {random_bits} * {constant_sql(2.0**-_DRAW_BITS)}")


def _assign_split(
    draw: Column, validate_threshold: Column, test_threshold: Column
) -> Column:
    """Map a draw to its split label. A null threshold means no rows lie past that boundary."""
    return (
        F.when(draw >= test_threshold, TEST)
        .when(draw >= validate_threshold, VALIDATE)
        .otherwise(TRAIN)
    )


def split_by_hash(
    df: DataFrame,
    key: Sequence[str],
    seed: int = SEED,
    shares: SplitRatios = SplitRatios(),
) -> DataFrame:
    """Add a ``split`` column with approximate split sizes, based only on the key and seed.

    Assignments are stable as rows are added or removed, and duplicate keys get the same split.
    """
    thresholds = [
        F.lit(1 + float(ratio)) for ratio in (shares.kept * shares.train, shares.kept)
    ]
    return df.withColumn("split", _assign_split(_draw(key, seed), *thresholds))


def split_exact(
    df: DataFrame,
    key: Sequence[str] | None,
    seed: int = SEED,
    stratify: str | None = None,
    shares: SplitRatios = SplitRatios(),
) -> DataFrame:
    """Add a ``split`` column with exact split sizes.

    Args:
        df: the DataFrame to split.
        key: columns that uniquely identify a row. If ``None``, rows are identified by a content
            hash and exact duplicates are assigned independently, which requires a shuffle.
        seed: random seed for the split.
        stratify: a column whose class proportions, including null, are preserved in every split.
        shares: the split proportions.
    """
    if key is None:
        key = ["_content", "_copy_no"]
        hashed_df = df.withColumn("_content", F.expr(_hash_sql(df.columns, seed)))
        keyed_df = materialize(add_duplicate_index(hashed_df, "_copy_no"))
        return split_exact(keyed_df, key, seed, stratify, shares).drop(*key)
    if stratify is None:
        try_split = partial(_split_unstratified, df, shares)
    else:
        try_split = partial(
            _split_stratified, df, stratify, _compute_class_quotas(df, stratify, shares)
        )
    # A threshold cannot separate rows with equal draws, so rehash all rows on a boundary tie.
    for attempt in range(_ATTEMPTS):
        if (split_df := try_split(_draw(key, seed, attempt))) is not None:
            return split_df
    raise ValueError(
        f"{list(key)} does not identify rows; pass key=None to split repeated rows"
    )


def _contains_position_sql(position: str) -> str:
    return f"(before <= {position} AND {position} < before + size)"


def _split_unstratified(
    df: DataFrame, shares: SplitRatios, draw: Column
) -> DataFrame | None:
    read_draws = make_cell_reader(df.select(draw.alias("draw")), ["draw"])
    runs = find_column_runs(
        read_draws, 1, " OR ".join(map(_contains_position_sql, shares.ends_sql("n")))
    ).get(0, [])
    if any(run.size > 1 for run in runs):
        return None
    thresholds = [runs[0].value, runs[-1].value] if runs else [None, None]
    return df.withColumn("split", _assign_split(draw, *map(F.lit, thresholds)))


def _class(df: DataFrame, name: str) -> Column:
    """Wrap the class label in a struct to get a null-safe grouping and join key."""
    return F.expr(f"struct({nan_as_null_sql(df.schema[name])} AS label) AS _class")


def _compute_class_quotas(df: DataFrame, name: str, shares: SplitRatios) -> DataFrame:
    """Compute the ``train_end`` and ``validate_end`` positions for each class.

    Rounding is applied to running totals rather than to individual classes. Each class gets its
    proportional count rounded up or down, and the overall split sizes stay exact.
    """
    class_sizes_df = df.groupBy(_class(df, name)).agg(F.count("*").alias("size"))
    totals_df = add_running_totals(
        class_sizes_df.withColumn("column_no", F.lit(0)), ["_class"], ["size"]
    )
    train_total, non_test_total = shares.ends_sql("size_total")

    def non_test_count_sql(rows: str) -> str:
        return f"(CAST({rows} AS decimal(18)) * CAST({non_test_total} AS decimal(18)) DIV size_total)"

    def train_count_sql(rows: str) -> str:
        product = f"CAST({non_test_count_sql(rows)} AS decimal(18)) * CAST({train_total} AS decimal(18))"
        return f"({product} DIV greatest({non_test_total}, 1))"

    end_offset = "size_before + size"
    start_offset = "size_before"
    return checkpoint(
        totals_df.selectExpr(
            "_class",
            f"{train_count_sql(end_offset)} - {train_count_sql(start_offset)} AS train_end",
            f"{non_test_count_sql(end_offset)} - {non_test_count_sql(start_offset)} AS validate_end",
        )
    )


def _split_stratified(
    df: DataFrame, name: str, quotas: DataFrame, draw: Column
) -> DataFrame | None:
    predicates = [
        _contains_position_sql("train_end"),
        _contains_position_sql("validate_end"),
    ]
    draws_df = df.select(_class(df, name), draw.alias("value"))
    runs_df = find_group_runs(draws_df, "_class", " OR ".join(predicates), quotas)
    thresholds_df = checkpoint(
        runs_df.groupBy("_class").agg(
            F.expr(f"max(if({predicates[0]}, value, NULL)) AS _validate_from"),
            F.expr(f"max(if({predicates[1]}, value, NULL)) AS _test_from"),
            F.expr("max(size) > 1 AS shared"),
        )
    )
    if not thresholds_df.filter("shared").isEmpty():
        return None
    return lookup_join(
        df.select("*", _class(df, name)), thresholds_df.drop("shared"), ["_class"]
    ).select(
        *map(quoted, df.columns),
        _assign_split(draw, F.col("_validate_from"), F.col("_test_from")).alias(
            "split"
        ),
    )


def single_row_classes(df: DataFrame, name: str) -> DataFrame:
    """Return the classes with only one row, which cannot be stratified across splits."""
    class_sizes_df = df.groupBy(_class(df, name)).count()
    return class_sizes_df.filter("count = 1").select(F.col("_class.label").alias(name))


def assign_consecutive_folds(df: DataFrame, key: str, folds: int) -> Column:
    """Return each row's zero-based index among equal, contiguous folds of the unique ``key``.

    Any remainder rows go to the first folds. Only the key column is sorted.
    """
    numbered_df = add_row_numbers(df.select(column(key).alias("key")), ["key"])
    fold_size, remainder = divmod(numbered_df.count(), folds)
    fold_starts = [
        fold * fold_size + min(fold, remainder) + 1 for fold in range(1, folds)
    ]
    boundary_rows = numbered_df.filter(F.col("row_no").isin(fold_starts)).collect()
    return sum(
        ((column(key) >= row.key).cast("int") for row in boundary_rows), F.lit(0)
    )
