"""Row numbers and running totals without moving a whole table or group into one partition.

Rows are range-partitioned. Each partition is counted independently, then offset by the total of
the preceding partitions. Only the per-partition totals are collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.functions.expressions import pick, quoted
from tableprep.session import checkpoint, get_shuffle_partitions

COPIES_PER_CHUNK = 10_000

_RANGE_KEY = ["column_no", "_range"]

# monotonically_increasing_id() holds the row's position in its partition in the low 33 bits.
_POSITION_BITS = 33


def add_row_numbers(
    df: DataFrame, order: Sequence[str | Column], name: str = "row_no"
) -> DataFrame:
    """Sort by ``order`` and prepend a column of consecutive row numbers starting at 1.

    The output stays sorted and requires a single shuffle. Ties are broken by source partition ID,
    which spreads a heavily skewed sort key across tasks.
    """
    sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *order, "_origin"
    )
    partitioned_df = checkpoint(
        sorted_df.drop("_origin").withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.expr(f"int(shiftright(_id, {_POSITION_BITS}))")
    sizes = dict(partitioned_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    row_no = pick(offsets, "bigint", partition_id) + F.col("_id") % (
        1 << _POSITION_BITS
    )
    return partitioned_df.select(row_no.alias(name), *map(quoted, df.columns))


def _compute_range_offsets(
    partitioned_df: DataFrame, weights: Sequence[str]
) -> pd.DataFrame:
    """Return each weight's sum over preceding ranges and over all ranges, per column and range."""
    sums = partitioned_df.groupBy(*_RANGE_KEY).agg(
        *[F.sum(w).alias(w) for w in weights]
    )
    sums = sums.toArrow().to_pandas().set_index(_RANGE_KEY).sort_index()
    per_column = sums.groupby("column_no")
    offsets = per_column.cumsum() - sums
    totals = per_column.transform("sum")
    return offsets.join(totals, lsuffix="_before", rsuffix="_total").reset_index()


def add_running_totals(
    tallies: DataFrame, order: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Add running totals of the integer ``weights`` per ``column_no``, ordered by ``order``.

    Adds ``<weight>_before`` (the sum over preceding rows) and ``<weight>_total`` for each weight.
    Rows must be unique on ``order`` within a column, as value counts are, so there are no hot keys.
    """
    partitioned_df = checkpoint(
        tallies.repartitionByRange("column_no", *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offsets = _compute_range_offsets(partitioned_df, weights)
    range_window = Window.partitionBy(*_RANGE_KEY).orderBy(*order)
    running_window = range_window.rowsBetween(Window.unboundedPreceding, 0)
    prefix_sums = {
        f"{w}_before": F.expr(f"{w}_before - {w}") + F.sum(w).over(running_window)
        for w in weights
    }
    # Partition by ID: the ranges are evenly sized, and hash partitioning would put several of them
    # in one task.
    return (
        partitioned_df.repartitionById(
            int(max(offsets["_range"], default=0)) + 1, "_range"
        )
        .join(
            F.broadcast(tallies.sparkSession.createDataFrame(pa.table(offsets))),
            _RANGE_KEY,
        )
        .withColumns(prefix_sums)
        .drop("_range")
    )


def index_distinct_values(
    values_df: DataFrame, order: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based index to the distinct values of each ``column_no``, sorted by ``order``."""
    indexed_df = add_running_totals(
        values_df.withColumn("_one", F.lit(1)), order, ["_one"]
    )
    index = F.col("_one_before").cast("int")
    return indexed_df.select(*map(quoted, values_df.columns), index.alias(name))


def add_duplicate_index(df: DataFrame, name: str = "copy_no") -> DataFrame:
    """Add a zero-based index to each row's exact duplicates, giving a keyless table a unique key.

    Duplicates are counted before the shuffle and exploded after it. Only those beyond a row's first
    chunk are repartitioned again, so a heavily duplicated row is never confined to one task.
    """
    columns = [quoted(column_name) for column_name in df.columns]
    counts_df = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    offsets_sql = (
        f"explode(sequence({COPIES_PER_CHUNK}L, _copies - 1, {COPIES_PER_CHUNK}))"
    )
    overflow_df = counts_df.where(f"_copies > {COPIES_PER_CHUNK}").withColumn(
        "_first", F.expr(offsets_sql)
    )
    repartitioned_df = overflow_df.repartition(
        get_shuffle_partitions(df.sparkSession), "_first", *columns
    )
    indices_sql = f"sequence(_first, least(_first + {COPIES_PER_CHUNK}, _copies) - 1)"
    chunks_df = counts_df.withColumn("_first", F.expr("0L")).union(repartitioned_df)
    return chunks_df.selectExpr(*columns, f"explode({indices_sql}) AS {quoted(name)}")
