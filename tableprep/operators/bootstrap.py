"""Bootstrap confidence intervals for the target mean per category."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions.expressions import column, number
from tableprep.operators.cells import VALUE_COLUMNS, with_column_names, unpivot_typed
from tableprep.operators.filters import filter_non_null

_WEIGHTS_PER_BATCH = 1 << 17


def _poisson_table() -> np.ndarray:
    """Build an inverse-CDF lookup table that maps 16-bit integers to Poisson(1) samples."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def _resample_sums(cells: DataFrame, resamples: int) -> DataFrame:
    """Compute partial aggregates for each run of consecutive rows with the same ``category``.

    For each resample, ``totals`` holds the weighted sum of ``y`` and ``sizes`` the sum of weights.
    Resample 0 is the original sample.
    """
    poisson = _poisson_table()
    chunk_size = max(_WEIGHTS_PER_BATCH // resamples, 1)
    # SplitMix64 constants. Each 64-bit output provides four 16-bit samples.
    offsets = np.arange(resamples // 4 + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    mix_rounds = [(30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)]

    # Nested functions are pickled by value, so executors only need NumPy and Arrow installed.
    def compute_weighted_sums(row_seeds: np.ndarray, y: np.ndarray) -> np.ndarray:
        bits = row_seeds[:, None] + offsets
        for shift, multiplier in mix_rounds:
            bits = (bits ^ bits >> np.uint64(shift)) * np.uint64(multiplier)
        weights = poisson.take(bits.view(np.uint16)[:, : resamples + 1])
        weights[:, 0] = 1
        return np.stack([y, np.ones(len(y))]) @ weights.astype(float)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            group_keys, y = (
                batch["run"].to_numpy(zero_copy_only=False),
                batch["y"].to_numpy(),
            )
            row_seeds = batch["draw"].to_numpy().view(np.uint64)
            starts = [0, *(np.flatnonzero(group_keys[1:] != group_keys[:-1]) + 1)]
            for start, stop in zip(starts, [*starts[1:], len(y)]):
                chunks = (
                    slice(i, min(i + chunk_size, stop))
                    for i in range(start, stop, chunk_size)
                )
                totals, sizes = sum(
                    compute_weighted_sums(row_seeds[chunk], y[chunk])
                    for chunk in chunks
                )
                category = batch["category"][start : start + 1]
                yield pa.record_batch(
                    {"category": category, "totals": [totals], "sizes": [sizes]}
                )

    sorted_df = cells.sortWithinPartitions(
        *(f"category.{name}" for name in ["column_no", *VALUE_COLUMNS])
    )
    category_type = cells.schema["category"].dataType.simpleString()
    schema = f"category {category_type}, totals array<double>, sizes array<double>"
    return sorted_df.withColumn("run", F.col("category").cast("string")).mapInArrow(
        aggregate_batches, schema
    )


def bootstrap_intervals(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    target: str,
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 1349,
) -> DataFrame:
    """Compute the target mean per category, with a Poisson bootstrap percentile interval.

    A row's weight in a resample is derived from a hash of the seed, its unique ``key`` and the
    resample index. Rows are therefore independent: each task pre-aggregates its partition, only
    partial sums are shuffled, and the intervals do not depend on partitioning. A resample that
    contains no rows of a small category has no mean and is excluded.
    """
    keep = [
        number(target).alias("y"),
        F.xxhash64(F.lit(seed), *map(column, key)).alias("draw"),
    ]
    cells = unpivot_typed(filter_non_null(df, [target]), columns, keep).select(
        F.struct("column_no", *VALUE_COLUMNS).alias("category"), "y", "draw"
    )
    quantiles_sql = f"array({(1 - confidence) / 2}D, {(1 + confidence) / 2}D)"
    intervals = (
        _resample_sums(cells, resamples)
        .selectExpr(
            "category.*", "posexplode(arrays_zip(totals, sizes)) AS (resample, sums)"
        )
        .groupBy("column_no", *VALUE_COLUMNS, "resample")
        .agg(F.sum("sums.totals").alias("total"), F.sum("sums.sizes").alias("size"))
        .withColumn("mean", F.try_divide("total", "size"))
        .groupBy("column_no", *VALUE_COLUMNS)
        .agg(
            F.expr("bigint(min_by(size, resample)) AS n"),
            F.expr("min_by(mean, resample) AS mean_target"),
            F.expr(
                f"percentile(mean, {quantiles_sql}) FILTER (WHERE resample > 0) AS ends"
            ),
        )
    )
    flattened = intervals.selectExpr(
        "column_no",
        "text_value",
        "coalesce(double_value, long_value) AS num_value",
        "n",
        "mean_target",
        "ends[0] AS ci_low",
        "ends[1] AS ci_high",
    )
    return with_column_names(flattened, columns)
