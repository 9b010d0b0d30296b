"""Joins and per-key aggregations that handle data skew."""

import math
import uuid
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tableprep.functions.expressions import (
    column,
    tree_reduce_sql,
    quoted,
    make_unique_name,
)
from tableprep.operators.columns import scalar_columns
from tableprep.session import checkpoint, new_scratch_path, get_shuffle_partitions

BROADCAST_BYTES = 64 * 1024 * 1024
# Lookups up to this size, such as code lists, are broadcast even if auto-broadcast is disabled.
CODE_LIST_BYTES = 64 * 1024
# A key is hot if it accounts for at least 1 / HOT_KEYS of the rows.
HOT_KEYS = 500
# Each task builds its own top-k sketch, so coalesce the input to at most this many partitions.
MAX_SKETCHES = 20_000
# Each task sorts one bucket of a bucketed lookup, so larger lookups get more buckets.
BUCKET_BYTES = 64 * 1024 * 1024

_SALTS_PER_TASK = 8
_ROW_OVERHEAD_BYTES = 32


def _field_bytes_sql(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({name}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8L"
    return f"16L + 4L * coalesce(octet_length(string({name})), 0)"


def row_bytes_sql(df: DataFrame) -> str:
    """Build SQL estimating a lookup row's in-memory size. Only variable-width columns are read."""
    width_sql = tree_reduce_sql(
        "+", [_field_bytes_sql(field) for field in df.schema], "0"
    )
    return f"{_ROW_OVERHEAD_BYTES} + {width_sql}"


def measure_bytes(df: DataFrame) -> int:
    """Scan a DataFrame to estimate its in-memory size in bytes."""
    return df.selectExpr(f"coalesce(sum({row_bytes_sql(df)}), 0)").collect()[0][0]


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a lookup of this measured size is small enough to broadcast."""
    auto_broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return size_bytes <= min(
        BROADCAST_BYTES, CODE_LIST_BYTES if auto_broadcast_disabled else math.inf
    )


def _prepare_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], suffix: str
) -> DataFrame:
    """Validate join key types and add ``suffix`` to non-key lookup columns also in ``rows``."""
    # Equal values of different types hash differently, so a key would be hot on only one side.
    for key in keys:
        types = [side.schema[key].dataType.simpleString() for side in (rows, lookup)]
        if types[0] != types[1]:
            raise ValueError(
                f"The key {key!r} has the types {types}; cast it on one side"
            )
    left_names = {name.lower() for name in rows.columns}
    existing_names = [*rows.columns, *lookup.columns]
    renames = {}
    for name in lookup.columns:
        if name not in keys and name.lower() in left_names:
            renames[name] = make_unique_name(
                name + suffix, [*existing_names, *renames.values()]
            )
    return lookup.withColumnsRenamed(renames) if renames else lookup


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner"] = "left",
    lookup_bytes: int | None = None,
    keys_from: DataFrame | None = None,
    suffix: str = "_right",
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a lookup with few rows per key.

    The lookup is broadcast if it is small enough; otherwise this falls back to ``skew_join``.
    Its size is measured unless ``lookup_bytes`` is given. Non-key lookup columns whose names
    collide with a column of ``rows`` get ``suffix``.
    """
    lookup = _prepare_lookup(rows, lookup, keys, suffix)
    size_bytes = measure_bytes(lookup) if lookup_bytes is None else lookup_bytes
    if fits_broadcast(rows.sparkSession, size_bytes):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return skew_join(rows, lookup, keys, how, keys_from)


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner"] = "left",
    keys_from: DataFrame | None = None,
    suffix: str = "_right",
) -> DataFrame:
    """Shuffle-join to a lookup of any size, salting hot keys to spread them across tasks.

    Hot keys are detected by scanning the join keys. If ``rows`` is expensive to compute, such as
    the output of another join, pass the source of its keys as ``keys_from``. A stream cannot be
    scanned in advance, so without ``keys_from``, join each micro-batch to get hot keys salted.
    """
    lookup = _prepare_lookup(rows, lookup, keys, suffix)
    key_source_df = rows if keys_from is None else keys_from
    shares = {} if key_source_df.isStreaming else _hot_key_shares(key_source_df, keys)
    return _salted_join(rows, lookup, keys, how, shares)


def _hot_key_shares(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map the hash of each hot key, including null, to its estimated fraction of the rows."""
    total_rows, top_keys = (
        df.select(F.xxhash64(*map(column, keys)).alias("key"))
        .coalesce(MAX_SKETCHES)
        .selectExpr("count(*)", f"approx_top_k(key, {HOT_KEYS}, {4 * HOT_KEYS})")
        .collect()[0]
    )
    return {
        key_hash: count / total_rows
        for key_hash, count in top_keys
        if count * HOT_KEYS >= total_rows
    }


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    shares: dict[int, float],
) -> DataFrame:
    """Run a salted shuffle join, replicating only the lookup rows of hot keys.

    ``shares`` affects only partitioning, never which rows match.
    """
    if not shares:
        return rows.join(lookup, list(keys), how)

    tasks_for_hottest_key = get_shuffle_partitions(rows.sparkSession) * max(
        shares.values()
    )
    num_salts = math.ceil(_SALTS_PER_TASK * tasks_for_hottest_key)
    is_hot = F.xxhash64(*map(column, keys)).isin(list(shares))
    # The salt is deterministic because a retried task must assign the same salts. The partition
    # ID separates exact duplicates, which a content hash alone cannot.
    row_hash = F.xxhash64(F.spark_partition_id(), *map(column, scalar_columns(rows)))
    salt_col = make_unique_name("_salt", [*rows.columns, *lookup.columns])
    salted_df = rows.withColumn(
        salt_col, F.when(is_hot, F.pmod(row_hash, F.lit(num_salts))).otherwise(0)
    )
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0).cast("bigint")
    replicated_df = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def store_in_buckets(lookup: DataFrame, key: str, size_bytes: int) -> DataFrame:
    """Write a lookup of this measured size bucketed by ``key``, so joins on it skip its shuffle.

    Spark tracks bucketing only for catalog tables. The returned DataFrame needs only the files,
    which are in the shared scratch directory, so the catalog entry is dropped immediately.
    """
    spark = lookup.sparkSession
    table_name = f"tableprep_{uuid.uuid4().hex}"
    num_buckets = max(
        get_shuffle_partitions(spark), math.ceil(size_bytes / BUCKET_BYTES)
    )
    writer = lookup.repartition(num_buckets, column(key)).write.bucketBy(
        num_buckets, key
    )
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, "buckets"))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def bucket_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner-join ``rows`` to the output of ``store_in_buckets``, shuffling only ``rows``.

    Salting would defeat the bucketing. Hot keys are instead joined separately by ``lookup_join``,
    so their rows stay in their partitions while the few matching lookup rows are broadcast.
    """
    lookup = _prepare_lookup(rows, lookup, [key], "_right")
    shares = _hot_key_shares(rows, [key])
    if not shares:
        return rows.join(lookup, key)
    is_hot = F.xxhash64(column(key)).isin(list(shares))
    # Checkpoint because a micro-batch referenced twice in one plan is recomputed even if cached.
    hot_joined_df = lookup_join(
        checkpoint(rows.filter(is_hot)), lookup.filter(is_hot), [key], "inner"
    )
    return rows.filter(~is_hot).join(lookup, key).union(hot_joined_df)


def flag_membership(
    df: DataFrame, members_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's unique ``key`` is in ``members_df``.

    Member keys are deduplicated before the shuffle, so duplicates cause neither join fan-out nor
    partition skew.
    """
    member_keys_df = (
        members_df.select(column(key)).distinct().withColumn(flag_col, F.lit(True))
    )
    return df.join(member_keys_df, key, "left").withColumn(
        flag_col, column(flag_col).isNotNull()
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order``. Nulls sort lowest.

    This uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    sort_key = F.struct(*map(column, order))
    record = F.struct(*map(column, [*order, *value_cols]))
    latest_df = df.groupBy(*map(column, keys)).agg(
        F.max_by(record, sort_key).alias("_latest")
    )
    return latest_df.selectExpr(
        *[
            quoted(name) if name in keys else f"_latest.{quoted(name)}"
            for name in df.columns
        ]
    )


def audit_foreign_keys(
    child_df: DataFrame, parent_df: DataFrame, links: Sequence[str]
) -> DataFrame:
    """Count null, matched, unmatched and duplicate keys per foreign key, without a join.

    Both inputs have one ``(link, key)`` row per row of their source table. The result has one
    row for each relationship in ``links``, even if both tables are empty.
    """
    placeholder_df = child_df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(links))), F.lit(None), F.lit(0), F.lit(0)
    )
    key_counts_df = (
        child_df.selectExpr("link", "key", "1 AS children", "0 AS parents")
        .union(parent_df.selectExpr("link", "key", "0", "1"))
        .union(placeholder_df)
        .groupBy("link", "key")
        .agg(F.sum("children").alias("children"), F.sum("parents").alias("parents"))
    )
    return key_counts_df.groupBy("link").agg(
        F.expr("sum(children) AS child_rows"),
        F.expr("sum(if(key IS NULL, children, 0)) AS null_key_rows"),
        F.expr("sum(if(key IS NOT NULL AND parents > 0, children, 0)) AS matched_rows"),
        F.expr(
            "sum(if(key IS NOT NULL AND parents = 0, children, 0)) AS unmatched_rows"
        ),
        F.expr("sum(if(key IS NULL OR children = 0, parents, 0)) AS unused_parents"),
        F.expr("max(if(key IS NOT NULL, children, 0)) AS max_rows_per_key"),
    )
