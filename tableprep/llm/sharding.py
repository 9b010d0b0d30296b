"""Partition documents into shards of nearly equal byte size, keeping each group in one shard.

Groups are balanced with the Karmarkar-Karp largest differencing method. The algorithm is
sequential, so it is applied hierarchically: each task partitions a bounded bucket of groups into
one bundle per shard, and those bundles become the items of the next level. Each level reserves two
buckets without bundling them, so the final step has small items with which to correct the
imbalance left by the coarse bundles.
"""

import heapq
import math
from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.expressions import pick, make_unique_name
from tableprep.llm.tasks import map_groups
from tableprep.operators.joins import skew_join
from tableprep.operators.ordering import add_row_numbers
from tableprep.session import materialize

ITEMS_PER_TASK = 4096

_LOOSE_BUCKETS = 2
_ASSIGNMENT_SCHEMA = pa.schema(
    dict.fromkeys(["level", "item", "size", "bucket", "part"], pa.int64())
)


def karmarkar_karp_partition(sizes: Sequence[int], parts: int) -> list[int]:
    """Assign each size to one of ``parts`` subsets so that the subset sums are nearly equal.

    Each size starts as its own partial partition. The two partitions with the largest spread are
    repeatedly merged, pairing the largest subset of one with the smallest of the other, until one
    remains. A partition stores its non-empty subsets as ``(sum, representative item)`` tuples in
    descending order.
    """
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        overlap = max(len(first) + len(second) - parts, 0)
        combined = first[: len(first) - overlap] + second[: len(second) - overlap]
        for (size, item), (other_size, other_item) in zip(
            first[len(first) - overlap :], second[::-1]
        ):
            combined.append((size + other_size, item))
            merges.append((other_item, item))
        combined.sort(reverse=True)
        min_sum = combined[-1][0] if len(combined) == parts else 0
        heapq.heappush(heap, (min_sum - combined[0][0], tiebreaker, combined))

    assignments = [0] * len(sizes)
    for part, (_, item) in enumerate(heap[0][2] if heap else []):
        assignments[item] = part
    for other_item, item in reversed(merges):
        assignments[other_item] = assignments[item]
    return assignments


def _balance_bucket(items: pa.Table, parts: int) -> dict:
    columns = items.sort_by([("level", "ascending"), ("item", "ascending")]).to_pydict()
    return columns | {"part": karmarkar_karp_partition(columns["size"], parts)}


def balance_groups(
    groups: DataFrame, num_shards: int, items_per_task: int = ITEMS_PER_TASK
) -> DataFrame:
    """Map distinct ``(item, size)`` rows, both bigint, to balanced ``(item, shard)`` assignments."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    bucket_size = max(items_per_task, 4 * num_shards)

    def balance_buckets(items: DataFrame) -> DataFrame:
        assigned = map_groups(
            items,
            ["bucket"],
            partial(_balance_bucket, parts=num_shards),
            _ASSIGNMENT_SCHEMA,
        )
        return materialize(assigned).withColumn(
            "bundle", F.expr(f"bucket * {num_shards} + part")
        )

    items = materialize(groups.selectExpr("0L AS level", "item", "size"))
    reserved, bundled = [], []
    while (num_buckets := math.ceil(items.count() / bucket_size)) > _LOOSE_BUCKETS:
        bucket = F.pmod(F.xxhash64("level", "item"), F.lit(num_buckets))
        reserved.append(items.filter(bucket < _LOOSE_BUCKETS))
        bundled.append(
            balance_buckets(
                items.filter(bucket >= _LOOSE_BUCKETS).withColumn("bucket", bucket)
            )
        )
        bundles = bundled[-1].groupBy("bundle").agg(F.sum("size").alias("size"))
        items = materialize(
            bundles.selectExpr(f"{len(bundled)}L level", "bundle item", "size")
        )

    final_pass = balance_buckets(
        reduce(DataFrame.union, reserved, items).withColumn("bucket", F.expr("0L"))
    )
    root_assignments = final_pass.selectExpr("level", "item", "int(part) AS shard")
    assigned = root_assignments.filter(F.col("level") == len(bundled))
    for level, members in reversed(list(enumerate(bundled))):
        inherited = members.join(
            assigned.selectExpr("item AS bundle", "shard"), "bundle"
        )
        assigned = root_assignments.filter(F.col("level") == level).union(
            inherited.select(*root_assignments.columns)
        )
    return assigned.drop("level")


def _content() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def _document_size() -> Column:
    return F.octet_length(_content()).cast("bigint") + 1


def _group_hash(group: Column | None) -> Column:
    """Hash the group key (the text by default). A collision only puts two groups in one shard."""
    return F.xxhash64(_content() if group is None else group)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group: Column | None = None,
    items_per_task: int = ITEMS_PER_TASK,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row.

    ``size`` is the text's UTF-8 byte length plus one for a separator; null text is treated as
    empty. Rows with the same ``group`` (the text by default) share a shard, even if that makes it
    oversized. ``slot`` is a consecutive row index within the shard, ordered by ID with nulls
    first. Duplicate rows are each counted and get their own slot. Size ties are broken by the
    group hash, so the result is independent of row order.
    """
    metadata = docs.select(
        "doc_id", _document_size(), F.crc32(_content()), _group_hash(group)
    )
    rows = materialize(metadata.toDF("doc_id", "size", "text_crc32", "item"))
    groups = rows.groupBy("item").agg(F.sum("size").alias("size"))
    assigned = skew_join(
        rows, balance_groups(groups, num_shards, items_per_task), ["item"], "inner"
    )

    numbered = add_row_numbers(
        assigned, ["shard", "doc_id", "text_crc32", "size"], "slot"
    )
    shard_offsets = dict(numbered.groupBy("shard").min("slot").collect())
    slot = F.col("slot") - pick(
        [shard_offsets.get(shard) for shard in range(num_shards)], "bigint", "shard"
    )
    return numbered.select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))


def write_shards(
    docs: DataFrame, path: str, num_shards: int, group: Column | None = None
) -> None:
    """Write the documents as Parquet to new partition directories ``<path>/shard=<n>``.

    Shard assignments match ``assign_shards``. Each shard is written by multiple tasks; reading
    its files in filename order yields the documents in slot order.
    """
    item_col = make_unique_name("item", docs.columns)
    groups = (
        docs.groupBy(_group_hash(group))
        .agg(F.sum(_document_size()))
        .toDF("item", "size")
    )
    shard_lookup = balance_groups(groups, num_shards).toDF(item_col, "shard")
    assigned = skew_join(
        docs.withColumn(item_col, _group_hash(group)).drop("shard"),
        shard_lookup,
        [item_col],
        "inner",
    )
    sorted_docs = assigned.drop(item_col).orderBy(
        "shard", "doc_id", F.crc32(_content()), _document_size()
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
