"""An LSH forest over MinHash signatures, stored as one sorted table instead of tries.

Each tree keys on the signature from a different offset. Sorting by key puts the leaves of all trees
in order, and range partitioning spreads even a run of identical keys across many tasks.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm.arrays import combine_hashes
from tableprep.llm.tasks import map_batches, map_groups, map_partitions
from tableprep.llm.text import utf8_bytes
from tableprep.session import materialize

# A pair is unlikely if its signature agreement is this many standard deviations below the threshold.
_NUM_STDDEVS = 5
_PAIR_SCHEMA = pa.schema({"id": pa.int64(), "other": pa.int64(), "crowded": pa.bool_()})
_SCORED_PAIR_SCHEMA = _PAIR_SCHEMA.append(pa.field("agreement", pa.float64()))
# Each row is either a pair of ids or a partition-boundary leaf with its key.
_KEYED_PAIR_SCHEMA = _PAIR_SCHEMA.append(pa.field("key", pa.binary()))


def _byte_matrix(values: pa.Array) -> np.ndarray:
    return utf8_bytes(values)[0].reshape(len(values), -1)


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters. A signature has ``trees * stride`` one-byte MinHash values.

    A leaf's candidates are its adjacent leaves and the ``neighbours`` leaves with the longest
    common prefix. The depth therefore adapts to local density, from ``max_depth`` among many
    similar texts down to ``min_depth`` in sparse regions. Leaves that share a ``min_depth`` prefix
    are paired exhaustively only if there are at most ``neighbours + 1`` of them. Larger, dense
    regions are flagged as ``crowded``.
    """

    trees: int = 32
    stride: int = 8
    min_depth: int = 4
    max_depth: int = 15
    neighbours: int = 2

    def __post_init__(self):
        if not (
            0 < self.trees <= 256
            and 0 < self.min_depth <= self.max_depth <= self.length
        ):
            raise ValueError(
                "A forest has 1 to 256 trees, no deeper than a signature is long"
            )

    @property
    def length(self) -> int:
        """The number of values in a signature."""
        return self.trees * self.stride

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one MinHash signature per set of 64-bit hashes; empty sets get all zeros."""
        non_empty = np.flatnonzero(np.diff(offsets))
        seeds = np.arange(1, self.length + 1, dtype=np.uint64)
        multipliers = combine_hashes(seeds, seeds).astype(np.uint32) | 1
        values = hashes.astype(np.uint32)
        starts = offsets[non_empty]
        min_hashes = np.stack(
            [np.minimum.reduceat(values * m, starts) for m in multipliers], axis=1
        )
        signatures = np.zeros((len(offsets) - 1, self.length), np.uint8)
        signatures[non_empty] = min_hashes * multipliers >> 24
        return signatures

    def candidates(self, signatures: DataFrame, threshold: float) -> DataFrame:
        """Generate pairs ``(id, other, crowded, agreement, likely)`` from ``(id, signature)`` rows.

        ``likely`` pairs are worth verifying. ``crowded`` pairs are returned regardless of agreement
        and cover every leaf in a dense region, since those leaves may be similar without being
        paired here. There are at most twice as many of these pairs as texts they cover, regardless
        of the number of trees.
        """
        tree = F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1))).alias("tree")
        path_sql = f"substring(signature || signature, tree * {self.stride} + 1, {self.max_depth})"
        leaves = signatures.select("id", "signature", tree)
        leaves = leaves.selectExpr("id", f"concat(unhex(hex(tree)), {path_sql}) AS key")
        sorted_leaves = leaves.repartitionByRange("key", "id").sortWithinPartitions(
            "key", "id"
        )
        scan_results = materialize(
            map_partitions(sorted_leaves, self._walk, _KEYED_PAIR_SCHEMA)
        )

        # A few leaves per partition are enough to recover the pairs that span partition boundaries.
        boundary_leaves = scan_results.filter("key IS NOT NULL").withColumn(
            "tree", F.substring("key", 1, 1)
        )
        boundary_pairs = map_groups(
            boundary_leaves, ["tree"], self._join_edges, _KEYED_PAIR_SCHEMA
        )
        pairs = scan_results.union(boundary_pairs).filter("id != other")
        pairs = pairs.groupBy("id", "other").agg(F.max("crowded").alias("crowded"))

        joined = pairs.join(signatures, "id").join(
            signatures.toDF("other", "other_signature"), "other"
        )
        stddev = math.sqrt(threshold * (1 - threshold) / self.length)
        scored = map_batches(joined, _score_signature_agreement, _SCORED_PAIR_SCHEMA)
        is_likely = F.col("agreement") >= threshold - _NUM_STDDEVS * stddev
        scored = materialize(
            scored.withColumn("likely", is_likely).filter("likely OR crowded")
        )
        return scored.filter("NOT crowded").unionByName(
            _select_best_pairs(scored.filter("crowded"))
        )

    def _pairs(self, leaves: pa.RecordBatch, query_rows: slice | np.ndarray) -> dict:
        """Return candidate pairs for the ``query_rows`` of a sorted batch of leaves."""
        keys = _byte_matrix(leaves["key"])
        ids = leaves["id"].to_numpy()
        # The first byte is the tree id, so the longest common prefix (LCP) across trees is -1.
        adjacent_lcp = (
            np.logical_and.accumulate(keys[1:] == keys[:-1], axis=1).sum(axis=1) - 1
        )
        adjacent_lcp = np.pad(adjacent_lcp, self.neighbours, constant_values=-1)
        rows = np.arange(len(ids))[query_rows]
        steps = np.arange(1, self.neighbours + 1)
        next_lcp = np.minimum.accumulate(
            adjacent_lcp[rows[:, None] + self.neighbours + steps - 1], axis=1
        )
        prev_lcp = np.minimum.accumulate(
            adjacent_lcp[rows[:, None] + self.neighbours - steps], axis=1
        )
        lcp = np.hstack([next_lcp, prev_lcp])
        steps = np.concatenate([steps, -steps])

        region_depth = np.sort(lcp, axis=1)[:, -self.neighbours, None]
        is_candidate = (lcp >= self.min_depth) & (
            (lcp >= region_depth) | (abs(steps) == 1)
        )
        query_idx, step_idx = np.nonzero(is_candidate)
        endpoints = np.stack(
            [ids[rows[query_idx]], ids[rows[query_idx] + steps[step_idx]]]
        )
        # This misses a dense region's first and last leaf, but they are paired with flagged leaves.
        is_dense = (lcp >= self.min_depth).sum(axis=1) > self.neighbours
        return {
            "id": endpoints.max(axis=0),
            "other": endpoints.min(axis=0),
            "crowded": is_dense[query_idx],
            "key": pa.nulls(len(query_idx)),
        }

    def _walk(self, batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        """Yield the candidate pairs within one partition, then its boundary leaves.

        A leaf is queried once ``neighbours`` leaves are available on each side of it.
        """
        margin, boundary, leaves = self.neighbours, [], None
        for batch in batches:
            leaves = (
                batch
                if leaves is None
                else pa.concat_batches([leaves[-2 * margin :], batch])
            )
            yield self._pairs(leaves, slice(margin, -margin))
            boundary += zip(
                *(_head_and_tail(batch[name], 2 * margin) for name in ("id", "key"))
            )
            del boundary[2 * margin : -2 * margin]
        # The outermost leaves have not been queried yet; mark them by setting other = id.
        pending = [
            not margin <= i < len(boundary) - margin for i in range(len(boundary))
        ]
        yield {
            "id": [leaf_id for leaf_id, _ in boundary],
            "other": [
                leaf_id if is_pending else None
                for (leaf_id, _), is_pending in zip(boundary, pending)
            ],
            "crowded": pa.nulls(len(boundary)),
            "key": [key for _, key in boundary],
        }

    def _join_edges(self, boundary_leaves: pa.Table) -> dict:
        sorted_leaves = boundary_leaves.sort_by(
            [("key", "ascending"), ("id", "ascending")]
        ).combine_chunks()
        return self._pairs(
            sorted_leaves.to_batches()[0], sorted_leaves["other"].is_valid().to_numpy()
        )


def _select_best_pairs(pairs: DataFrame) -> DataFrame:
    """Keep each text's highest-agreement pair with a smaller id, and likewise with a larger id.

    Every text remains in a pair, and using both directions chains near-duplicates into few groups.
    """
    best = F.max(F.struct("agreement", "id", "other", "crowded", "likely")).alias(
        "best"
    )
    by_id, by_other = (
        pairs.groupBy(key).agg(best).select("best.*") for key in ("id", "other")
    )
    return by_id.union(by_other).distinct()


def _head_and_tail(values: pa.Array, count: int) -> list:
    return values[:count].to_pylist() + values[count:][-count:].to_pylist()


def _score_signature_agreement(pairs: pa.RecordBatch) -> dict:
    matches = _byte_matrix(pairs["signature"]) == _byte_matrix(pairs["other_signature"])
    return {name: pairs[name] for name in _PAIR_SCHEMA.names} | {
        "agreement": matches.mean(axis=1)
    }
