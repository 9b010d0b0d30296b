"""Connected components for edge lists of any size, without loading a large one into one task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm.tasks import map_batches, map_groups
from tableprep.operators.joins import skew_join
from tableprep.session import materialize

EDGE_SCHEMA = pa.schema({"id": pa.int64(), "other": pa.int64()})
EDGES_PER_TASK = 500_000


def spanning_edges(src_ids: np.ndarray, dst_ids: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce edges to a spanning forest that links each id to the smallest id in its component."""
    nodes, endpoints = np.unique(
        np.concatenate([src_ids, dst_ids]), return_inverse=True
    )
    left = endpoints[: len(src_ids)]
    right = endpoints[len(src_ids) :]
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    non_root = nodes != nodes[roots]
    return {"id": nodes[non_root], "other": nodes[roots[non_root]]}


def _contract_edges(links: pa.RecordBatch | pa.Table) -> dict:
    return spanning_edges(links["id"].to_numpy(), links["other"].to_numpy())


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map edges ``(id, other)`` to ``(id, component_id)``, the smallest reachable id.

    The smallest id of each component is omitted. In each iteration, every task contracts about
    ``edges_per_task`` edges, then each edge's smaller endpoint is replaced with the smallest id it
    points to (pointer jumping). Edges are partitioned by their larger endpoint, so the hub of a
    huge component is spread across all tasks.
    """
    edges = materialize(
        map_batches(links.select(*EDGE_SCHEMA.names), _contract_edges, EDGE_SCHEMA)
    )
    while True:
        num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
        partitioned = edges.withColumn(
            "part", F.pmod(F.xxhash64("id"), F.lit(num_partitions))
        )
        edges = materialize(
            map_groups(partitioned, ["part"], _contract_edges, EDGE_SCHEMA)
        )
        if num_partitions == 1 or _is_star_forest(edges):
            return edges.withColumnRenamed("other", "component_id")
        min_parents = edges.groupBy("id").agg(F.min("other")).toDF("other", "onward")
        joined = skew_join(edges, min_parents, ["other"])
        edges = materialize(
            joined.selectExpr("id", "nvl(onward, other) AS other").distinct()
        )


def min_per_component(
    nodes: DataFrame, components: DataFrame, col_name: str
) -> DataFrame:
    """Replace ``col_name`` with its minimum over each node's component. ``id`` must be unique."""
    members = nodes.join(components, "id", "left")
    members = materialize(
        members.withColumn("component_id", F.coalesce("component_id", "id"))
    )
    minimums = members.groupBy("component_id").agg(F.min(col_name).alias(col_name))
    return skew_join(
        members.drop(col_name), minimums, ["component_id"], "inner"
    ).select(*nodes.columns)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every source node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.selectExpr("stack(2, id, 1, other, 0) AS (id, points)")
    node_status = endpoints.groupBy("id").agg(
        F.expr("sum(points) > 0 AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
