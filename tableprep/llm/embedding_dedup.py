"""Cluster near-duplicate embeddings by cosine similarity, using one HNSW graph per shard.

Identical vectors are deduplicated first. The rest are hash-partitioned into shards of bounded size,
and each shard's graph is stored as a table. Every block of vectors then queries every shard.
Each search first audits its recall against brute force, doubling the beam width until it meets the
target. It returns match counts and a spanning forest of the matches, never all pairs.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm.arrays import MAX_MATRIX_CELLS, slice_by_size
from tableprep.llm.components import (
    connected_components,
    min_per_component,
    spanning_edges,
)
from tableprep.llm.hnsw import Graph
from tableprep.llm.tasks import map_groups
from tableprep.operators.joins import lookup_join, skew_join
from tableprep.session import materialize, get_shuffle_partitions

_NODE_SCHEMA = pa.schema(
    {
        "dimension": pa.int32(),
        "shards": pa.int64(),
        "shard": pa.int64(),
        "digest": pa.string(),
        "id": pa.int64(),
        "copies": pa.int64(),
        "vector": pa.list_(pa.float64()),
        "neighbours": pa.list_(pa.list_(pa.int32())),
    }
)
# Each row is one of: a vector's match count in one shard, an edge, or a recall audit result.
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "digest": pa.string(),
        "links": pa.int64(),
        "id": pa.int64(),
        "other": pa.int64(),
        "beam": pa.int64(),
        "recall": pa.float64(),
    }
)


@dataclass(frozen=True)
class IndexSettings:
    """Settings for shard sizing, HNSW construction and recall audits.

    A shard holds up to roughly ``shard_values`` vector components and graph edges. An audit uses
    ``audit_rows`` real queries and as many synthetic probes: the shard's own vectors, rotated to
    just above the similarity threshold. Probes are the hardest case, and are available even when
    duplicates are rare.
    """

    min_shards: int = 4
    shard_values: int = 3 << 20
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 24
    min_recall: float = 0.99
    audit_rows: int = 256


def _unit_vectors(rows: pa.Table) -> np.ndarray:
    vectors = pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)
    return _l2_normalize(vectors / np.abs(vectors).max(axis=1, keepdims=True))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.maximum(norms, np.finfo(float).tiny)


def _build_shard(rows: pa.Table, settings: IndexSettings) -> dict:
    rows = rows.sort_by("digest")
    layers = Graph.build(
        _unit_vectors(rows), settings.degree, settings.build_beam
    ).layers
    adjacency = [
        [layer[node] for layer in layers if node < len(layer)]
        for node in range(len(rows))
    ]
    return dict(zip(rows.column_names, rows.columns), neighbours=adjacency)


def _load_graph(nodes: pa.Table) -> Graph:
    levels = pc.list_value_length(nodes["neighbours"]).to_numpy()
    layers = []
    for level in range(levels[0]):
        adjacency = pc.list_element(
            nodes["neighbours"][: np.sum(levels > level)], level
        )
        layers.append(pc.list_flatten(adjacency).to_numpy().reshape(len(adjacency), -1))
    return Graph(_unit_vectors(nodes), layers)


def _tune_beam_width(
    graph: Graph, queries: np.ndarray, min_cosine: float, settings: IndexSettings
) -> tuple[int, float]:
    """Double the beam width until mean recall on the audit sample suffices, and return both."""
    anchors = graph.vectors[:: math.ceil(len(graph.vectors) / settings.audit_rows)]
    noise = np.random.default_rng(len(queries)).standard_normal(anchors.shape)
    orthogonal = _l2_normalize(
        noise - anchors * np.sum(noise * anchors, axis=1, keepdims=True)
    )
    cosine = min_cosine + (1 - min_cosine) / 100
    probes = _l2_normalize(cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal)
    sample = np.vstack([queries[: settings.audit_rows], probes])

    chunks = slice_by_size(np.full(len(sample), len(graph.vectors)), MAX_MATRIX_CELLS)
    true_counts = np.concatenate(
        [(sample[c] @ graph.vectors.T >= min_cosine).sum(1) for c in chunks]
    )
    sample, true_counts, beam = (
        sample[true_counts > 0],
        true_counts[true_counts > 0],
        settings.first_beam,
    )
    while True:
        hit_counts = np.zeros(len(sample))
        for query_idx, _ in graph.within(sample, min_cosine, beam):
            hit_counts += np.bincount(query_idx, minlength=len(sample))
        recall = (
            float(np.minimum(hit_counts / true_counts, 1).mean())
            if len(true_counts)
            else 1.0
        )
        if recall >= settings.min_recall or beam >= len(graph.vectors):
            return beam, recall
        beam *= 2


def _search_shard(tile: pa.Table, min_cosine: float, settings: IndexSettings) -> dict:
    """Search one shard (rows with non-null ``neighbours``) with one query block (the rest)."""
    in_shard = pc.field("neighbours").is_valid()
    nodes = tile.filter(in_shard).sort_by("digest")
    block = tile.filter(~in_shard).sort_by("digest")
    results = [_SEARCH_RESULT_SCHEMA.empty_table()]
    if len(nodes) and len(block):
        graph = _load_graph(nodes)
        queries = _unit_vectors(block)
        beam, recall = _tune_beam_width(graph, queries, min_cosine, settings)
        ids, node_ids, copies = (
            c.to_numpy() for c in (block["id"], nodes["id"], nodes["copies"])
        )
        self_idx = (
            pc.index_in(block["digest"], nodes["digest"]).fill_null(-1).to_numpy()
        )

        counts = np.zeros(len(block), np.int64)
        edges = spanning_edges(ids[:0], ids[:0])
        for query_idx, match_idx in graph.within(queries, min_cosine, beam):
            np.add.at(
                counts,
                query_idx,
                copies[match_idx] * (match_idx != self_idx[query_idx]),
            )
            endpoints = np.append(edges["id"], ids[query_idx]), np.append(
                edges["other"], node_ids[match_idx]
            )
            edges = spanning_edges(*endpoints)
        match_counts = pa.table({"digest": block["digest"], "links": counts}).filter(
            counts > 0
        )
        results += [
            match_counts,
            pa.table(edges),
            pa.table({"beam": [beam], "recall": [recall]}),
        ]
    return pa.concat_tables(results, promote_options="default").to_pydict()


def _build_index(unique_vectors: DataFrame, settings: IndexSettings) -> DataFrame:
    """Hash-partition the vectors of each dimension into shards and build each shard's graph."""
    num_values = F.count("*") * (F.col("dimension") + 2 * settings.degree)
    num_shards = F.greatest(
        F.ceil(num_values / settings.shard_values), F.lit(settings.min_shards)
    )
    shard_counts = unique_vectors.groupBy("dimension").agg(num_shards.alias("shards"))
    sharded = lookup_join(unique_vectors, shard_counts, ["dimension"])
    sharded = sharded.withColumn("shard", F.expr("pmod(xxhash64(digest), shards)"))
    build = partial(_build_shard, settings=settings)
    return _map_groups_uncoalesced(sharded, ["dimension", "shard"], build, _NODE_SCHEMA)


def _search_index(
    index: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Search every shard, using each shard's vectors as one query block."""
    shard_ids = F.expr("explode(sequence(0, shards - 1))")
    queries = (
        index.drop("neighbours")
        .withColumnRenamed("shard", "block")
        .withColumn("shard", shard_ids)
    )
    tiles = index.withColumn("block", shard_ids).unionByName(
        queries, allowMissingColumns=True
    )
    search = partial(_search_shard, min_cosine=min_cosine, settings=settings)
    return _map_groups_uncoalesced(
        tiles, ["dimension", "shard", "block"], search, _SEARCH_RESULT_SCHEMA
    )


def _map_groups_uncoalesced(
    df: DataFrame, keys: list[str], apply: partial, schema: pa.Schema
) -> DataFrame:
    """Map and materialize groups without partition coalescing, as they are small but CPU-heavy."""
    repartitioned = df.repartition(4 * get_shuffle_partitions(df.sparkSession), *keys)
    return materialize(map_groups(repartitioned, keys, apply, schema))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per ``(vec_id, embedding)``.

    Vectors of the same dimension are linked if their double-precision cosine similarity is at least
    ``min_cosine``. ``n_links`` counts the other vectors linked directly. ``component_id`` is the
    smallest id in the connected component, and that vector is the one kept. ``audited_recall`` is
    the minimum recall across all audits.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never
    linked. Duplicate rows count as one vector, but different vectors are not linked just because
    they share an id. Rows with a null id are never linked, have a null component and are kept.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    is_valid = f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    digest = (
        "concat_ws(':', hex(xxhash64(vector)), hex(xxhash64(size(vector), vector)))"
    )
    vectors = embeddings.selectExpr(
        "bigint(vec_id) vec_id", "CAST(embedding AS array<double>) vector"
    )
    vectors = vectors.withColumn("digest", F.expr(f"if({is_valid}, {digest}, NULL)"))
    unique_vectors = materialize(
        vectors.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("root"),
            F.count_distinct("vec_id").alias("copies"),
            F.first("vector").alias("vector"),
        )
        .withColumns(
            {"id": F.monotonically_increasing_id(), "dimension": F.size("vector")}
        )
    )

    results = _search_index(
        _build_index(unique_vectors.drop("root"), settings), min_cosine, settings
    )
    recall = results.selectExpr("nvl(min(recall), 1)").first()[0]
    match_counts = (
        results.filter("links > 0").groupBy("digest").agg(F.sum("links").alias("links"))
    )
    components = connected_components(results.filter("id IS NOT NULL"))
    assignments = (
        min_per_component(
            unique_vectors.select("id", "digest", "copies", "root"), components, "root"
        )
        .join(match_counts, "digest", "left")
        .selectExpr("digest", "nvl(links, 0) + copies - 1 AS links", "root")
    )
    return (
        skew_join(vectors.drop("vector"), assignments, ["digest"])
        .selectExpr(
            "vec_id", "nvl(links, 0) AS n_links", "nvl(root, vec_id) AS component_id"
        )
        .withColumns(
            {"kept": F.expr("vec_id <=> component_id"), "audited_recall": F.lit(recall)}
        )
    )
