"""Group near-duplicate texts by the Jaccard similarity of their word shingles.

1. Compute a MinHash signature for each text, and deduplicate texts with identical shingle sets.
2. Sort the signatures in many orders with an LSH forest. Neighbours with a long common prefix are
   candidates, which bounds the candidates per text regardless of how many texts resemble it. In a
   dense bucket ("crowd"), which step 4 covers in full, each text keeps only two.
3. Verify each text's top candidates on the full shingle sets, and compute connected components.
4. Where a prefix bucket exceeds the neighbour window, run all its texts through the exact filter in
   ``crowds``. Verify the remaining pairs or, if there are many, add bridge edges between groups.
5. Combine groups connected by bridge edges or other candidates into a family, and compare its
   members exactly, in bounded tiles. Only members outside the family's largest group are compared
   with the rest, so a dense bucket of near-duplicates that is already connected needs no tiles.

Shingles are compared as 64-bit hashes. With the default forest, the probability that a pair at
similarity 0.8 lacks a long enough common prefix in every order is below one in ten million.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tableprep.functions.expressions import column, make_unique_name
from tableprep.llm.arrays import (
    SparseSets,
    combine_hashes,
    intersection_sizes,
    lengths_to_offsets,
    segment_positions,
    run_start_mask,
)
from tableprep.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    min_per_component,
    spanning_edges,
)
from tableprep.llm.crowds import find_candidate_edges
from tableprep.llm.forest import LSHForest
from tableprep.llm.tasks import map_batches, map_groups
from tableprep.llm.text import doc_id, hashed_words, text_or_empty
from tableprep.operators.columns import scalar_columns
from tableprep.operators.joins import lookup_join, skew_join
from tableprep.session import materialize

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80
TILE_SHINGLES = 1 << 18

_TILE_ROWS = 512
_INITIAL_CANDIDATES = 2
# Ids are not guaranteed to be unique, so rows are keyed by id and text hash.
_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]
_SHINGLE_SET_SCHEMA = pa.schema({"id": pa.int64(), "shingles": pa.binary()})
_MEMBER_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "group": pa.int64(),
        "size": pa.int64(),
        "shingles": pa.list_(pa.int64()),
    }
)
_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "signature": pa.binary(),
    }
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array, with per-text offsets.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = hashed_words(texts)
    hashes = np.append(words.hashes[words.positions], np.zeros(width, np.uint64))
    position = segment_positions(words.per_text)
    remaining = np.repeat(words.per_text, words.per_text) - position
    shingles = np.zeros(len(position), np.uint64)
    for step in range(width):
        shingles = combine_hashes(
            shingles, hashes[step : step + len(position)] * (remaining > step)
        )
    is_valid = (remaining >= width) | (position == 0)
    shingles = shingles[is_valid]
    offsets = lengths_to_offsets(is_valid)[lengths_to_offsets(words.per_text)]

    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.append(run_start_mask(shingles), True)
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def _compute_sketches(batch: pa.RecordBatch, width: int, forest: LSHForest) -> dict:
    shingles, offsets = shingle_sets(batch["text"], width)
    return {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "n_shingles": np.diff(offsets),
        "digest": [
            xxh3_128_digest(hashes) for hashes in np.split(shingles, offsets[1:-1])
        ],
        "signature": [row.tobytes() for row in forest.signatures(shingles, offsets)],
    }


def _pack_shingle_sets(batch: pa.RecordBatch, width: int) -> dict:
    shingles, offsets = shingle_sets(batch["text"], width)
    packed = [hashes.tobytes() for hashes in np.split(shingles, offsets[1:-1])]
    return {"id": batch["id"], "shingles": packed}


def _unpack_shingle_sets(packed: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), np.uint64) for value in packed]


def _unpack_members(members: pa.RecordBatch) -> dict:
    sets = [
        hashes.view(np.int64) for hashes in _unpack_shingle_sets(members["shingles"])
    ]
    sizes = [len(hashes) for hashes in sets]
    return {
        "id": members["id"],
        "group": members["group"],
        "size": sizes,
        "shingles": sets,
    }


def _meets_jaccard_threshold(
    shared: np.ndarray, size_sums: np.ndarray, min_percent: int
) -> np.ndarray:
    return (shared > 0) & (100 * shared >= min_percent * (size_sums - shared))


def _verify_pairs(pairs: pa.RecordBatch, min_percent: int) -> dict:
    set_pairs = list(
        zip(
            _unpack_shingle_sets(pairs["shingles"]),
            _unpack_shingle_sets(pairs["other_shingles"]),
        )
    )
    shared = np.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in set_pairs]
    )
    is_similar = _meets_jaccard_threshold(
        shared, np.array([len(a) + len(b) for a, b in set_pairs]), min_percent
    )
    return {name: pairs[name].filter(is_similar) for name in EDGE_SCHEMA.names}


def _verify_tile(tile: pa.Table, min_percent: int) -> dict:
    """Compare a tile's two blocks and return a spanning forest of the similar pairs."""

    def load_block(name: str) -> tuple[np.ndarray, SparseSets]:
        members = tile.filter(pc.field("block") == pc.field(name))
        sets = _unpack_shingle_sets(members["shingles"])
        set_indices = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])
        values = np.concatenate([np.zeros(0, np.uint64), *sets])
        return members["id"].to_numpy(), SparseSets(len(sets), set_indices, values)

    (low_ids, low), (high_ids, high) = load_block("low"), load_block("high")
    size_sums = low.sizes()[:, None] + high.sizes()
    rows, columns = np.nonzero(
        _meets_jaccard_threshold(intersection_sizes(low, high), size_sums, min_percent)
    )
    return spanning_edges(low_ids[rows], high_ids[columns])


def _filter_similar_pairs(
    pairs: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the ``(id, other)`` pairs whose full shingle sets meet the Jaccard threshold."""
    joined = pairs.join(sets, "id").join(sets.toDF("other", "other_shingles"), "other")
    return map_batches(
        joined, partial(_verify_pairs, min_percent=min_percent), EDGE_SCHEMA
    )


def _verify_top_candidates(
    candidates: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Verify each text's top candidates, ranked by signature agreement."""
    by_agreement = Window.partitionBy("end").orderBy(F.desc("agreement"), "id", "other")
    top_candidates = (
        candidates.withColumn("end", F.explode(F.array("id", "other")))
        .withColumn("rank", F.row_number().over(by_agreement))
        .filter(F.col("rank") <= _INITIAL_CANDIDATES)
        .select("id", "other")
        .distinct()
    )
    return _filter_similar_pairs(top_candidates, sets, min_percent)


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("id", "other")).alias("id")).distinct()


def _build_comparison_tiles(
    members: DataFrame, sets: DataFrame, tile_shingles: int
) -> DataFrame:
    """Hash-partition ``(id, group, family)`` rows into blocks, and pair the blocks into tiles.

    A family's first blocks hold the members outside its largest group. Each of these is paired
    with every block in the family.
    """
    load = F.greatest(
        F.octet_length("shingles") / 8 / tile_shingles, F.lit(1 / _TILE_ROWS)
    )
    members = materialize(members.join(sets, "id").withColumn("load", load))
    group_loads = members.groupBy("family", "group").agg(F.sum("load").alias("load"))
    layout = group_loads.groupBy("family").agg(
        F.expr("max_by(group, struct(load, group)) AS largest"),
        F.expr("greatest(ceil(sum(load) - max(load)), 1) AS outer_blocks"),
        F.expr("ceil(max(load)) AS inner_blocks"),
    )
    inner_block_sql = "outer_blocks + pmod(xxhash64(id), inner_blocks)"
    partners_sql = (
        "sequence(0, outer_blocks + if(group = largest, 0, inner_blocks) - 1)"
    )
    return (
        skew_join(members, layout, ["family"], "inner")
        .withColumn(
            "block",
            F.expr(
                f"if(group = largest, {inner_block_sql}, pmod(hash(id), outer_blocks))"
            ),
        )
        .selectExpr(
            "family", "block", "id", "shingles", f"explode({partners_sql}) AS partner"
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )


def _cluster_candidates(
    candidates: DataFrame, sets: DataFrame, min_percent: int, tile_shingles: int
) -> DataFrame:
    """Cluster candidate pairs into connected components, as ``(id, component_id)`` (steps 3 to 5)."""
    likely_pairs = candidates.filter("likely")
    dense_pairs = candidates.filter("crowded")
    components = connected_components(
        _verify_top_candidates(likely_pairs, sets, min_percent)
    )
    groups = sets.select("id").join(components, "id", "left")
    groups = groups.selectExpr("id", "nvl(component_id, id) AS group")
    bridges = (
        likely_pairs.join(groups, "id")
        .join(groups.toDF("other", "other_group"), "other")
        .filter("group != other_group")
        .selectExpr("group AS id", "other_group AS other")
    )
    edges = components.toDF(*EDGE_SCHEMA.names)
    if not dense_pairs.isEmpty():
        dense_members = map_batches(
            sets.join(groups.join(_ends(dense_pairs), "id"), "id"),
            _unpack_members,
            _MEMBER_SCHEMA,
        )
        pairs, dense_bridges = find_candidate_edges(
            materialize(dense_members), min_percent
        )
        edges = edges.union(_filter_similar_pairs(pairs, sets, min_percent))
        bridges = bridges.union(dense_bridges)
    bridges = materialize(bridges)
    if bridges.isEmpty():
        return connected_components(edges)

    families = connected_components(bridges).toDF("group", "family")
    families = families.union(families.select("family", "family").distinct())
    members = skew_join(groups, families, ["group"], "inner")
    tiles = _build_comparison_tiles(members, sets, tile_shingles)
    verify_fn = partial(_verify_tile, min_percent=min_percent)
    tile_edges = map_groups(tiles, ["family", "low", "high"], verify_fn, EDGE_SCHEMA)
    return connected_components(tile_edges.union(edges))


def _build_candidate_sets(
    texts: DataFrame, sketches: DataFrame, candidate_keys: DataFrame, width: int
) -> DataFrame:
    """Return one shingle set per candidate text, since duplicate rows would fan out in pair joins."""
    candidate_texts = lookup_join(
        texts, candidate_keys, _ROW_KEY_COLUMNS, "inner", keys_from=sketches
    ).select("id", "text")
    sets = materialize(
        map_batches(
            candidate_texts,
            partial(_pack_shingle_sets, width=width),
            _SHINGLE_SET_SCHEMA,
        )
    )
    return (
        sets if sets.count() == candidate_keys.count() else materialize(sets.distinct())
    )


def _assign_representatives(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
    forest: LSHForest = LSHForest(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's key columns, ``n_shingles`` and ``first``, its group representative's key."""
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent from 1 to 100"
        )
    texts = docs.select(doc_id(), F.xxhash64("text"), text_or_empty()).toDF(
        *_ROW_KEY_COLUMNS, "text"
    )
    sketch_fn = partial(_compute_sketches, width=shingle_words, forest=forest)
    eligible_digest = F.expr("if(n_shingles > 0 AND doc_id IS NOT NULL, digest, NULL)")
    sketches = materialize(
        map_batches(texts, sketch_fn, _SKETCH_SCHEMA).withColumn(
            "digest", eligible_digest
        )
    )
    distinct_sketches = materialize(
        sketches.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min(F.struct(*_ROW_KEY_COLUMNS)).alias("first"),
            F.first("signature").alias("signature"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )

    signatures = distinct_sketches.select("id", "signature")
    candidates = materialize(forest.candidates(signatures, min_percent / 100))
    candidate_keys = materialize(
        distinct_sketches.select("id", "first.*").join(_ends(candidates), "id")
    )
    sets = _build_candidate_sets(texts, sketches, candidate_keys, shingle_words)
    components = _cluster_candidates(candidates, sets, min_percent, tile_shingles)

    representatives = min_per_component(
        distinct_sketches.drop("signature"), components, "first"
    ).drop("id")
    grouped = skew_join(sketches.drop("signature"), representatives, ["digest"])
    return grouped.select(
        *_ROW_KEY_COLUMNS,
        "n_shingles",
        F.coalesce("first", F.struct(*_ROW_KEY_COLUMNS)).alias("first"),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
    forest: LSHForest = LSHForest(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents match if the shingle sets of their full texts, after ASCII lowercasing, have a
    Jaccard similarity of at least ``min_percent`` percent. ``component_id`` is the smallest id in
    the connected component, and that document is kept. Texts that are null or have no words never
    match. Duplicate rows get the same result, but a shared id does not make different texts match.
    Rows with a null id never match, have a null component and are kept.
    """
    return _assign_representatives(
        docs, shingle_words, min_percent, forest, tile_shingles
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, with its columns unchanged.

    If several rows in a group share the smallest id, only one is kept. Unrelated texts are kept
    even if they share an id, as are all rows with a null id.
    """
    *key_cols, kept_col = (
        make_unique_name(name, docs.columns) for name in ("id", "text_hash", "kept")
    )
    grouped = _assign_representatives(docs, **options)
    keep_flags = grouped.select(
        *_ROW_KEY_COLUMNS, F.struct(*_ROW_KEY_COLUMNS) == F.col("first")
    )
    keep_flags = materialize(keep_flags.toDF(*key_cols, kept_col))
    duplicate_keys = materialize(
        keep_flags.dropna(subset=key_cols)
        .groupBy(*key_cols, kept_col)
        .count()
        .filter(~F.col(kept_col) | (F.col("count") > 1))
        .drop("count")
    )
    keyed = docs.withColumns(dict(zip(key_cols, [doc_id(), F.xxhash64("text")])))
    flagged = lookup_join(keyed, duplicate_keys, key_cols, keys_from=keep_flags)
    deduplicated = flagged.filter(F.col(kept_col).isNull())
    if not duplicate_keys.filter(F.col(kept_col)).isEmpty():
        by_content = Window.partitionBy(key_cols).orderBy(
            F.xxhash64(*map(column, scalar_columns(docs)))
        )
        ranked = flagged.filter(F.col(kept_col)).withColumn(
            kept_col, F.row_number().over(by_content)
        )
        deduplicated = deduplicated.drop(kept_col).union(
            ranked.filter(F.col(kept_col) == 1).drop(kept_col)
        )
    return deduplicated.drop(*key_cols, kept_col)
