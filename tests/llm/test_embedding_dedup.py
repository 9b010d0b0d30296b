"""Tests of HNSW near-duplicate vector search against a brute-force reference."""

from collections import Counter

import numpy as np

from tableprep.llm.embedding_dedup import IndexSettings, find_near_duplicate_vectors
from tableprep.llm.hnsw import Graph
from tableprep.llm.queries import embedding_duplicates
from tableprep.session import create_small_df
from tests.llm.corpus import (
    collect_by_id,
    reference_connected_components,
    with_extra_columns,
)
from tests.support import NAN, rows, source

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_with_duplicates(size: int) -> np.ndarray:
    """Generate random vectors plus near-duplicates, a dense cluster and exact duplicates.

    The near-duplicates fall on both sides of the similarity threshold.
    """
    normal = np.random.default_rng(5).standard_normal
    base = normal((size, 48))
    near_duplicates = base[:300] + 0.32 * normal((300, 48))
    return np.vstack(
        [base, near_duplicates, base[300] + 0.1 * normal((400, 48)), base[[301] * 30]]
    )


def brute_force_matches(vectors: np.ndarray) -> np.ndarray:
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_narrow_beam_has_high_recall_and_no_false_positives():
    vectors = l2_normalize(
        np.random.default_rng(1).permutation(make_vectors_with_duplicates(3000))
    )
    actual = np.zeros((len(vectors), len(vectors)), int)
    for pairs in Graph.build(vectors, 16, 48).within(vectors, 0.95, 32):
        np.add.at(actual, pairs, 1)
    np.fill_diagonal(actual, 0)
    expected = brute_force_matches(vectors)
    assert (actual <= expected).all()
    has_match = expected.any(axis=1)
    assert (
        actual[has_match].sum(axis=1) / expected[has_match].sum(axis=1)
    ).mean() > 0.97


def test_recall_audit_widens_beam_until_components_are_correct(spark):
    vectors = make_vectors_with_duplicates(1500)
    df = create_small_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    settings = IndexSettings(
        min_shards=1, shard_values=60_000, first_beam=1, min_recall=0.999
    )
    result = collect_by_id(find_near_duplicate_vectors(df, settings=settings), "vec_id")
    true_matches = brute_force_matches(vectors)
    link_counts = np.array([result[i].n_links for i in range(len(vectors))])
    assert (
        link_counts <= true_matches.sum(axis=1)
    ).all() and link_counts.sum() >= 0.999 * true_matches.sum()
    expected = reference_connected_components(
        range(len(vectors)), np.argwhere(true_matches).tolist()
    )
    assert {i: row.component_id for i, row in result.items()} == expected
    assert all(row.kept == (i == expected[i]) for i, row in result.items())
    assert result[0].audited_recall >= 0.999


def test_invalid_vectors_have_no_matches_and_duplicate_rows_count_once(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [float("inf"), 1.0]] * 2
    matching = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [2.0, 2.0]),
        (23, [2.0, 2.0]),
    ]
    edge_cases = [
        (23, [2.0, 2.0]),
        (24, [1.0, 1.0, 0.0]),
        (25, [3.0]),
        (None, [1.0, 1.0]),
    ]
    df = create_small_df(
        spark, [*enumerate(invalid), *matching, *edge_cases], VECTOR_SCHEMA
    )
    result = find_near_duplicate_vectors(
        with_extra_columns(df, "vector", "digest", "kept")
    )
    expected = [(i, 0, i, True) for i in [*range(12), 24, 25, None]]
    expected += [(i, 3, 20, i == 20) for i in (20, 21, 22, 23, 23)]
    assert Counter(rows(result.drop("audited_recall"))) == Counter(expected)


def test_duplicate_ids_do_not_merge_components(spark):
    data = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (0, [1.0, 0.1]), (4, [0.1, 1.0])]
    result = find_near_duplicate_vectors(create_small_df(spark, data, VECTOR_SCHEMA))
    assert sorted(rows(result.select("vec_id", "component_id"))) == [
        (0, 0),
        (1, 0),
        (1, 1),
        (4, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(create_small_df(spark, [], VECTOR_SCHEMA)).collect()
        == []
    )


def test_sample_embeddings_match_brute_force(spark, small_dir):
    embeddings = source(small_dir, "embeddings")
    result = collect_by_id(embedding_duplicates(spark, small_dir), "vec_id")
    expected = brute_force_matches(np.stack(embeddings.embedding).astype(float)).sum(
        axis=1
    )
    assert [result[i].n_links for i in embeddings.vec_id] == expected.tolist()
