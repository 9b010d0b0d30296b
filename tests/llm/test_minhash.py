"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tableprep.llm import crowds
from tableprep.llm.components import connected_components
from tableprep.llm.forest import LSHForest
from tableprep.llm.minhash import drop_near_duplicates, find_near_duplicate_groups
from tableprep.llm.queries import text_duplicates
from tableprep.llm.queries_sql import TEXT_DUPLICATES_SQL
from tableprep.session import create_small_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    reference_connected_components,
    with_extra_columns,
    words,
)
from tests.support import assert_matches_sql, assert_rows_equal, rows, settings


def brute_force_dedup(texts: list[str | None], width: int) -> list[tuple]:
    shingle_sets = []
    for tokens in (words(text, lower=True) for text in texts):
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        shingle_sets.append({tuple(tokens[i : i + width]) for i in starts})
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingles), roots[i], i == roots[i])
        for i, shingles in enumerate(shingle_sets)
    ]


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    tokens, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(tokens)), num_edits):
        tokens[pos] = f"edit{seed}"
    return " ".join(tokens)


def test_dense_cluster_near_similarity_threshold_matches_brute_force(
    spark, as_if_large
):
    base_tokens = generate_text(1, 400).split()
    cluster = [
        mutate_text(generate_text(2, 150), seed, 1 + seed % 5) for seed in range(250)
    ]
    chain = [" ".join(base_tokens[start : start + 100]) for start in range(0, 300, 8)]
    boilerplate = [
        f"{generate_text(3, 60)} {generate_text(seed, 40)}" for seed in range(10, 60)
    ]
    texts = [*cluster, *chain, *boilerplate, *[cluster[4]] * 30]
    random.Random(0).shuffle(texts)
    actual = find_near_duplicate_groups(documents(spark, texts), tile_shingles=5000)
    assert_rows_equal(actual, brute_force_dedup(texts, 5))


def append_unique_words(passage: str, doc_id: int, count: int) -> str:
    return " ".join([passage, *(f"own{doc_id}x{pos}" for pos in range(count))])


@pytest.mark.parametrize("hidden", [2, 20])
def test_finds_near_duplicates_among_many_texts_with_shared_passage(spark, hidden):
    passage = " ".join(f"word{pos}" for pos in range(100))
    num_distractors = 10_000
    texts = [
        append_unique_words(passage, i, 12 if i < hidden else 70)
        for i in range(hidden + num_distractors)
    ]
    # With few, shallow trees, this many distractors can separate the near-duplicates in sort order.
    forest = LSHForest(trees=4, stride=64, min_depth=2, max_depth=2)
    actual = find_near_duplicate_groups(documents(spark, texts), forest=forest)
    dropped_df = actual.filter("NOT kept").select("doc_id", "component_id")
    assert_rows_equal(dropped_df, [(i, 0) for i in range(1, hidden)])


@pytest.mark.parametrize("min_percent", [50, 80])
def test_candidate_edges_include_all_similar_pairs(spark, monkeypatch, min_percent):
    monkeypatch.setattr(crowds, "PAIRED_SETS", 300)
    rng = random.Random(min_percent)
    shingle_sets = [
        set(rng.sample(range(-7, 7), rng.randint(1, 12))) for _ in range(300)
    ]
    input_rows = [
        (i, i, len(shingles), list(shingles)) for i, shingles in enumerate(shingle_sets)
    ]
    schema = "id bigint, group bigint, size bigint, shingles array<bigint>"
    candidates, _ = crowds.find_candidate_edges(
        create_small_df(spark, input_rows, schema), min_percent
    )
    all_pairs = itertools.combinations(enumerate(shingle_sets), 2)
    similar_pairs = {
        (j, i)
        for (i, a), (j, b) in all_pairs
        if 100 * len(a & b) >= min_percent * len(a | b)
    }
    assert similar_pairs and similar_pairs <= set(rows(candidates))


def test_handles_edge_case_short_long_and_exact_threshold_texts(spark):
    long_text = generate_text(4, 40_000)
    boundary_texts = [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO words",
        "words two",
        "école",
        "École",
        *boundary_texts,
    ]
    texts += [
        long_text,
        long_text + " end",
        long_text[: len(long_text) // 2] + generate_text(5, 20_000),
    ]
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, texts), 4),
        brute_force_dedup(texts, 4),
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(6, 100)
    input_rows = [
        (5, text),
        (5, text),
        (9, text + " more"),
        (None, text),
        (2, None),
        (3, None),
    ]
    docs = create_small_df(
        spark, [(*row, None, None) for row in input_rows], DOCUMENT_SCHEMA
    )
    docs = with_extra_columns(docs, "id", "kept", "digest", "rows")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == {
        5: 1,
        None: 1,
        2: 1,
        3: 1,
    }
    assert rows(deduped_df.select("id", "kept").distinct()) == [("extra", "extra")]


def test_duplicate_ids_do_not_merge_or_drop_unrelated_texts(spark):
    a = generate_text(7, 100)
    b = generate_text(8, 100)
    input_rows = [(1, a), (1, b), (0, a + " more"), (4, b + " more"), (1, b + " again")]
    docs = create_small_df(
        spark, [(*row, None, None) for row in input_rows], DOCUMENT_SCHEMA
    )
    actual = find_near_duplicate_groups(docs).select("doc_id", "component_id")
    assert_rows_equal(actual, [(1, 0), (1, 1), (0, 0), (4, 1), (1, 1)])
    deduped_df = drop_near_duplicates(docs).selectExpr("doc_id", "left(text, 50)")
    assert_rows_equal(deduped_df, [(0, a[:50]), (1, b[:50])])


def test_handles_skew_from_duplicate_rows_and_ids(spark, as_if_large):
    text = generate_text(9, 100)
    unrelated_rows = [(0, generate_text(seed, 20)) for seed in range(100, 1100)]
    input_rows = [*[(1, text), (2, text + " more")] * 3000, *unrelated_rows]
    docs = create_small_df(
        spark, [(*row, None, None) for row in input_rows], DOCUMENT_SCHEMA
    )
    assert_rows_equal(
        drop_near_duplicates(docs).select("doc_id", "text"),
        [(1, text), *unrelated_rows],
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_candidates_are_bounded_and_independent_of_partitioning_and_batch_size(spark):
    signatures = (np.random.default_rng(1).random((300, 32)) < 0.08).astype(np.uint8)
    signatures_df = create_small_df(
        spark, enumerate(map(bytes, signatures)), "id bigint, signature binary"
    )
    forest = LSHForest(trees=4)
    baseline_pairs = sorted(rows(forest.candidates(signatures_df, 0.8)))
    assert 300 <= len(baseline_pairs) <= 300 * forest.trees * forest.neighbours
    prefixes = [
        [(pos, *signature[pos : pos + 4]) for pos in range(0, 32, 8)]
        for signature in signatures.tolist()
    ]
    bucket_sizes = Counter(itertools.chain(*prefixes))
    dense_bucket_ids = {
        i
        for i, buckets in enumerate(prefixes)
        if max(map(bucket_sizes.get, buckets)) > 3
    }
    assert {
        node for pair in baseline_pairs if pair[2] for node in pair[:2]
    } == dense_bucket_ids
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "37",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with settings(spark, conf_overrides):
        assert sorted(rows(forest.candidates(signatures_df, 0.8))) == baseline_pairs


@pytest.mark.parametrize("copies", [40, 400])
def test_dense_cluster_is_connected_by_at_most_two_pairs_per_text(spark, copies):
    signatures = (
        np.random.default_rng(2).random((copies, LSHForest().length)) < 0.05
    ).view(np.uint8)
    signatures_df = create_small_df(
        spark, enumerate(map(bytes, signatures)), "id bigint, signature binary"
    )
    pairs = rows(
        LSHForest()
        .candidates(signatures_df, 0.8)
        .filter("crowded")
        .select("id", "other")
    )
    assert len(pairs) <= 2 * copies
    assert set(reference_connected_components(range(copies), pairs).values()) == {0}


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(7)
    ids = rng.sample(range(-500, 500), 900)
    edges = [*itertools.pairwise(ids[:200]), *((999, node) for node in ids[200:500])]
    edges += [tuple(rng.choices(ids[500:], k=2)) for _ in range(250)]
    edges_df = create_small_df(spark, edges, "id bigint, other bigint").repartition(5)
    expected = reference_connected_components([*ids, 999], edges)
    actual = connected_components(edges_df, links_per_task)
    assert_rows_equal(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    assert_matches_sql(text_duplicates(spark, data_dir), data_dir, TEXT_DUPLICATES_SQL)
