"""Test that Karmarkar-Karp sharding balances bytes, co-locates groups and assigns contiguous slots."""

import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableprep.llm.queries import balanced_shards
from tableprep.llm.sharding import (
    assign_shards,
    balance_groups,
    karmarkar_karp_partition,
    write_shards,
)
from tableprep.session import create_small_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import rows, source


def sums(sizes: list[int], parts: int) -> list[int]:
    return sorted(
        np.bincount(karmarkar_karp_partition(sizes, parts), sizes, parts)
        .astype(int)
        .tolist()
    )


def test_karmarkar_karp_matches_known_examples():
    assert sums([8, 7, 6, 5, 4], 2) == [14, 16]
    assert sums([8, 7, 6, 5, 4], 3) == [8, 11, 11]
    assert sums([5] * 8, 4) == [10] * 4
    assert karmarkar_karp_partition([], 3) == []


@given(st.lists(st.integers(1, 1000), min_size=1, max_size=40))
def test_two_way_imbalance_equals_differencing_residual(sizes):
    remaining = sorted(sizes)
    while len(remaining) > 1:
        remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
    assert np.ptp(sums(sizes, 2)) == remaining[0]


def test_multilevel_balancing_handles_oversized_groups(spark):
    rng = random.Random(2)
    sizes = [int(rng.lognormvariate(6, 1)) + 1 for _ in range(20_000)]
    sizes += [sum(sizes) // 2, sum(sizes) // 10]
    groups_df = create_small_df(spark, enumerate(sizes), "item bigint, size bigint")
    assignments = sorted(rows(balance_groups(groups_df, 8, items_per_task=200)))
    assert [item for item, _ in assignments] == list(range(len(sizes)))
    *other_sizes, largest_size = sorted(
        np.bincount([shard for _, shard in assignments], sizes)
    )
    assert largest_size == sizes[-2] and np.ptp(other_sizes) < 100
    assert (
        sorted(rows(balance_groups(groups_df.repartition(3), 8, items_per_task=200)))
        == assignments
    )


def test_edge_case_rows_are_assigned_and_written_in_slot_order(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000), *["copy"] * 5]
    input_rows = [(i, text, None, None) for i, text in enumerate(texts)]
    input_rows += [input_rows[4], (None, "no id", None, None)]
    docs = with_extra_columns(
        create_small_df(spark, input_rows, DOCUMENT_SCHEMA),
        "item",
        "size",
        "shard",
        "slot",
    )
    assignments = assign_shards(docs, 3).orderBy("shard", "slot").collect()
    contents = [(i, (text or "").encode()) for i, text, _, _ in input_rows]
    expected = Counter(
        (i, len(content) + 1, zlib.crc32(content)) for i, content in contents
    )
    assert Counter(row[:3] for row in assignments) == expected
    assert (
        len({row.shard for row in assignments if row.text_crc32 == zlib.crc32(b"copy")})
        == 1
    )

    write_shards(docs, str(tmp_path / "out"), 3)
    for shard in range(3):
        shard_rows = [row for row in assignments if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        written = pd.read_parquet(tmp_path / f"out/shard={shard}").fillna(
            {"doc_id": -1}
        )
        assert list(written.doc_id) == [
            -1 if row.doc_id is None else row.doc_id for row in shard_rows
        ]
        assert set(written["item"]) == {"extra"}


def test_supports_custom_group_key_and_empty_input(spark):
    assignments = assign_shards(
        documents(spark, "abcdef"), 16, group=F.col("doc_id") % 2
    )
    assert len({(row.doc_id % 2, row.shard) for row in assignments.collect()}) == 2
    assert assign_shards(documents(spark, []), 16).collect() == []


def test_sample_corpus_is_at_least_as_balanced_as_greedy_baseline(spark, data_dir):
    assignments = (
        balanced_shards(spark, data_dir).toPandas().merge(source(data_dir, "documents"))
    )
    assert (assignments.groupby("text").shard.nunique() == 1).all()
    assert set(assignments.shard) == set(range(16))
    greedy_sizes = np.zeros(16)
    for size in sorted(assignments.groupby("text")["size"].sum(), reverse=True):
        greedy_sizes[greedy_sizes.argmin()] += size
    assert np.ptp(assignments.groupby("shard")["size"].sum()) <= np.ptp(greedy_sizes)
