"""Test the partitioned Katz backoff model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableprep.llm import katz
from tableprep.llm.arrays import distinct_hashes
from tableprep.llm.katz import KatzModel, fit_and_score
from tableprep.llm.ngrams import good_turing_ratios
from tableprep.llm.packets import Route, pack, scatter, unpack
from tableprep.llm.queries import backoff_scores
from tableprep.session import materialize, create_small_df, temporary_copy
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_extra_columns,
    words,
)
from tests.support import rows, source

START, END = " start", " end"


class ReferenceKatzModel:
    """Reference Katz backoff model, written for readability rather than speed."""

    def __init__(self, texts: list[str | None], min_counts: tuple[int, ...]):
        self.min_counts = min_counts
        self.following = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(len(context) + 1):
                    self.following[context[start:]][word] += 1
        self.seen = Counter(
            (len(h), c) for h, counts in self.following.items() for c in counts.values()
        )
        self.total = cache(lambda context: self.following[context].total())
        self.weight = cache(self.weight)

    def events(self, text: str | None) -> list[tuple]:
        width = len(self.min_counts) - 1
        tokens = [START] * width + words(text, lower=True) + [END]
        return [
            (tuple(tokens[i : i + width]), word)
            for i, word in enumerate(tokens[width:])
        ]

    def own(self, context: tuple, word: str) -> float:
        count = self.following[context][word]
        n = len(context)
        if count < self.min_counts[n]:
            return 0
        ratio = 1
        if count <= 5 and 6 * self.seen[n, 6] < self.seen[n, 1]:
            correction = 6 * self.seen[n, 6] / self.seen[n, 1]
            adjusted_count = (count + 1) * self.seen[n, count + 1] / self.seen[n, count]
            ratio = (adjusted_count / count - correction) / (1 - correction)
        return count * (ratio if 0 < ratio < 0.999 else 0.999) / self.total(context)

    def weight(self, context: tuple) -> float:
        known_words = [
            word for word in self.following[context] if self.own(context, word)
        ]
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in known_words)
            if context
            else 0
        )
        return (1 - sum(self.own(context, word) for word in known_words)) / (
            1 - lower_order_mass
        )

    def probability(self, context: tuple, word: str) -> float:
        if discounted_prob := self.own(context, word):
            return discounted_prob
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def figures(self, text: str | None) -> list[float]:
        unigrams = self.following[()]
        events = self.events(text)
        smoothed_total = self.total(()) + 0.5 * (len(unigrams) + 1)
        return [
            len(events),
            sum(word in unigrams for _, word in events),
            sum(
                math.log10((unigrams[word] + 0.5) / smoothed_total)
                for _, word in events
            ),
            sum(math.log10(self.probability(*event)) for event in events),
        ]


def assert_matches_reference(
    actual: dict, texts: list[str | None], reference: ReferenceKatzModel
) -> None:
    assert len(actual) == len(texts)
    for i, text in enumerate(texts):
        metrics = [
            actual[i][name] for name in ("n_tokens", "n_known", "base_score", "score")
        ]
        assert metrics == pytest.approx(reference.figures(text), rel=1e-9, abs=1e-9)


TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(i, 150, "a b c d e f g") for i in range(30)),
    "x y " * 9000,
]
TEXTS += ["the very same words"] * 12


def test_good_turing_ratios_match_hand_computed_values():
    assert good_turing_ratios(np.array([100, 30, 10])) == pytest.approx([3 / 7, 2 / 7])
    assert good_turing_ratios(np.array([0, 0, 4])) == [0.999, 0.999]


@pytest.mark.parametrize("size", [0, 1, 7, 5000])
def test_distinct_hashes_distinguishes_low_bit_differences(size):
    rng = np.random.default_rng(size)
    hashes = rng.choice(rng.integers(2**64, size=size // 3 + 1, dtype=np.uint64), size)
    hashes ^= rng.integers(4, size=size, dtype=np.uint64)
    keys, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    assert all(
        map(np.array_equal, distinct_hashes(hashes), (keys, inverse, first_indices))
    )


def test_pack_unpack_round_trip():
    for values in ([], [0], [255, 256], [2**64 - 1, 0, 3] * 3):
        assert unpack(pack(np.array(values, np.uint64))).tolist() == values


@pytest.mark.parametrize("min_counts", [(1,), (1, 1, 2), (1, 1, 1, 1)])
def test_scores_match_normalised_reference_model(spark, min_counts):
    docs = with_extra_columns(
        documents(spark, TEXTS), "learned", "block", "score"
    ).repartition(3)
    _, scores = fit_and_score(
        docs, F.col("doc_id") % 4 != 1, min_counts, block_bytes=2000
    )
    reference = ReferenceKatzModel(
        [text for i, text in enumerate(TEXTS) if i % 4 != 1], min_counts
    )
    assert_matches_reference(collect_by_id(scores), TEXTS, reference)
    vocabulary = [*reference.following[()], "never seen"]
    for context, _ in reference.events("the very same x y a b unheard of"):
        assert sum(
            reference.probability(context, word) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize("shards", [1, 16, 17, 256, 257, 20_000_000])
def test_routing_respects_fan_out_and_reaches_target_shard(shards):
    keys = np.sort(
        np.random.default_rng(3).integers(2**64, size=50_000, dtype=np.uint64)
    )
    route = Route.to(shards, fan_out=16)
    while True:
        packets = scatter("ask", 0, 1, route, keys)
        assert len(packets) <= 16
        keys = np.cumsum(packets[0].unpacked()[0], dtype=np.uint64)
        if route.stride == 1:
            break
        route = route.onward()
    assert {(key >> 32) * shards >> 32 for key in keys.tolist()} == {packets[0].shard}


@pytest.mark.parametrize("fan_out", [2, 3])
def test_multi_hop_routing_preserves_scores(spark, fan_out):
    docs = documents(spark, TEXTS).repartition(3)
    model, scores = fit_and_score(
        docs, F.col("doc_id") % 4 != 1, block_bytes=2000, fan_out=fan_out
    )
    assert Route.to(model.shards, fan_out).stride > 1
    reference = ReferenceKatzModel(
        [text for i, text in enumerate(TEXTS) if i % 4 != 1], (1, 1, 2)
    )
    assert_matches_reference(collect_by_id(scores), TEXTS, reference)


@pytest.mark.parametrize("fan_out", [3, katz.FAN_OUT])
def test_small_model_scores_large_corpus_with_more_lookup_groups_than_shards(
    spark, monkeypatch, fan_out
):
    model, _ = fit_and_score(documents(spark, TEXTS), min_counts=(1, 1))
    lookup_groups = []
    original_map_groups = katz.map_groups

    def spy_map_groups(df, keys, apply, schema):
        if "shard" in keys:
            lookup_groups.append(df.filter("kind = 'ask'").select(*keys).distinct())
        return original_map_groups(df, keys, apply, schema)

    monkeypatch.setattr(katz, "map_groups", spy_map_groups)
    monkeypatch.setattr(katz, "TOKENS_PER_SHARD", 100)
    new_texts = [
        None,
        "the very same x y",
        *(generate_text(i, 90, "a b c d z") for i in range(40)),
    ]
    scores = model.score(documents(spark, new_texts), block_bytes=300, fan_out=fan_out)
    assert_matches_reference(
        collect_by_id(scores), new_texts, ReferenceKatzModel(TEXTS, (1, 1))
    )
    assert lookup_groups[0].count() > 3 * model.shards


@pytest.mark.parametrize("fan_out", [3, katz.FAN_OUT])
def test_batching_reduces_peak_exchange_size_and_preserves_weights(
    spark, monkeypatch, fan_out
):
    docs = documents(spark, TEXTS).repartition(3)
    exchange_sizes = []
    original_exchange = katz.exchange

    def spy_exchange(requests, route, answer, kind, once=0):
        if kind == "weight":
            packets = requests.filter("`order` = 3").collect()
            exchange_sizes.append(
                sum(len(unpack(packet.arrays[0])) for packet in packets)
            )
        return original_exchange(requests, route, answer, kind, once)

    baseline_model, _ = fit_and_score(docs, F.col("doc_id") % 4 != 1, (1, 1, 1))
    monkeypatch.setattr(katz, "exchange", spy_exchange)
    monkeypatch.setattr(katz, "TOKENS_PER_TURN", 100)
    model, scores = fit_and_score(
        docs, F.col("doc_id") % 4 != 1, (1, 1, 1), fan_out=fan_out
    )
    assert max(exchange_sizes) < sum(exchange_sizes) / 2
    assert sorted(model.weights.collect()) == sorted(baseline_model.weights.collect())
    reference = ReferenceKatzModel(
        [text for i, text in enumerate(TEXTS) if i % 4 != 1], (1, 1, 1)
    )
    assert_matches_reference(collect_by_id(scores), TEXTS, reference)


def test_unused_weights_are_stored_but_omitted_from_replies(spark, monkeypatch):
    received_weights = []
    original_exchange = katz.exchange

    def spy_exchange(*args, **kwargs):
        stored, replies = original_exchange(*args, **kwargs)
        received_weights.extend(
            unpack(row.arrays[0]) for row in replies.filter("kind = 'weight'").collect()
        )
        return stored, replies

    with monkeypatch.context() as patch:
        patch.setattr(katz, "exchange", spy_exchange)
        model, _ = fit_and_score(documents(spark, TEXTS), min_counts=(1, 1, 1))
    assert not np.concatenate(received_weights).any()
    new_texts = ["the very same x y", generate_text(99, 300, "a b c d z")]
    assert_matches_reference(
        collect_by_id(model.score(documents(spark, new_texts))),
        new_texts,
        ReferenceKatzModel(TEXTS, (1, 1, 1)),
    )


def test_temporary_copy_deletes_only_its_own_directory(spark):
    materialized_df = materialize(spark.range(3))
    with temporary_copy(materialized_df) as temp_df:
        temp_dir = Path(urlparse(temp_df.inputFiles()[0]).path).parent
        assert temp_dir.is_dir() and sorted(rows(temp_df)) == [(0,), (1,), (2,)]
    assert not temp_dir.exists() and materialized_df.count() == 3


def test_saved_model_scores_new_texts(spark, tmp_path):
    fit_and_score(documents(spark, TEXTS))[0].save(str(tmp_path))
    new_texts = [None, "the very same x y", generate_text(99, 300, "a b c d z")]
    scores = KatzModel.load(spark, str(tmp_path)).score(documents(spark, new_texts))
    assert_matches_reference(
        collect_by_id(scores), new_texts, ReferenceKatzModel(TEXTS, (1, 1, 2))
    )


def test_handles_empty_input_null_ids_and_empty_training_set(spark):
    assert fit_and_score(documents(spark, []))[1].collect() == []
    docs = create_small_df(
        spark,
        [(None, "a b", None, None), *[(-7, None, None, None)] * 2],
        DOCUMENT_SCHEMA,
    )
    scores = fit_and_score(docs, F.col("lang") == "en")[1]
    assert Counter(rows(scores)) == {
        (None, False, 3, 0, 0, 0): 1,
        (-7, False, 1, 0, 0, 0): 2,
    }


def test_singleton_trigrams_are_not_pruned(spark, tmp_path):
    texts = ["a b c a b d a b c e"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_reference(
        collect_by_id(backoff_scores(spark, str(tmp_path))),
        texts,
        ReferenceKatzModel(texts, (1, 1, 1)),
    )


def test_sample_corpus_is_scored_by_model_fit_on_training_split(spark, small_dir):
    texts = list(source(small_dir, "documents").sort_values("doc_id").text)
    held_out = [zlib.crc32(b"%d" % i) % 5 == 1 for i in range(len(texts))]
    reference = ReferenceKatzModel(
        [text for text, is_held_out in zip(texts, held_out) if not is_held_out],
        (1, 1, 1),
    )
    actual = collect_by_id(backoff_scores(spark, small_dir))
    assert_matches_reference(actual, texts, reference)
    assert [actual[i].held_out for i in range(len(texts))] == held_out
    assert {row.train_tokens for row in actual.values()} == {reference.total(())}
