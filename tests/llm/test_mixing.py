"""Test that raking matches all target marginals and sampling follows the planned probabilities."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableprep.llm.mixing import keyword_topic, mix_documents, plan_mixture
from tableprep.llm.queries import source_mixture
from tableprep.session import create_small_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
    words,
)
from tests.support import get_physical_plan, values

SCHEMA = "doc_id bigint, source string, lang string, subject string, size int"


def expected_tokens(plan, dimension: str) -> dict:
    tokens = plan.n_tokens * plan.probability
    return tokens.groupby(plan[dimension].fillna("null")).sum().to_dict()


def test_probabilities_match_reference_raking_and_sample_meets_targets(spark):
    rng = random.Random(3)
    axes = (["a", "b", None], ["en", "de"], ["x", "y"])
    cells = list(itertools.product(*axes))
    doc_cells = rng.choices(cells, [rng.uniform(1, 6) for _ in cells], k=20_000)
    docs = create_small_df(
        spark, [(i, *c, rng.randint(1, 9)) for i, c in enumerate(doc_cells)], SCHEMA
    )
    shares = ([0.5, 0.3, 0.2], [0.6, 0.4], [0.45, 0.55])
    targets = {
        n: dict(zip(a, s)) for n, a, s in zip(["source", "lang", "topic"], axes, shares)
    }
    options = {"token_share": 0.25, "tolerance": 1e-5}
    plan = plan_mixture(
        docs, targets, F.col("subject"), F.col("size"), **options
    ).toPandas()

    index = tuple(
        np.array([axis.index(v) for v in plan[n]]) for n, axis in zip(targets, axes)
    )
    tokens = np.zeros((3, 2, 2))
    np.add.at(tokens, index, plan.n_tokens)
    raked, budget = tokens.copy(), 0.25 * tokens.sum()
    for axis in [0, 1, 2] * 100:
        marginal = raked.sum(tuple({0, 1, 2} - {axis}), keepdims=True)
        raked *= budget * np.reshape(shares[axis], marginal.shape) / marginal
    assert plan.probability.to_numpy() == pytest.approx(
        (raked / tokens)[index], rel=1e-4
    )
    sampled_shares = plan[plan.sampled].groupby("lang").n_tokens.sum() / budget
    assert sampled_shares.to_dict() == pytest.approx(targets["lang"], abs=0.03)


def test_scarce_source_is_fully_sampled_and_unlisted_source_is_excluded(
    spark, as_if_large
):
    source_names = ["big"] * 80 + ["scarce"] * 10 + ["unlisted"] * 10
    docs = create_small_df(
        spark,
        [(i, "a b", "en", name) for i, name in enumerate(source_names)],
        DOCUMENT_SCHEMA,
    )
    plan = plan_mixture(
        docs, {"source": {"big": 1, "scarce": 1, "absent": 5}}
    ).toPandas()
    expected = {"big": 50, "scarce": 20, "unlisted": 0}
    assert expected_tokens(plan, "source") == pytest.approx(expected)
    assert plan.groupby("source").sampled.mean()[["scarce", "unlisted"]].tolist() == [
        1,
        0,
    ]


def test_plan_covers_edge_case_rows_and_sample_preserves_columns(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 40_000)]
    input_rows = [(i, text, None, None) for i, text in enumerate(texts)] * 2 + [
        (None, "a", None, None)
    ]
    docs = with_extra_columns(
        create_small_df(spark, input_rows, DOCUMENT_SCHEMA),
        "cell",
        "chance",
        "topic",
        "n_tokens",
    )
    plan = plan_mixture(docs).collect()
    assert sorted(row.n_tokens for row in plan) == sorted(
        len(words(row[1])) for row in input_rows
    )
    assert [row.probability for row in plan] == pytest.approx([0.5] * len(input_rows))
    sampled_ids = {row.doc_id for row in plan if row.sampled}
    sampled_df = mix_documents(docs.repartition(3))
    assert sampled_df.columns == docs.columns
    assert sorted(map(str, sampled_df.collect())) == sorted(
        str(row) for row in docs.collect() if row.doc_id in sampled_ids
    )


def test_handles_input_without_tokens(spark):
    assert plan_mixture(documents(spark, [])).collect() == []
    assert values(plan_mixture(documents(spark, [None, ""])), "probability") == [
        0.5,
        0.5,
    ]


def test_keyword_topic_returns_first_match(spark):
    docs = documents(spark, ["a | b COPYRIGHT", "x = 1", "a | b", "plain", None])
    topics = values(docs.select(keyword_topic().alias("topic")), "topic")
    assert topics == ["legal", "code", "tabular", "general", "general"]


def test_sample_corpus_matches_temperature_scaled_shares(spark, data_dir):
    result = source_mixture(spark, data_dir)
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Python", "Arrow", "NestedLoop")
    )
    plan = result.toPandas()
    for dimension, exponent in {"source": 0.5, "lang": 0.7, "topic": 0.9}.items():
        scaled_tokens = plan.groupby(dimension).n_tokens.sum() ** exponent
        expected = scaled_tokens / scaled_tokens.sum() * plan.n_tokens.sum() / 2
        assert expected_tokens(plan, dimension) == pytest.approx(
            expected.to_dict(), rel=1e-3
        )
