"""Test n-best segmentations against exhaustive search, and lossless encode/decode round trips."""

import random
from functools import cache

import pytest
from sentencepiece import SentencePieceProcessor

from tableprep.llm.lattice import SCORE_UNIT, Vocabulary
from tableprep.llm.pieces import decode, encode, segmentation
from tableprep.llm.queries import PIECE_MODEL, piece_segmentations
from tableprep.llm.text import tokenizer_file
from tableprep.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import get_physical_plan, source, values


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_file(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def brute_force_nbest_scores(
    text: str, processor: SentencePieceProcessor, scores, n: int
) -> list[int]:
    """Return the top n segmentation scores of a text by trying every first piece of each suffix."""

    @cache
    def top_scores(suffix: str) -> list[int]:
        if not suffix:
            return [0]
        pieces = {
            k: processor.piece_to_id(suffix[:k])
            for k in range(1, min(len(suffix), 16) + 1)
        }
        prefix_scores = {
            k: scores[piece]
            for k, piece in pieces.items()
            if piece != processor.unk_id()
        }
        byte_fallback_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in suffix[0].encode()
        ]
        prefix_scores.setdefault(1, sum(scores[piece] for piece in byte_fallback_ids))
        return sorted(
            (
                head + tail
                for k, head in prefix_scores.items()
                for tail in top_scores(suffix[k:])
            )
        )[-n:]

    return top_scores(("▁" + text).replace(" ", "▁"))[::-1]


@pytest.mark.parametrize("n_best", [1, 2, 7])
def test_nbest_segmentations_match_exhaustive_search(spark, path, library, n_best):
    rng = random.Random(1)
    scores = Vocabulary.load(path).scores
    texts = [
        "a",
        "\n",
        "the the the the",
        "unbelievable   things\nhappen 🫠 ok",
        "a" * 40,
    ]
    texts += [
        "".join(rng.choices("ehtnrs  é\n", k=rng.randint(1, 50))) for _ in range(60)
    ]
    encoded_df = encode(documents(spark, texts), path, n_best)
    expanded_df = encoded_df.withColumns(
        {f"ids{rank}": segmentation(rank) for rank in range(n_best)}
    )
    for row in expanded_df.collect():
        segmentations = [
            tuple(row[f"ids{rank}"]) for rank in range(n_best) if row[f"ids{rank}"]
        ]
        expected = brute_force_nbest_scores(row.text, library, scores, n_best)
        assert [
            sum(scores[piece] for piece in ids) for ids in segmentations
        ] == expected
        reported_scores = [
            row.score,
            *(alternative.score for alternative in row.alternatives),
        ]
        assert reported_scores == pytest.approx(
            [score * SCORE_UNIT for score in expected]
        )
        assert len(set(segmentations)) == len(segmentations)
        assert {library.decode(list(ids)) for ids in segmentations} == {row.text}


def test_edge_case_long_and_duplicate_texts_round_trip(spark, path):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s><0x41></s>",
        "ab" * 5000,
        " " * 999,
        generate_text(1, 50_000),
    ]
    texts += ["twice", "twice"]
    docs = with_extra_columns(documents(spark, texts), "score", "piece_ids", "edits")
    actual = collect_by_id(decode(encode(docs, path), path))
    assert [row.decoded for row in actual.values()] == texts
    assert [row.round_trip for row in actual.values()] == [None] + [True] * (
        len(texts) - 1
    )
    assert (actual[0].piece_ids, actual[0].score) == (None, None)
    assert (actual[1].piece_ids, actual[1].score, actual[1].alternatives) == ([], 0, [])
    assert (
        actual[len(texts) - 1][1:] == actual[len(texts) - 2][1:]
        and actual[2].edits == "extra"
    )


def test_handles_input_without_text(spark, path):
    assert encode(documents(spark, []), path).collect() == []
    assert values(
        encode(documents(spark, [None, ""]).coalesce(1), path), "piece_ids"
    ) == [None, []]


def test_decode_handles_control_and_invalid_ids(spark, path, library):
    word_id = library.piece_to_id("▁word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_lists = [
        [library.bos_id(), word_id, library.eos_id()],
        [word_id, None, -5, 10**6],
        [word_id, invalid_byte_id],
    ]
    decoded_df = decode(
        create_small_df(spark, zip(id_lists), "piece_ids array<bigint>"), path
    )
    assert values(decoded_df, "decoded") == ["word", "word" + " ⁇ " * 3, "word�"]


def test_sentencepiece_decodes_encoded_sample_corpus(spark, small_dir, library):
    encoded_df = piece_segmentations(spark, small_dir)
    assert get_physical_plan(encoded_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(encoded_df)
    actual = collect_by_id(encoded_df)
    docs = source(small_dir, "documents")
    assert [library.decode(actual[i].piece_ids) for i in docs.doc_id] == list(docs.text)
    total_pieces = sum(len(row.piece_ids) for row in actual.values())
    assert total_pieces < 1.1 * sum(map(len, library.encode(list(docs.text))))
