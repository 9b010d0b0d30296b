"""Test BPE token counts against the Hugging Face tokenizers library."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tableprep.llm.queries import BYTE_TOKENIZER, token_counts
from tableprep.llm.text import tokenizer_file
from tableprep.llm.token_counts import MergeTable, count_bpe_tokens, with_token_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, source, values


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_file(BYTE_TOKENIZER)


def reference_token_counts(path: str, texts: list[str | None]) -> list[int]:
    non_null_texts = [text or "" for text in texts]
    return [
        *map(
            len,
            Tokenizer.from_file(path).encode_batch(
                non_null_texts, add_special_tokens=False
            ),
        )
    ]


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert count_bpe_tokens("abc", {("b", "c"): 1, ("a", "b"): 2, ("ab", "c"): 3}) == 1
    assert count_bpe_tokens("aaa", {("a", "a"): 1, ("aa", "a"): 2}) == 2
    assert count_bpe_tokens("aaa", {("a", "a"): 1, ("a", "aa"): 2}) == 1
    assert count_bpe_tokens("", {}) == 0


def test_counts_match_reference_on_random_edge_case_fragments(path):
    fragments = [
        *" \n\t\r\x1c\x85\xa0 　'sé1²日🙂<.",
        "  ",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(5000)]
    counts = pa.concat_arrays(
        [*MergeTable.load(path).count_tokens([pa.array(texts)[1:]])]
    )
    assert counts.to_pylist() == reference_token_counts(path, texts[1:])


def test_handles_edge_case_long_and_duplicate_texts(spark, path):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 50_000,
        " " * 3000,
        generate_text(1, 60_000),
        "twice",
        "twice",
    ]
    counts_df = with_token_counts(
        with_extra_columns(documents(spark, texts), "n_tokens", "count"), path
    )
    assert values(counts_df, "n_tokens") == reference_token_counts(path, texts)
    assert with_token_counts(documents(spark, []), path).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        MergeTable.load(tokenizer_file("word_bpe_49k.json"))


def test_sample_corpus_counts_match_reference_without_shuffle(spark, data_dir, path):
    docs = source(data_dir, "documents")
    counts_df = token_counts(spark, data_dir)
    expected_counts = zip(
        docs.doc_id, docs.text, reference_token_counts(path, list(docs.text))
    )
    assert_rows_equal(
        counts_df,
        [(i, len(text.encode()), n, n > 512) for i, text, n in expected_counts],
    )
    assert "Exchange" not in get_physical_plan(counts_df)
