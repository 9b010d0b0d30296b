"""Count byte-level BPE tokens without producing token IDs.

A merge only removes a token boundary, so the token count is the number of bytes minus the number
of merges. Texts are first split into chunks that no token can span, and each task caches chunk
counts to avoid repeating the merges for duplicate chunks.
"""

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tableprep.llm.arrays import lengths_to_offsets
from tableprep.llm.tasks import make_broadcast_udf, text_slices
from tableprep.llm.text import SPACE, split_before, text_or_empty, utf8_bytes

MAX_CACHED_CHUNKS = 400_000
MAX_CACHED_CHUNK_LENGTH = 64

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PRE_TOKENIZER = ByteLevel(add_prefix_space=False)


def count_bpe_tokens(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """Apply BPE merges to a word, lowest rank then leftmost first, and return the merge count.

    Symbols are stored in a linked list and candidate pairs in a heap, so the cost is O(n log n)
    even for very long words. Stale heap entries are skipped.
    """
    get_rank = ranks.get
    heap = [
        (rank, index)
        for index, rank in enumerate(map(get_rank, pairwise(word)))
        if rank
    ]
    heapify(heap)
    symbols = [*word, None]
    prev_index = list(range(-1, len(word)))
    next_index = list(range(1, len(word) + 1))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        num_merges += 1
        if rank := get_rank((symbols[prev_index[left]], merged)):
            heappush(heap, (rank, prev_index[left]))
        if rank := get_rank((merged, symbols[successor])):
            heappush(heap, (rank, left))
    return num_merges


@dataclass(frozen=True)
class MergeTable:
    """A tokenizer's BPE merge ranks (starting at 1) and its special tokens."""

    ranks: dict[tuple[str, str], int]
    specials: tuple[str, ...]

    @classmethod
    def load(cls, path: str) -> "MergeTable":
        """Load a ``tokenizers`` JSON file. Raises ``ValueError`` unless it is plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or spec["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(map(model.get, unsupported_options))
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens)
            or any(" " in token["content"] for token in added_tokens)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        return cls(
            {tuple(pair): rank for rank, pair in enumerate(pairs, 1)},
            tuple(special_tokens),
        )

    def count_tokens(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Yield per-text token counts for batches of non-null texts."""
        special_pattern = re.compile("|".join(map(re.escape, self.specials)) or "(?!)")
        cache: dict[str, int] = {}

        def count_chunk(chunk: str) -> int:
            segments = special_pattern.split(chunk)
            num_tokens = len(segments) - 1
            for segment in segments:
                for word, _ in _PRE_TOKENIZER.pre_tokenize_str(segment):
                    num_tokens += len(word) - count_bpe_tokens(word, self.ranks)
            if len(cache) < MAX_CACHED_CHUNKS and len(chunk) <= MAX_CACHED_CHUNK_LENGTH:
                cache[chunk] = num_tokens
            return num_tokens

        # A space always starts a token if it is not followed by whitespace or a special token.
        is_word_start = np.arange(256) > SPACE
        is_word_start[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in self.specials),
            ]
        ] = False
        for texts in text_slices(batches):
            data, offsets = utf8_bytes(texts)
            split_mask = data == SPACE
            split_mask[:-1] &= is_word_start[data[1:]]
            chunks, chunk_offsets = split_before(data, offsets, split_mask)
            distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
            counts = np.array(
                [cache.get(chunk) or count_chunk(chunk) for chunk in distinct_chunks],
                int,
            )
            yield pa.array(
                np.diff(
                    lengths_to_offsets(counts[chunks.indices.to_numpy()])[chunk_offsets]
                )
            )


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, exactly matching the ``tokenizers`` library's count for the full text.

    No BOS or EOS tokens are added, and a special token within the text counts as one token. Null
    and empty texts have zero tokens. Rows are counted independently, including duplicates, and no
    shuffle is required.
    """
    merge_table = MergeTable.load(tokenizer_path)
    count_udf = make_broadcast_udf(
        docs.sparkSession, merge_table, MergeTable.count_tokens, pa.int64()
    )
    return docs.withColumn("n_tokens", count_udf(text_or_empty()))
