"""Shared text and word tokenization helpers for Spark expressions and Arrow batches."""

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tableprep.llm.arrays import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = 0x20


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def valid_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def text_or_empty() -> Column:
    """Return ``valid_text`` with nulls replaced by the empty string."""
    return F.coalesce(valid_text(), F.lit(""))


def in_fold(fold: int, folds: int) -> Column:
    """Test whether a document is in ``fold``, by the CRC32 of its ID. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class HashedWords(NamedTuple):
    """Flattened, dictionary-encoded words: ``positions`` indexes the distinct word ``hashes``."""

    per_text: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray


def hashed_words(texts: pa.Array) -> HashedWords:
    """Split non-null texts into ASCII-lowercased words and compute their 64-bit hashes."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    return HashedWords(
        per_text=np.diff(lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]),
        positions=encoded.indices.to_numpy(),
        hashes=np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        ),
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their offsets."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    start = np.frombuffer(offsets_buffer, np.int64)[binary.offset]
    return np.frombuffer(data_buffer, np.uint8)[start : start + offsets[-1]], offsets


def split_before(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split the texts from ``utf8_bytes`` before each byte where ``split_mask`` is true.

    Returns the dictionary-encoded chunks and each text's offset into the chunk array.
    """
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
    return chunks.dictionary_encode(), np.searchsorted(boundaries, offsets)
