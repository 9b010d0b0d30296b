"""Encode texts as their n-best SentencePiece segmentations, and decode piece ids.

Pieces never cross a word boundary, so each distinct word in a batch is segmented once. A text's
n-best paths can differ from the best path only in the n - 1 words with the smallest score margin
between their top two segmentations. The backward A* search therefore visits only those words, and
is still exact for the whole text.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.llm.arrays import lengths_to_offsets, slice_by_size
from tableprep.llm.lattice import SCORE_UNIT, Lattice, Vocabulary
from tableprep.llm.tasks import make_broadcast_udf, text_slices
from tableprep.llm.text import SPACE, split_before, utf8_bytes, valid_text

LATTICE_BYTES = 128 << 10
DECODE_BATCH_PIECES = 1 << 20

_PIECE_IDS_TYPE = pa.list_(pa.int32())
_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "piece_ids": _PIECE_IDS_TYPE}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODED_TYPE = pa.struct(
    {
        "piece_ids": _PIECE_IDS_TYPE,
        "score": pa.float64(),
        "alternatives": _ALTERNATIVES_TYPE,
        "round_trip": pa.bool_(),
    }
)


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prepend a space to each non-empty text, and split it before every run of spaces."""
    prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
    data, offsets = utf8_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
    split_mask = data == SPACE
    split_mask[1:] &= data[:-1] != SPACE
    return split_before(data, offsets, split_mask)


def _find_alternatives(
    vocabulary: Vocabulary,
    n_best: int,
    words: pa.DictionaryArray,
    ambiguous_indices: list[np.ndarray],
    piece_starts: np.ndarray,
    scores: np.ndarray,
) -> Iterator[list[tuple]]:
    """Yield each text's alternatives as edits to its best path, searching only ambiguous words."""
    ambiguous_words = words.take(np.concatenate(ambiguous_indices)).dictionary_decode()
    text_offsets = lengths_to_offsets([len(indices) for indices in ambiguous_indices])
    sizes = np.diff(
        lengths_to_offsets(pc.binary_length(ambiguous_words).to_numpy())[text_offsets]
    )
    for span in slice_by_size(sizes, LATTICE_BYTES):
        base = text_offsets[span.start]
        lattice = Lattice(vocabulary, ambiguous_words[base : text_offsets[span.stop]])
        for text_idx in range(span.start, span.stop):
            paths = lattice.paths(
                text_offsets[text_idx] - base, text_offsets[text_idx + 1] - base
            )
            (_, best_path), *alternatives = islice(paths, n_best)
            starts = piece_starts[ambiguous_indices[text_idx]].tolist()
            yield [
                (
                    (scores[text_idx] - loss) * SCORE_UNIT,
                    [
                        (start, len(old), new)
                        for start, old, new in zip(starts, best_path, path)
                        if new != old
                    ],
                )
                for loss, path in alternatives
            ]


def _encode_slice(
    vocabulary: Vocabulary, n_best: int, texts: pa.Array
) -> pa.StructArray:
    filled_texts = texts.fill_null("")
    words, text_offsets = _split_words(filled_texts)
    spans = [
        *slice_by_size(pc.binary_length(words.dictionary).to_numpy(), LATTICE_BYTES)
    ] or [slice(0)]
    best_paths = [Lattice(vocabulary, words.dictionary[span]).best() for span in spans]
    word_pieces, word_scores, word_margins = zip(*best_paths)

    word_indices = words.indices.to_numpy()
    pieces = pa.concat_arrays(word_pieces).take(words.indices)
    piece_starts = pieces.offsets.to_numpy()
    ids = pa.ListArray.from_arrays(piece_starts[text_offsets], pieces.values)
    scores = np.diff(
        lengths_to_offsets(np.concatenate(word_scores)[word_indices])[text_offsets]
    )

    margins = np.concatenate(word_margins)[word_indices]
    ambiguous_indices = [
        start + np.sort(np.argsort(margins[start:stop], kind="stable")[: n_best - 1])
        for start, stop in pairwise(text_offsets)
    ]
    starts_in_text = piece_starts[:-1] - np.repeat(
        piece_starts[text_offsets[:-1]], np.diff(text_offsets)
    )
    alternatives = _find_alternatives(
        vocabulary, n_best, words, ambiguous_indices, starts_in_text, scores
    )
    round_trip = pc.equal(pa.concat_arrays([*_decode(vocabulary, [ids])]), filled_texts)
    fields = [
        ids,
        pa.array(scores * SCORE_UNIT),
        pa.array(list(alternatives), _ALTERNATIVES_TYPE),
        round_trip,
    ]
    return pa.StructArray.from_arrays(
        fields, fields=list(_ENCODED_TYPE), mask=texts.is_null()
    )


def _encode(
    model: tuple[Vocabulary, int], batches: Iterable[pa.Array]
) -> Iterator[pa.Array]:
    return (_encode_slice(*model, texts) for texts in text_slices(batches))


def _decode(vocabulary: Vocabulary, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
        for span in slice_by_size(lengths, DECODE_BATCH_PIECES):
            ids = batch[span].flatten().fill_null(-1).to_numpy()
            in_vocabulary = (ids >= 0) & (ids < len(vocabulary.surfaces))
            surfaces = vocabulary.surfaces.take(
                np.where(in_vocabulary, ids, vocabulary.unknown_piece)
            )
            data, offsets = utf8_bytes(surfaces)
            texts = [
                data[start:stop].tobytes().removeprefix(b" ").decode(errors="replace")
                for start, stop in pairwise(offsets[lengths_to_offsets(lengths[span])])
            ]
            yield pa.array(texts, pa.string(), mask=np.asarray(batch[span].is_null()))


def encode(docs: DataFrame, model_path: str, n_best: int = 4) -> DataFrame:
    """Add up to ``n_best`` segmentations of each full text.

    ``piece_ids`` is the best segmentation and ``score`` its natural log-probability.
    ``alternatives`` lists the rest, best first, each as a ``score`` and ``edits`` to the best one;
    use ``segmentation`` to reconstruct them. ``round_trip`` is true if decoding ``piece_ids``
    reproduces the text.

    A null text yields nulls, and an empty text yields no pieces and a score of 0. Ties favour the
    longer last piece, then the earlier word. Rows are encoded independently, without a shuffle.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    model = (Vocabulary.load(model_path), n_best)
    encoded = make_broadcast_udf(docs.sparkSession, model, _encode, _ENCODED_TYPE)(
        valid_text()
    )
    return docs.withColumns(
        {field.name: encoded[field.name] for field in _ENCODED_TYPE}
    )


def segmentation(rank: int | Column) -> Column:
    """Return the piece ids of ``encode``'s segmentation at zero-based ``rank``, or null if absent."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["piece_ids"], suffix)

    edits = F.reverse(F.get("alternatives", F.lit(rank) - 1)["edits"])
    edited = F.aggregate(edits, F.col("piece_ids"), apply_edit)
    return F.when(F.lit(rank) == 0, F.col("piece_ids")).otherwise(edited)


def decode(
    df: DataFrame, model_path: str, ids: str | Column = "piece_ids"
) -> DataFrame:
    """Add a ``decoded`` column containing the text decoded from the piece ids.

    A null list decodes to null, and control pieces produce no output. Null or unknown ids decode to
    the model's unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode_udf = make_broadcast_udf(
        df.sparkSession, Vocabulary.load(model_path), _decode, pa.string()
    )
    ids = F.col(ids) if isinstance(ids, str) else ids
    return df.withColumn("decoded", decode_udf(ids.cast("array<int>")))
