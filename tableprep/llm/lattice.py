"""Segmentation lattices over a SentencePiece vocabulary, with Viterbi and n-best decoding.

Scores are fixed-point integers in units of ``SCORE_UNIT``. Sums are therefore exact, so ties break
the same way in any batch, and the forward scores are an exact A* heuristic with no rounding error.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tableprep.llm.arrays import search_sorted, lengths_to_offsets
from tableprep.llm.text import utf8_bytes

SCORE_UNIT = 1e-6
NO_PIECE = -1

_SPACE_MARK = "▁"
_UNREACHABLE_SCORE = -(1 << 60)


@dataclass(frozen=True)
class Vocabulary:
    """Each piece's bytes and log-probability, plus a byte trie over the non-reserved pieces.

    ``steps[i]`` is the transition into trie node ``i + 1``, encoded as ``parent * 256 + byte``, and
    ``completes[i]`` is the piece ending at that node. ``scores`` has an extra ``NO_PIECE`` entry.
    """

    surfaces: pa.Array
    scores: np.ndarray
    is_character: np.ndarray
    byte_pieces: np.ndarray
    unknown_piece: int
    steps: np.ndarray
    completes: np.ndarray

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a model, which must use byte fallback, split on spaces and not normalise text.

        Unigram model scores are already log-probabilities. A BPE model only ranks its pieces,
        so their probabilities are estimated with Zipf's law, proportional to 1 / rank.
        """
        model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        texts = {
            piece: model.id_to_piece(piece).replace(_SPACE_MARK, " ")
            for piece in ids
            if not any(check(piece) for check in reserved_checks)
        }
        byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if (
            not all(map(model.is_byte, byte_pieces))
            or any(" " in text.lstrip(" ") for text in texts.values())
            or model.normalize("Ａ  ﬁ\n") != "▁Ａ▁▁ﬁ\n"
        ):
            raise ValueError(f"{path} cannot give every text back exactly")

        surfaces = [texts.get(piece, model.decode([piece])).encode() for piece in ids]
        for byte, piece in enumerate(byte_pieces):
            surfaces[piece] = bytes([byte])

        scores = np.array([model.get_score(piece) for piece in texts])
        if (scores == np.round(scores)).all():
            ranks = np.arange(1, len(texts) + 1)
            scores = -np.log(ranks * np.sum(1 / ranks))
        quantised_scores = np.full(len(ids), round(scores.min() / SCORE_UNIT))
        quantised_scores[list(texts)] = np.round(scores / SCORE_UNIT)

        piece_by_surface = {surfaces[piece]: piece for piece in texts}
        prefixes = {
            surface[: end + 1]
            for surface in piece_by_surface
            for end in range(len(surface))
        }
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_by_prefix = {prefix: node for node, prefix in enumerate([b"", *prefixes])}
        return cls(
            surfaces=pa.array(surfaces, pa.large_binary()),
            scores=np.append(quantised_scores, _UNREACHABLE_SCORE),
            is_character=np.array(
                [len(texts.get(piece, "")) == 1 for piece in [*ids, NO_PIECE]]
            ),
            byte_pieces=np.array(byte_pieces),
            unknown_piece=model.unk_id(),
            steps=np.array(
                [node_by_prefix[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
            ),
            completes=np.array(
                [piece_by_surface.get(prefix, NO_PIECE) for prefix in prefixes]
            ),
        )

    def match(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the lattice edges: ``[length - 1, end]`` holds the piece matching that byte span.

        Matches never cross a word boundary. A character with no piece of its own gets byte
        fallback edges.
        """
        is_boundary, has_char_piece = np.zeros((2, len(data) + 1), bool)
        is_boundary[word_offsets] = True
        edges = []
        ends = np.arange(1, len(data) + 1)
        nodes = np.zeros(len(data), np.int64)
        while len(ends) or not edges:
            found, transitions = search_sorted(self.steps, nodes * 256 + data[ends - 1])
            ends = ends[found]
            pieces = self.completes[transitions]
            edges.append(np.full(len(data) + 1, NO_PIECE, np.int32))
            edges[-1][ends] = pieces
            has_char_piece[
                ends[self.is_character[pieces], None] - np.arange(len(edges))
            ] = True
            can_extend = ~is_boundary[ends]
            ends = ends[can_extend] + 1
            nodes = transitions[can_extend] + 1
        fallback_positions = np.flatnonzero(~has_char_piece[1:])
        edges[0][fallback_positions + 1] = self.byte_pieces[data[fallback_positions]]
        return np.stack(edges)


class Lattice:
    """The segmentation lattice of concatenated non-empty words, with Viterbi forward scores.

    ``forward[p]`` is the best score for all bytes before position ``p``, and ``bounds`` holds the
    word boundaries. Ties are broken in favour of the longest final piece.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, self.bounds = utf8_bytes(words)
        self._edges = vocabulary.match(data, self.bounds)
        self._scores = vocabulary.scores

        # Every path goes through the cut points, which no piece spans. The segments between them
        # are short and independent, so Viterbi is vectorised across them, one byte per step.
        self._is_cut = np.ones(len(data) + 1, bool)
        spanning = np.zeros(len(data) + 1, bool)
        for distance in range(len(self._edges) - 1, 0, -1):
            spanning |= self._edges[distance] != NO_PIECE
            self._is_cut[:-distance] &= ~spanning[distance:]
        cuts = np.flatnonzero(self._is_cut)

        forward, self._last_length, self._lead = np.zeros((3, len(data) + 1), np.int64)
        ends = cuts[:-1]
        for depth in range(1, np.diff(cuts).max(initial=0) + 1):
            ends = ends + 1
            lengths = np.arange(min(depth, len(self._edges)), 0, -1)[:, None]
            candidate_scores = self._scores[self._edges[lengths - 1, ends]]
            candidate_scores += forward[ends - lengths] * (lengths < depth)
            best = (candidate_scores.argmax(axis=0), np.arange(len(ends)))
            forward[ends], self._last_length[ends] = (
                candidate_scores[best],
                lengths[best[0], 0],
            )
            candidate_scores[best] = _UNREACHABLE_SCORE
            self._lead[ends] = forward[ends] - candidate_scores.max(axis=0)
            ends = ends[~self._is_cut[ends]]
        forward[1:] += np.repeat(
            lengths_to_offsets(forward[cuts[1:]])[:-1], np.diff(cuts)
        )
        self.forward = forward

    def best(self) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return each word's Viterbi path, its score, and its margin over the second-best path."""
        on_path = self._is_cut.copy()
        ends = np.flatnonzero(self._is_cut)
        while len(ends):
            ends = ends - self._last_length[ends]
            ends = ends[~self._is_cut[ends]]
            on_path[ends] = True
        ends = np.flatnonzero(on_path)[1:]
        offsets = np.searchsorted(ends, self.bounds, "right")
        pieces = pa.ListArray.from_arrays(
            offsets, self._edges[self._last_length[ends] - 1, ends]
        )
        margins = np.minimum.reduceat(self._lead[ends], offsets[:-1])
        return pieces, np.diff(self.forward[self.bounds]), margins

    def paths(
        self, start_word: int, stop_word: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the paths through a range of words, best first, as ``(loss, pieces per word)``.

        The loss is the score gap to the best path. This is a backward A* search: a partial path is
        ranked by its own score plus the forward score of the remaining prefix. That heuristic is
        exact, so no node is expanded unnecessarily.
        """
        start = self.bounds[start_word]
        end = self.bounds[stop_word]
        edges = self._edges[:, start : end + 1].T
        forward = self.forward[start : end + 1].tolist()
        word_starts = set((self.bounds[start_word:stop_word] - start).tolist())
        get_score = self._scores.item
        tie_breaker = count()
        heap = [(0, len(forward) - 1, next(tie_breaker), None)]
        while heap:
            loss, position, _, suffix = heappop(heap)
            for length, piece in enumerate(
                edges[position].tolist() if position else (), 1
            ):
                if piece != NO_PIECE:
                    piece_start = position - length
                    new_loss = (
                        loss
                        + forward[position]
                        - forward[piece_start]
                        - get_score(piece)
                    )
                    heappush(
                        heap,
                        (
                            new_loss,
                            piece_start,
                            next(tie_breaker),
                            (piece_start, piece, suffix),
                        ),
                    )
            if position == 0:
                words = []
                while suffix:
                    piece_start, piece, suffix = suffix
                    if piece_start in word_starts:
                        words.append([])
                    words[-1].append(piece)
                yield loss, words
