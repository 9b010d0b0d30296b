"""Katz backoff computations for a single bounded block of tokenised texts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tableprep.llm import packets
from tableprep.llm.arrays import (
    combine_hashes,
    distinct_hashes,
    lengths_to_offsets,
    segment_ids,
)
from tableprep.llm.packets import Packet
from tableprep.llm.text import hashed_words

# Keys of the start-of-text and end-of-text tokens. In every order, START is only used as a context.
START, END = 0, 1
# Cap on the discount ratio, so that every context reserves probability mass for unseen words.
MAX_RATIO = 0.999

# Masses and weights are serialised as fixed-point integers with these step sizes, which preserves
# nine decimals of a log weight. Log weights lie between -3 and 3, and are shifted so that 0 can
# mean "no weight".
_MASS_STEP = 2.0**-44
_WEIGHT_STEP = 2.0**-29
_WEIGHT_SHIFT = 4

SCORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "learned": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)


def good_turing_ratios(frequencies: np.ndarray) -> list[float]:
    """Compute Katz discount ratios for counts 1 to k from the counts of counts for 1 to k + 1.

    If sparse data gives no ratio between 0 and 1, the count is treated as reliable (``MAX_RATIO``).
    """
    mass = np.arange(1, len(frequencies) + 1) * frequencies.astype(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = mass[-1] / mass[0]
        ratios = (mass[1:] / mass[:-1] - correction) / (1 - correction)
    return np.where(
        (correction < 1) & (ratios > 0) & (ratios < MAX_RATIO), ratios, MAX_RATIO
    ).tolist()


@dataclass(frozen=True)
class Discounting:
    """Global model parameters needed by every task.

    ``ratios[order - 1][count - 1]`` is the discount ratio for a low count. ``tokens`` is the number
    of training tokens, ``distinct_tokens`` the vocabulary size, and ``unknown`` the probability of
    an out-of-vocabulary word.
    """

    min_counts: Sequence[int]
    ratios: Sequence[Sequence[float]]
    tokens: int
    distinct_tokens: int
    unknown: float

    @classmethod
    def from_tallies(
        cls, count_stats: np.ndarray, min_counts: Sequence[int]
    ) -> "Discounting":
        """Build from one row per order: total n-grams, distinct n-grams, then counts of counts."""
        ratios = [good_turing_ratios(order_stats[2:]) for order_stats in count_stats]
        tokens, distinct_tokens = count_stats[0, :2].tolist()
        rare_tokens = np.arange(1, len(ratios[0]) + 1) * count_stats[0, 2:-1]
        discounted_total = (
            rare_tokens @ ratios[0] + (tokens - rare_tokens.sum()) * MAX_RATIO
        )
        return cls(
            list(min_counts),
            ratios,
            tokens,
            distinct_tokens,
            float(1 - discounted_total / max(tokens, 1)),
        )

    @property
    def orders(self) -> range:
        """The n-gram orders, starting at 1."""
        return range(1, len(self.min_counts) + 1)

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Apply this order's discount ratios to ``counts``."""
        ratios = np.array([0, *self.ratios[order - 1], MAX_RATIO])
        return counts * ratios[np.minimum(counts, len(ratios) - 1)]


def backoff_weights(seen_mass: np.ndarray, lower_order_mass: np.ndarray) -> np.ndarray:
    """Compute each context's backoff weight as a fixed-point logarithm.

    The weight is the mass reserved for unseen words divided by their mass in the lower order.
    """
    log_weights = np.log10(
        (1 - seen_mass * _MASS_STEP) / (1 - lower_order_mass * _MASS_STEP)
    )
    return np.round((log_weights + _WEIGHT_SHIFT) / _WEIGHT_STEP).astype(np.int64) * (
        seen_mass > 0
    )


def encode_block(block_id: int, rows: pa.RecordBatch) -> tuple[Packet, int]:
    """Tokenise ``(doc_id, learned, text)`` rows into one packet, and return it with its token count.

    Frequent words get the lowest token ids, which compress best.
    """
    words = hashed_words(rows["text"])
    by_frequency = np.lexsort([words.hashes, -np.bincount(words.positions)])
    lengths = words.per_text + 2
    tokens = np.full(lengths.sum(), END)
    tokens[lengths_to_offsets(lengths)[:-1]] = START
    word_indices = np.arange(len(words.positions)) + 2 * segment_ids(words.per_text) + 1
    tokens[word_indices] = np.argsort(by_frequency)[words.positions] + 2
    arrays = [
        rows["doc_id"].fill_null(0).to_numpy().view(np.uint64),
        np.asarray(rows["doc_id"].is_null()),
        np.asarray(rows["learned"]),
        lengths,
        np.append(np.array([START, END], np.uint64), words.hashes[by_frequency]),
        tokens,
    ]
    return Packet("text", block_id, 0, 0, [*map(packets.pack, arrays)]), len(tokens)


def append_totals(received: Sequence[Packet], orders: range) -> Packet:
    """Append the counts a block has received to its text packet, as one array per order."""
    (text_packet,) = (packet for packet in received if packet.kind == "text")
    totals = [
        packets.pack(packets.collect_replies(received, "count", order))
        for order in orders
    ]
    return text_packet._replace(arrays=[*text_packet.arrays, *totals])


class _NgramIndex(NamedTuple):
    """A block's distinct n-grams of one order, sorted by key.

    ``at[i]`` is the index of the n-gram ending at token ``i``. ``example`` holds the end position
    of one occurrence of each n-gram, and ``answers_for`` the indices of the n-grams this block owns.
    """

    order: int
    keys: np.ndarray
    at: np.ndarray
    example: np.ndarray | None
    counts: np.ndarray
    answers_for: np.ndarray
    probabilities: np.ndarray


def _context_masks(
    lower: _NgramIndex, upper: _NgramIndex, discounting: Discounting
) -> tuple[np.ndarray, ...]:
    """Return masks over ``lower`` for the contexts a block sends and those it backs off from.

    The block only needs weights for the latter. The rest are sent to contribute probability mass.
    """
    needs_weight = np.zeros(len(lower.keys), bool)
    needs_weight[lower.at[upper.example[upper.counts == 0] - 1]] = True
    needs_weight &= lower.counts >= discounting.min_counts[lower.order]
    send_mask = needs_weight.copy()
    send_mask[lower.at[upper.example[upper.answers_for] - 1]] = True
    return send_mask, needs_weight


class Block:
    """A block of tokenised texts and the replies it has received so far."""

    def __init__(self, received: Sequence[Packet]):
        (text_packet,) = (packet for packet in received if packet.kind == "text")
        ids, id_is_null, is_training, lengths, hashes, self._tokens = map(
            packets.unpack, text_packet.arrays[:6]
        )
        self._totals = text_packet.arrays[6:]
        self.number = text_packet.block
        self._received = received
        self._hashes = hashes.astype(np.uint64)
        self._ids = pa.array(ids.astype(np.int64), mask=id_is_null.astype(bool))
        self._learned = is_training.astype(bool)
        self._lengths = lengths.astype(np.int64)
        self._starts = lengths_to_offsets(self._lengths)[:-1]

    def _distinct(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """Return ``keys``, ``at`` and ``example`` for an order. Unigrams need no ``example``."""
        if order == 1:
            keys, inverse, _ = distinct_hashes(self._hashes)
            return keys, inverse.take(self._tokens), None
        return distinct_hashes(self._ngram_hashes(order))

    def _ngram_hashes(self, order: int) -> np.ndarray:
        ngrams = words = self._hashes.take(self._tokens)
        for _ in range(1, order):
            ngrams = np.roll(ngrams, 1)
            ngrams = combine_hashes(ngrams, words)
            ngrams[self._starts] = START
        return ngrams

    def own_counts(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys of all n-grams in this block and their counts in its training texts."""
        keys, inverse, _ = self._distinct(order)
        return keys, np.bincount(
            inverse[np.repeat(self._learned, self._lengths)], minlength=len(keys)
        )

    def _order_above(
        self, lower: _NgramIndex | None, discounting: Discounting
    ) -> _NgramIndex:
        order = lower.order + 1 if lower else 1
        keys, inverse, end_positions = self._distinct(order)
        counts = packets.unpack(self._totals[order - 1]).astype(np.int64)
        known = np.flatnonzero((counts > 0) & (keys != START))
        owned = known.compress(counts[known] & 1).astype(np.int32)
        counts >>= 1
        known_probs = discounting.discounted(order, counts[known])
        known_probs /= (
            lower.counts[lower.at[end_positions[known] - 1]]
            if lower
            else discounting.tokens
        )
        probabilities = np.zeros(len(keys))
        probabilities[known] = known_probs
        return _NgramIndex(
            order, keys, inverse, end_positions, counts, owned, probabilities
        )

    def _orders(self, discounting: Discounting) -> Iterator[_NgramIndex]:
        lower = None
        for _ in discounting.orders:
            yield (lower := self._order_above(lower, discounting))

    def context_masses(self, discounting: Discounting, order: int) -> list[np.ndarray]:
        """Return an order's context keys, two partial mass sums, and a mask of the weights needed.

        The sums cover the n-grams this block owns and their lower-order suffixes, respectively.
        """
        lower, upper = islice(self._orders(discounting), order - 2, order)
        end_positions = upper.example[upper.answers_for]
        masses = (
            upper.probabilities[upper.answers_for],
            lower.probabilities[lower.at[end_positions]],
        )
        sums = [
            np.bincount(lower.at[end_positions - 1], mass, len(lower.keys))
            for mass in masses
        ]
        send_mask, needs_weight = _context_masks(lower, upper, discounting)
        return [
            lower.keys[send_mask],
            *(np.round(mass[send_mask] / _MASS_STEP) for mass in sums),
            needs_weight[send_mask],
        ]

    def scores(self, discounting: Discounting) -> dict:
        """Compute the ``SCORE_SCHEMA`` columns by applying the backoff recursion to every token."""
        orders = self._orders(discounting)
        lower = next(orders)
        smoothed_total = discounting.tokens + 0.5 * (discounting.distinct_tokens + 1)
        columns = {
            "doc_id": self._ids,
            "learned": self._learned,
            "n_tokens": self._lengths - 1,
            "n_known": self._per_text(np.sign(lower.counts)[lower.at]),
            "base_score": self._per_text(
                np.log10((lower.counts + 0.5) / smoothed_total)[lower.at]
            ),
        }
        log_probs = np.log10(
            np.where(lower.probabilities > 0, lower.probabilities, discounting.unknown)
        )
        log_probs = log_probs[lower.at]
        for upper in orders:
            log_probs += self._log_weights(lower, upper, discounting)[
                np.roll(lower.at, 1)
            ]
            is_known = (upper.probabilities > 0)[upper.at]
            np.log10(upper.probabilities[upper.at], out=log_probs, where=is_known)
            lower = upper
        return columns | {"score": self._per_text(log_probs)}

    def _log_weights(
        self, lower: _NgramIndex, upper: _NgramIndex, discounting: Discounting
    ) -> np.ndarray:
        """Return the log backoff weight of each n-gram in ``lower`` that this block backs off from."""
        quantized = packets.collect_replies(self._received, "weight", upper.order)
        send_mask, _ = _context_masks(lower, upper, discounting)
        weights = np.zeros(len(lower.keys))
        weights[send_mask] = (quantized * _WEIGHT_STEP - _WEIGHT_SHIFT) * (
            quantized > 0
        )
        return weights

    def _per_text(self, values: np.ndarray) -> np.ndarray:
        values[self._starts] = 0
        return np.add.reduceat(values, self._starts)
