"""NumPy helpers for ragged arrays, shared by the operators' executor-side code."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MAX_MATRIX_CELLS = 4 << 20


class SparseSets(NamedTuple):
    """``count`` integer sets in COO form: set ``owners[i]`` contains ``values[i]`` exactly once."""

    count: int
    owners: np.ndarray
    values: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of values in each set."""
        return np.bincount(self.owners, minlength=self.count)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position in its segment, given the lengths of contiguous segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; oversized items get their own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit hashes, using the SplitMix64 constants."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    return mixed


def _sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort the hashes, returning the sorted values and their original indices.

    NumPy's sort is several times faster than argsort, so each index is packed into the low bits
    of its hash. The rare hashes that differ only in those bits are re-sorted afterwards.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint32)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes.take(order)
    if len(inversions := np.flatnonzero(sorted_hashes[1:] < sorted_hashes[:-1])):
        high_bits = np.unique(sorted_hashes[inversions] & ~index_mask)
        starts = np.searchsorted(sorted_hashes, high_bits)
        lengths = (
            np.searchsorted(sorted_hashes, high_bits | index_mask, "right") - starts
        )
        unsorted_idx = np.repeat(starts, lengths) + segment_positions(lengths)
        sorted_idx = unsorted_idx[
            np.argsort(sorted_hashes[unsorted_idx], kind="stable")
        ]
        order[unsorted_idx], sorted_hashes[unsorted_idx] = (
            order[sorted_idx],
            sorted_hashes[sorted_idx],
        )
    return sorted_hashes, order.astype(np.int32)


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique hashes, the inverse indices and the first-occurrence indices."""
    hashes, order = _sort_hashes(hashes)
    is_first = run_start_mask(hashes)
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return hashes[is_first], inverse, order[is_first]


def search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``queries`` found in ``sorted_values``, and the matches' positions."""
    if not len(sorted_values):
        return np.zeros(len(queries), bool), np.zeros(0, np.int64)
    positions = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    found = sorted_values[positions] == queries
    return found, positions[found]


def indicator_matrix(
    shape: tuple[int, int], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Build a dense matrix with ones at the given coordinates and zeros elsewhere."""
    matrix = np.zeros(shape, np.float32)
    matrix[rows, columns] = 1
    return matrix


def intersection_sizes(left: SparseSets, right: SparseSets) -> np.ndarray:
    """Compute the exact intersection size of every left set with every right set.

    Multiplies indicator matrices one block of columns at a time to bound memory use.
    """
    sorted_right = np.sort(right.values)
    shared = np.sort(left.values[search_sorted(sorted_right, left.values)[0]])
    shared = shared[run_start_mask(shared)]
    block_width = max(MAX_MATRIX_CELLS // max(left.count, right.count, 1), 1)

    def iter_blocks(sets: SparseSets) -> Iterator[np.ndarray]:
        found, columns = search_sorted(shared, sets.values)
        rows = sets.owners[found]
        for start in range(0, len(shared), block_width):
            in_block = (columns >= start) & (columns < start + block_width)
            shape = (sets.count, min(block_width, len(shared) - start))
            yield indicator_matrix(shape, rows[in_block], columns[in_block] - start)

    sizes = np.zeros((left.count, right.count), np.int64)
    for left_block, right_block in zip(iter_blocks(left), iter_blocks(right)):
        sizes += (left_block @ right_block.T).astype(np.int64)
    return sizes
