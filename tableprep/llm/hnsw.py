"""A hierarchical navigable small world (HNSW) index over one shard of unit vectors.

Inserts and searches are batched: each traversal step is vectorised across many vectors, which is
what makes them fast in NumPy. Node ids are assigned by descending level, so every layer holds a
prefix of the ids and node 0 is the entry point.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from tableprep.llm.arrays import lengths_to_offsets, segment_positions, slice_by_size

NO_NODE = -1

_INSERT_BATCH_ROWS = 256
_MAX_VISITED_CELLS = 4 << 20
_MAX_GATHER_CELLS = 1 << 19


class Graph:
    """An HNSW graph. ``layers[level][node]`` is an adjacency list padded with ``NO_NODE``."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers
        self._coarse = vectors.astype(np.float32)

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, ef: int) -> "Graph":
        """Build the graph with beam width ``ef``. The vectors must be in random order.

        One in ``degree`` nodes of each layer is promoted to the layer above.
        """
        sizes = [len(vectors)]
        while sizes[-1] >= 2 * degree:
            sizes.append(sizes[-1] // degree)
        widths = [2 * degree] + [degree] * (len(sizes) - 1)
        graph = cls(
            vectors, [np.full(shape, NO_NODE, np.int32) for shape in zip(sizes, widths)]
        )
        for start in range(0, len(vectors), _INSERT_BATCH_ROWS):
            graph._insert(
                np.arange(start, min(start + _INSERT_BATCH_ROWS, len(vectors))),
                degree,
                ef,
            )
        return graph

    def _insert(self, nodes: np.ndarray, degree: int, ef: int) -> None:
        queries = self._coarse[nodes]
        nearest = np.zeros((len(nodes), 1), np.int32)
        for layer in reversed(self.layers):
            new_nodes = nodes[nodes < len(layer)]
            nearest, _ = self._search_layer(
                layer, queries, nearest, ef if len(new_nodes) else 1
            )
            if not len(new_nodes):
                continue
            # This batch is not in the graph yet, so add its nodes as candidates for each other.
            batch_cosines = queries[: len(new_nodes)] @ queries[: len(new_nodes)].T
            batch_nearest = new_nodes[
                np.argsort(-batch_cosines, axis=1)[:, : degree + 1]
            ]
            candidates = (
                np.hstack([nearest[: len(new_nodes)], batch_nearest])
                if nodes[0]
                else batch_nearest
            )
            candidates[candidates == new_nodes[:, None]] = NO_NODE
            selected = self._diverse(new_nodes, candidates, degree)
            layer[new_nodes, : selected.shape[1]] = selected
            self._link_back(
                layer, np.repeat(new_nodes, selected.shape[1]), selected.ravel()
            )

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add a reverse edge from each target to its source, and prune overfull adjacency lists."""
        missing = (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        sources = sources[missing]
        targets = targets[missing]
        width = layer.shape[1]
        order = np.lexsort(
            [
                -_batched_dot_products(self._coarse, sources, self._coarse, targets),
                targets,
            ]
        )
        nodes, counts = np.unique(targets, return_counts=True)
        rows = np.repeat(np.arange(len(nodes)), counts)
        columns = segment_positions(counts)
        added = np.full(
            (len(nodes), min(counts.max(initial=0), width)), NO_NODE, np.int32
        )
        added[rows[columns < width], columns[columns < width]] = sources[order][
            columns < width
        ]

        adjacency = -np.sort(-np.hstack([layer[nodes], added]), axis=1)
        layer[nodes] = adjacency[:, :width]
        overfull = np.flatnonzero((adjacency != NO_NODE).sum(axis=1) > width)
        for batch in np.split(
            overfull, range(_INSERT_BATCH_ROWS, len(overfull), _INSERT_BATCH_ROWS)
        ):
            layer[nodes[batch]] = self._diverse(nodes[batch], adjacency[batch], width)

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, limit: int
    ) -> np.ndarray:
        """Select up to ``limit`` neighbours per node with the HNSW neighbour selection heuristic.

        Candidates are taken nearest first, skipping any that is closer to an already selected
        neighbour than to the node.
        """
        cosines = np.einsum("nod,nd->no", self._coarse[candidates], self._coarse[nodes])
        cosines[candidates == NO_NODE] = -np.inf
        order = np.argsort(-cosines, axis=1)
        candidates, cosines = (
            np.take_along_axis(a, order, axis=1) for a in (candidates, cosines)
        )
        vectors = self._coarse[candidates]
        pairwise = vectors @ vectors.transpose(0, 2, 1).copy()
        selected = candidates != NO_NODE
        for i in range(candidates.shape[1] - 1):
            dominated = pairwise[:, i, i + 1 :] > cosines[:, i + 1 :]
            selected[:, i + 1 :] &= ~(dominated & selected[:, i, None])
        top_indices = np.argsort(~selected, axis=1, kind="stable")[:, :limit]
        return np.take_along_axis(
            np.where(selected, candidates, NO_NODE), top_indices, axis=1
        )

    def _search_layer(
        self, layer: np.ndarray, queries: np.ndarray, entry_points: np.ndarray, ef: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``ef`` nearest nodes found by best-first search, with their cosines."""
        nodes = np.full((len(queries), ef), NO_NODE, np.int32)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        frontier = cosines.copy()
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            rows, columns = np.nonzero(~visited[active[:, None], candidates])
            query_ids = active[rows]
            unvisited = candidates[rows, columns]
            visited[query_ids, unvisited] = True
            new_cosines = np.full(candidates.shape, -np.inf, np.float32)
            new_cosines[rows, columns] = _batched_dot_products(
                queries, query_ids, self._coarse, unvisited
            )

            merged = np.hstack([cosines[active], new_cosines])
            best = np.argpartition(merged, -ef, axis=1)[:, -ef:]
            best += np.arange(len(active))[:, None] * merged.shape[1]
            cosines[active] = merged.take(best)
            nodes[active] = np.hstack([nodes[active], candidates]).take(best)
            frontier[active] = np.hstack([frontier[active], new_cosines]).take(best)

            nearest = frontier[active].argmax(axis=1)
            has_frontier = frontier[active, nearest] > -np.inf
            active = active[has_frontier]
            nearest = nearest[has_frontier]
            frontier[active, nearest] = -np.inf
            candidates = layer[nodes[active, nearest]]
        return np.where(cosines > -np.inf, nodes, NO_NODE), cosines

    @cached_property
    def _undirected(self) -> tuple[np.ndarray, np.ndarray]:
        """The bottom layer as an undirected graph in CSR form: ``(offsets, neighbours)``."""
        size, (nodes, columns) = len(self.vectors), np.nonzero(
            self.layers[0] != NO_NODE
        )
        neighbours = self.layers[0][nodes, columns].astype(np.int64)
        edges = np.union1d(nodes * size + neighbours, neighbours * size + nodes)
        return (
            lengths_to_offsets(np.bincount(edges // size, minlength=size)),
            edges % size,
        )

    def within(
        self, queries: np.ndarray, min_cosine: float, ef: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of ``(query, node)`` pairs whose float64 cosine is at least ``min_cosine``.

        Beam search returns at most ``ef`` nodes, so the search continues breadth-first from those
        that pass a relaxed threshold until it finds no more. It is exhaustive when ``ef`` is at
        least the shard size.
        """
        size = len(self.vectors)
        relaxed_min = min_cosine - (1 - min_cosine) / 2 - 1e-5
        for span in slice_by_size(
            np.full(len(queries), size + 16 * ef), _MAX_VISITED_CELLS
        ):
            batch = queries[span]
            visited = np.zeros((span.stop - span.start, size), bool)
            if ef < size:
                batch_f32 = batch.astype(np.float32)
                nearest = np.zeros((len(batch), 1), np.int32)
                for layer in self.layers[:0:-1]:
                    nearest, _ = self._search_layer(layer, batch_f32, nearest, 1)
                nearest, cosines = self._search_layer(
                    self.layers[0], batch_f32, nearest, ef
                )
                query_ids = np.nonzero(cosines >= relaxed_min)[0]
                nodes = nearest[cosines >= relaxed_min]
            else:
                query_ids, nodes = np.nonzero(~visited)
            while len(query_ids):
                visited[query_ids, nodes] = True
                cosines = _batched_dot_products(batch, query_ids, self.vectors, nodes)
                yield span.start + query_ids[cosines >= min_cosine], nodes[
                    cosines >= min_cosine
                ]
                reached = self._spread(
                    query_ids[cosines >= relaxed_min],
                    nodes[cosines >= relaxed_min],
                    visited,
                )
                query_ids, nodes = np.nonzero(reached & ~visited)

    def _spread(
        self, query_ids: np.ndarray, nodes: np.ndarray, template: np.ndarray
    ) -> np.ndarray:
        offsets, neighbours = self._undirected
        reached = np.zeros_like(template)
        degrees = np.diff(offsets)[nodes]
        for span in slice_by_size(degrees, _MAX_GATHER_CELLS):
            edges = np.repeat(offsets[nodes[span]], degrees[span]) + segment_positions(
                degrees[span]
            )
            reached[np.repeat(query_ids[span], degrees[span]), neighbours[edges]] = True
        return reached


def _batched_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute ``left[left_rows[i]] @ right[right_rows[i]]`` for each ``i``, in bounded memory."""
    dots = np.empty(len(left_rows), left.dtype)
    batch_size = max(_MAX_GATHER_CELLS // left.shape[1], 1)
    for start in range(0, len(left_rows), batch_size):
        span = slice(start, start + batch_size)
        dots[span] = np.einsum(
            "ij,ij->i", left.take(left_rows[span], 0), right.take(right_rows[span], 0)
        )
    return dots
