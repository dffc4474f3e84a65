"""Array-backed hierarchical navigable small-world graph (HNSW; Malkov and Yashunin, 2018) for inner-product search.

Nodes are numbered by descending level, so each layer contains a prefix of the nodes and node 0 is the entry point. Each
layer is a matrix with one row of neighbours per node, padded with -1. Searches and insertions are vectorised in batches.
Nodes in one insertion batch cannot find each other, so a batch is limited to about a quarter of the current graph.
"""

from dataclasses import dataclass

import numpy as np

_BATCH_SIZE = 256
# Beam entry layout, from high to low bits: negated score as a sortable integer, node id, "expanded" flag.
_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Graph:
    """HNSW index holding float32 vectors and per-layer adjacency lists, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, vectors: np.ndarray, levels: np.ndarray, max_degree: int, beam: int
    ) -> "Graph":
        """Build a graph from vectors sorted by descending level. ``max_degree`` is doubled for the bottom layer."""
        sizes = [int(np.sum(levels >= level)) for level in range(levels[0] + 1)]
        widths = [2 * max_degree] + [max_degree] * levels[0]
        graph = cls(
            vectors, [np.full(shape, -1, np.int32) for shape in zip(sizes, widths)]
        )
        inserted = 1
        while inserted < len(vectors):
            end = min(
                inserted + min(inserted // 4 + 1, _BATCH_SIZE), sizes[levels[inserted]]
            )
            graph._insert(np.arange(inserted, end), levels[inserted], max_degree, beam)
            inserted = end
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return up to ``beam`` approximate nearest neighbours per query, by descending score and padded with -1."""
        return self._search_layer(0, queries, self._descend(queries, 0), beam)

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        entry_points = np.zeros((len(queries), 1), np.int64)
        for upper_level in range(len(self.layers) - 1, level, -1):
            entry_points = self._search_layer(
                upper_level, queries, entry_points, beam=4
            )
        return entry_points

    def _search_layer(
        self, level: int, queries: np.ndarray, frontier: np.ndarray, beam: int
    ) -> np.ndarray:
        layer = self.layers[level]
        active_rows = np.arange(len(queries))
        # The -1 padding indexes the extra last column, which is always marked as visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = True
        beams, results = np.full((2, len(queries), beam), _EMPTY_ENTRY)
        while len(active_rows):
            candidates = _encode_beam_entries(
                self._scores(frontier, queries[active_rows]), frontier
            )
            candidates[visited[active_rows[:, None], frontier]] = _EMPTY_ENTRY
            visited[active_rows[:, None], frontier] = True
            beams = np.sort(np.concatenate([beams, candidates], axis=1), axis=1)[
                :, :beam
            ]

            best_unexpanded = np.arange(len(active_rows)), (beams & 1).argmin(axis=1)
            selected = beams[best_unexpanded]
            beams[best_unexpanded] |= 1
            if (finished := selected & 1 == 1).any():
                results[active_rows[finished]] = beams[finished]
                active_rows = active_rows[~finished]
                beams = beams[~finished]
                selected = selected[~finished]
            frontier = layer[_decode_nodes(selected)].astype(np.int64)
        return np.where(results == _EMPTY_ENTRY, -1, _decode_nodes(results))

    def _scores(self, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        return np.matmul(self.vectors.take(nodes, axis=0), queries[:, :, None])[:, :, 0]

    def _insert(
        self, nodes: np.ndarray, top_level: int, max_degree: int, beam: int
    ) -> None:
        entry_points = self._descend(self.vectors[nodes], top_level)
        for level in range(top_level, -1, -1):
            entry_points = self._search_layer(
                level, self.vectors[nodes], entry_points, max(beam, max_degree)
            )
            neighbours = self._diverse(nodes, entry_points, max_degree)
            self.layers[level][nodes, :max_degree] = neighbours
            self._link_back(self.layers[level], nodes, neighbours)

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges from the neighbours to the new nodes, pruning any adjacency list that overflows."""
        ranks, rows = np.nonzero(neighbours.T >= 0)
        order = np.argsort(neighbours[rows, ranks], kind="stable")
        targets, starts, counts = np.unique(
            neighbours[rows, ranks][order], return_index=True, return_counts=True
        )
        sources = nodes[rows[order]]
        width = layer.shape[1]
        # Few nodes receive many reverse edges, so add them four at a time.
        for offset in range(0, counts.max(), 4):
            for batch in np.array_split(
                np.flatnonzero(counts > offset),
                np.sum(counts > offset) // _BATCH_SIZE + 1,
            ):
                indices = offset + np.arange(4)
                new_edges = np.where(
                    indices < counts[batch, None],
                    sources.take(starts[batch, None] + indices, mode="clip"),
                    -1,
                )
                candidates = -np.sort(
                    -np.concatenate([layer[targets[batch]], new_edges], axis=1), axis=1
                )
                overflow = candidates[:, width] >= 0
                candidates[overflow, :width] = self._diverse(
                    targets[batch][overflow], candidates[overflow], width
                )
                layer[targets[batch]] = candidates[:, :width]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select candidates closer to the node than to any already selected neighbour, then fill with the nearest."""
        vectors = self.vectors.take(candidates, axis=0)
        rows = np.arange(len(nodes))
        scores = np.where(
            candidates < 0,
            -np.inf,
            np.matmul(vectors, self.vectors[nodes, :, None])[:, :, 0],
        )
        dominates = np.matmul(vectors, vectors.transpose(0, 2, 1)) > scores[:, None, :]
        eligible = candidates >= 0
        selected = np.zeros(candidates.shape, bool)
        for _ in range(count):
            best = np.where(eligible, scores, -np.inf).argmax(axis=1)
            selected[rows, best] |= eligible[rows, best]
            eligible[rows, best] = False
            eligible &= ~dominates[rows, best]
            if not eligible.any():
                break
        return np.take_along_axis(
            candidates, np.lexsort((-scores, ~selected))[:, :count], axis=1
        )


def _encode_beam_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = (-scores).view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32 | nodes << 1


def _decode_nodes(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1
