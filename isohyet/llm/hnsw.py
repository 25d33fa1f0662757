"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard's unit vectors.

Queries are vectorized as rows of one matrix, and nodes are inserted in batches. The vectors must be in random order:
each layer is then simply the first ``1 / MAX_NEIGHBOURS`` of the layer below, and node 0 is the entry point.
"""

from collections.abc import Iterator

import numpy as np

from isohyet.llm.arrays import bounded_slices, sizes_to_offsets, ranges

MAX_NEIGHBOURS = 16
BUILD_BEAM_WIDTH = 48
NO_NEIGHBOUR = -1
_BATCH_SIZE = 256
_MAX_VALUES_PER_BATCH = 2**21


def dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left_rows), left.dtype)
    batch_size = max(_MAX_VALUES_PER_BATCH // 16 // left.shape[1], 1)
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left.take(left_rows[batch], 0), right.take(right_rows[batch], 0)
        )
    return products


def _top_k(similarities: np.ndarray, k: int, *aligned: np.ndarray) -> list[np.ndarray]:
    """Return each row's top ``k`` similarities in descending order, and the corresponding entries of ``aligned``."""
    flat_indices = (
        np.argsort(-similarities, axis=1)[:, :k]
        + similarities.shape[1] * np.arange(len(similarities))[:, None]
    )
    return [matrix.take(flat_indices) for matrix in (similarities, *aligned)]


class HnswGraph:
    """An HNSW index, built from the vectors unless ``layers`` is provided.

    ``layers[level][node]`` lists a node's neighbours, padded with ``NO_NEIGHBOUR``.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers
        if layers is None:
            self._build()
        sources, slots = np.nonzero(self.layers[0] != NO_NEIGHBOUR)
        targets = self.layers[0][sources, slots].astype(np.int64)
        n_nodes = len(vectors)
        symmetric_edges = np.unique(
            np.concatenate([sources * n_nodes + targets, targets * n_nodes + sources])
        )
        edge_sources, self._adjacent = np.divmod(symmetric_edges, n_nodes)
        self._degrees = np.bincount(edge_sources, minlength=n_nodes)
        self._firsts = sizes_to_offsets(self._degrees)

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        similarities, (rows, slots) = np.full(
            nodes.shape, -np.inf, np.float32
        ), np.nonzero(nodes != NO_NEIGHBOUR)
        similarities[rows, slots] = dot_products(
            queries, rows, self.vectors, nodes[rows, slots]
        )
        return similarities

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Find each query's ``beam_width`` nearest nodes by expanding the nearest unexpanded node until none remain."""
        nodes = np.full((len(queries), beam_width), NO_NEIGHBOUR)
        nodes[:, : entry_points.shape[1]] = entry_points[:, :beam_width]
        similarities = self._similarities(queries, nodes)
        unexpanded = nodes != NO_NEIGHBOUR
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[np.arange(len(queries))[:, None], nodes] = visited[:, NO_NEIGHBOUR] = (
            True
        )
        while len(rows := np.flatnonzero(unexpanded.any(axis=1))):
            best_slots = unexpanded[rows].argmax(axis=1)
            unexpanded[rows, best_slots] = False
            neighbours = links[nodes[rows, best_slots]]
            neighbours[visited[rows[:, None], neighbours]] = NO_NEIGHBOUR
            visited[rows[:, None], neighbours] = True
            similarities[rows], nodes[rows], unexpanded[rows] = _top_k(
                np.hstack(
                    [similarities[rows], self._similarities(queries[rows], neighbours)]
                ),
                beam_width,
                np.hstack([nodes[rows], neighbours]),
                np.hstack([unexpanded[rows], neighbours != NO_NEIGHBOUR]),
            )
        return nodes

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select up to ``k`` neighbours per node, pruning any closer to a selected neighbour than to the node."""
        selected = np.full((len(nodes), k), NO_NEIGHBOUR)
        for batch in bounded_slices(
            np.full(len(nodes), candidates.shape[1] * self.vectors.shape[1]),
            _MAX_VALUES_PER_BATCH,
        ):
            similarities = self._similarities(
                self.vectors[nodes[batch]], candidates[batch]
            )
            similarities, ranked = _top_k(
                similarities, BUILD_BEAM_WIDTH, candidates[batch]
            )
            ranked_vectors = self.vectors[ranked]
            keep_mask = ranked != NO_NEIGHBOUR
            dominates = (
                ranked_vectors @ ranked_vectors.transpose(0, 2, 1)
                > similarities[:, None, :]
            )
            for rank in range(ranked.shape[1] - 1):
                keep_mask[:, rank + 1 :] &= ~(
                    dominates[:, rank, rank + 1 :] & keep_mask[:, rank, None]
                )
            slots = np.cumsum(keep_mask, axis=1) - 1
            rows, ranks = np.nonzero(keep_mask & (slots < k))
            selected[batch][rows, slots[rows, ranks]] = ranked[rows, ranks]
        return selected

    def _link(
        self, links: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Link new nodes to neighbours selected from ``candidates`` and their own batch, then add reverse links."""
        batch_similarities = self.vectors[nodes] @ self.vectors[nodes].T
        np.fill_diagonal(batch_similarities, -np.inf)
        batch_neighbours = _top_k(
            batch_similarities,
            min(MAX_NEIGHBOURS, len(nodes) - 1),
            np.tile(nodes, (len(nodes), 1)),
        )[1]
        links[nodes, :MAX_NEIGHBOURS] = self._diverse(
            nodes, np.hstack([candidates, batch_neighbours]), MAX_NEIGHBOURS
        )

        rows, slots = np.nonzero(links[nodes] != NO_NEIGHBOUR)
        sources = nodes[rows]
        targets = links[nodes[rows], slots]
        one_way = np.flatnonzero((links[targets] != sources[:, None]).all(axis=1))
        one_way = one_way[np.lexsort([slots[one_way], targets[one_way]])]
        unique_targets, group_starts, target_idx = np.unique(
            targets[one_way], return_index=True, return_inverse=True
        )
        slots = (
            (links[unique_targets] != NO_NEIGHBOUR).sum(axis=1)[target_idx]
            + np.arange(len(target_idx))
            - group_starts[target_idx]
        )
        max_degree = links.shape[1]
        extended_links = np.hstack(
            [
                links[unique_targets],
                np.full((len(unique_targets), MAX_NEIGHBOURS), NO_NEIGHBOUR),
            ]
        )
        in_bounds = slots < extended_links.shape[1]
        extended_links[target_idx[in_bounds], slots[in_bounds]] = sources[one_way][
            in_bounds
        ]
        needs_pruning = extended_links[:, max_degree] != NO_NEIGHBOUR
        links[unique_targets] = extended_links[:, :max_degree]
        links[unique_targets[needs_pruning]] = self._diverse(
            unique_targets[needs_pruning], extended_links[needs_pruning], max_degree
        )

    def _build(self) -> None:
        self.layers = [
            np.full((len(self.vectors), 2 * MAX_NEIGHBOURS), NO_NEIGHBOUR, np.int32)
        ]
        while len(self.layers[-1]) > MAX_NEIGHBOURS:
            self.layers.append(
                np.full(
                    (-(-len(self.layers[-1]) // MAX_NEIGHBOURS), MAX_NEIGHBOURS),
                    NO_NEIGHBOUR,
                    np.int32,
                )
            )
        n_inserted = 1
        for top_level in reversed(range(len(self.layers))):
            while n_inserted < len(self.layers[top_level]):
                nodes = np.arange(
                    n_inserted,
                    min(
                        n_inserted + min(n_inserted // 2 + 1, _BATCH_SIZE),
                        len(self.layers[top_level]),
                    ),
                )
                candidates = np.zeros((len(nodes), 1), np.int64)
                for level, links in reversed(list(enumerate(self.layers))):
                    candidates = self._search_layer(
                        links,
                        self.vectors[nodes],
                        candidates,
                        BUILD_BEAM_WIDTH if level <= top_level else 1,
                    )
                    if level <= top_level:
                        self._link(links, nodes, candidates)
                n_inserted += len(nodes)

    def nearest(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return each query's ``beam_width`` approximate nearest neighbours, nearest first.

        If ``beam_width`` is at least the graph size, all nodes are returned.
        """
        if beam_width >= len(self.vectors):
            return np.argsort(-(queries @ self.vectors.T), axis=1)
        candidates = np.zeros((len(queries), 1), np.int64)
        for level, links in reversed(list(enumerate(self.layers))):
            candidates = self._search_layer(
                links, queries, candidates, 1 if level else beam_width
            )
        return candidates

    def within(
        self,
        queries: np.ndarray,
        min_similarity: float,
        beam_width: int,
        query_nodes: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield distinct (query, node) index pairs scoring at least ``min_similarity``, in batches of bounded size.

        The range search starts from the beam search matches and the query's own node, if any, and follows links in both
        directions until no new matches are found. The beam width therefore does not limit the number of results.
        """
        queries = queries.astype(np.float32)
        for batch in bounded_slices(
            np.full(len(queries), len(self.vectors) // 8 + 8 * beam_width),
            _MAX_VALUES_PER_BATCH,
        ):
            seeds = self.nearest(queries[batch], beam_width)
            seeds = (
                seeds
                if query_nodes is None
                else np.column_stack([seeds, query_nodes[batch]])
            )
            for rows, nodes in self._spread(queries[batch], seeds, min_similarity):
                yield batch.start + rows, nodes

    def _spread(
        self, queries: np.ndarray, seeds: np.ndarray, min_similarity: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        n_nodes = len(self.vectors)
        # Encode each (query, node) pair as one integer: query * n_nodes + node.
        visited = np.zeros(len(queries) * n_nodes, bool)

        def find_new_matches(pairs: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
            unvisited = np.unique(pairs[~visited[pairs]])
            visited[unvisited] = True
            rows, nodes = np.divmod(unvisited, n_nodes)
            is_match = (
                dot_products(queries, rows, self.vectors, nodes) >= min_similarity
            )
            rows, nodes = rows[is_match], nodes[is_match]
            batches = bounded_slices(
                self._degrees[nodes] + 1, _MAX_VALUES_PER_BATCH // 2
            )
            return [(rows[batch], nodes[batch]) for batch in batches]

        frontier = find_new_matches(
            (seeds + n_nodes * np.arange(len(queries))[:, None])[seeds != NO_NEIGHBOUR]
        )
        while frontier:
            rows, nodes = frontier.pop()
            yield rows, nodes
            degrees = self._degrees[nodes]
            neighbours = self._adjacent[ranges(self._firsts[nodes], degrees)]
            frontier += find_new_matches(
                n_nodes * np.repeat(rows, degrees) + neighbours
            )
