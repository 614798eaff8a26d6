"""Vectorised construction and search of Burkhard-Keller trees (BK-trees) over 64-bit values by Hamming distance."""

from __future__ import annotations

import numpy as np

from obslake.llm.batches import positions_in_groups

# Entry `d` is the bitmask that selects the edges for distances 1 to `d`.
_DISTANCE_MASKS = np.array([2**distance - 1 for distance in range(65)], np.uint64)


class BKForest:
    """BK-trees stored contiguously in flat arrays, each in breadth-first order, with node counts in `sizes`.

    Each node holds one of `values` and has at most one child per distance: bit `d - 1` of its `edges` bitmask is set
    if it has a child at distance `d`. Every value in that child's subtree is at distance `d` from the node.
    """

    def __init__(
        self, values: np.ndarray, edges: np.ndarray, sizes: np.ndarray
    ) -> None:
        self.values = values
        self.edges = edges
        self.sizes = sizes
        self._roots = np.cumsum(sizes) - sizes
        child_counts = np.bitwise_count(edges).astype(np.int64)
        self._first_child = (
            np.cumsum(child_counts)
            - child_counts
            + np.repeat(np.arange(len(sizes)) + 1, sizes)
        )

    @classmethod
    def build(cls, values: np.ndarray, sizes: np.ndarray) -> BKForest:
        """Build one tree per consecutive group of `values`, level by level. Values must be unique within a group."""
        tree_ids = np.repeat(np.arange(len(sizes)), sizes)
        roots = np.cumsum(sizes) - sizes
        edges = np.zeros(len(values), np.uint64)
        levels = [roots]
        pending = np.delete(np.arange(len(values)), roots)
        parents = roots[tree_ids[pending]]
        ranks = tree_ids[pending]
        while len(pending):
            distances = np.bitwise_count(values[pending] ^ values[parents])
            _, first_indices, ranks = np.unique(
                ranks * 65 + distances, return_index=True, return_inverse=True
            )
            np.bitwise_or.at(
                edges,
                parents[first_indices],
                np.uint64(1) << (distances[first_indices] - 1),
            )
            levels.append(pending[first_indices])
            ranks = np.delete(ranks, first_indices)
            pending = np.delete(pending, first_indices)
            parents = levels[-1][ranks]
        level_order = np.concatenate(levels)
        order = level_order[np.argsort(tree_ids[level_order], kind="stable")]
        return cls(values[order], edges[order], sizes)

    def within(
        self, radius: int, queries: np.ndarray, tree_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each query with every value in its tree within Hamming distance `radius`.

        By the triangle inequality, a query at distance `d` from a node only needs to follow the edges from
        `d - radius` to `d + radius`.
        """
        nodes = self._roots[tree_ids]
        matches = [(queries[:0], queries[:0])]
        while len(nodes):
            distances = np.bitwise_count(queries ^ self.values[nodes]).astype(np.int64)
            is_match = distances <= radius
            matches.append((queries[is_match], self.values[nodes[is_match]]))
            edges = self.edges[nodes]
            num_skipped = np.bitwise_count(
                edges & _DISTANCE_MASKS[(distances - radius - 1).clip(min=0)]
            )
            num_to_visit = (
                np.bitwise_count(
                    edges & _DISTANCE_MASKS[(distances + radius).clip(max=64)]
                )
                - num_skipped
            ).astype(np.int64)
            nodes = np.repeat(
                self._first_child[nodes] + num_skipped, num_to_visit
            ) + positions_in_groups(num_to_visit)
            queries = np.repeat(queries, num_to_visit)
        matched_queries, matched_values = zip(*matches, strict=True)
        return np.concatenate(matched_queries), np.concatenate(matched_values)
