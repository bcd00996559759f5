"""A forest of BK-trees over 64-bit fingerprints, stored in flat arrays and built and searched level by level."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_NUM_DISTANCES = 65
_VISITS_PER_STEP = 1 << 16


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKForest(NamedTuple):
    """BK-trees in which a node has at most one child per Hamming distance, whose whole subtree is at that distance.

    Nodes are indices into `prints`. `trees` holds the sorted tree ids and `roots` their root nodes. `edges` holds
    the sorted edge keys (parent * 65 + distance) and `children` the corresponding child nodes.
    """

    prints: np.ndarray
    trees: np.ndarray
    roots: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def grow(cls, fingerprints: np.ndarray, tree_ids: np.ndarray) -> BKForest:
        """Build a forest by inserting each fingerprint into the tree given by its tree id."""
        trees, roots, tree_indices = np.unique(
            tree_ids, return_index=True, return_inverse=True
        )
        pending = np.arange(len(fingerprints))
        parents = roots[tree_indices]
        edges = [np.empty(0, np.int64)]
        children = [np.empty(0, np.int64)]
        while (is_pending := pending != parents).any():
            pending = pending[is_pending]
            parents = parents[is_pending]
            edge_keys = parents * _NUM_DISTANCES + hamming(
                fingerprints[pending], fingerprints[parents]
            )
            new_edges, first_indices, edge_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(pending[first_indices])
            parents = pending[first_indices][edge_indices]
        order = np.argsort(np.concatenate(edges))
        return cls(
            fingerprints,
            trees,
            roots,
            np.concatenate(edges)[order],
            np.concatenate(children)[order],
        )

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each query's tree and yield all matches within `radius` as bounded batches of (query indices, nodes).

        By the triangle inequality, only edges from d - radius to d + radius need following from a node at distance d.
        """
        query_indices = np.flatnonzero(np.isin(tree_ids, self.trees))
        stack = [
            (
                query_indices,
                self.roots[np.searchsorted(self.trees, tree_ids[query_indices])],
            )
        ]
        while stack:
            query_indices, nodes = stack.pop()
            if len(query_indices) > _VISITS_PER_STEP:
                stack += zip(np.array_split(query_indices, 2), np.array_split(nodes, 2))
                continue
            distances = hamming(queries[query_indices], self.prints[nodes])
            if (is_match := distances <= radius).any():
                yield query_indices[is_match], nodes[is_match]
            starts = np.searchsorted(
                self.edges, nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            )
            ends = np.searchsorted(
                self.edges,
                nodes * _NUM_DISTANCES
                + np.minimum(distances + radius + 1, _NUM_DISTANCES),
            )
            counts = ends - starts
            if total := counts.sum():
                edge_indices = np.arange(total) + np.repeat(
                    ends - np.cumsum(counts), counts
                )
                stack.append(
                    (np.repeat(query_indices, counts), self.children[edge_indices])
                )
