"""Vectorized BK-trees for Hamming distance search, stored together in flat arrays.

A node's children are keyed by their distance to it. By the triangle inequality, everything within
``radius`` of a query at distance ``d`` from a node lies under the edges ``d - radius`` to
``d + radius`` (Burkhard and Keller, "Some approaches to best-match file searching", 1973).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from kerbstone.llm.arrays import expand_ranges

N_BITS = 64
MAX_FRONTIER = 100_000


def hamming(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def _edge_key(parents: np.ndarray, distances: np.ndarray) -> np.ndarray:
    return parents * (N_BITS + 1) + np.clip(distances, 0, N_BITS)


class BkTrees(NamedTuple):
    """One BK-tree for each of the sorted ``shards``, rooted at the matching node in ``roots``.

    Nodes are indices into ``values``. Each key in the sorted ``edges`` encodes a parent and a
    distance, and points to the node at the same index of ``children``.
    """

    values: np.ndarray
    shards: np.ndarray
    roots: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def grow(cls, shards: np.ndarray, values: np.ndarray) -> BkTrees:
        """Build one tree per shard from the 64-bit ``values``, level by level."""
        shard_ids, roots, tree_indices = np.unique(
            shards, return_index=True, return_inverse=True
        )
        nodes = np.arange(len(values))
        parents = roots[tree_indices]
        edges, children = [nodes[:0]], [nodes[:0]]
        while (is_pending := nodes != parents).any():
            nodes = nodes[is_pending]
            parents = parents[is_pending]
            keys = _edge_key(parents, hamming(values[nodes], values[parents]))
            unique_keys, first_indices, inverse = np.unique(
                keys, return_index=True, return_inverse=True
            )
            edges.append(unique_keys)
            children.append(nodes[first_indices])
            parents = children[-1][inverse]
        edges = np.concatenate(edges)
        children = np.concatenate(children)
        order = np.argsort(edges)
        return cls(values, shard_ids, roots, edges[order], children[order])

    def search(
        self, shards: np.ndarray, values: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, nodes) for same-shard matches within ``radius``."""
        queries = np.flatnonzero(np.isin(shards, self.shards))
        stack = [(queries, self.roots[np.searchsorted(self.shards, shards[queries])])]
        while stack:
            queries, nodes = stack.pop()
            distances = hamming(values[queries], self.values[nodes])
            yield queries[distances <= radius], nodes[distances <= radius]
            frontier_indices, edge_indices = expand_ranges(
                np.searchsorted(
                    self.edges, _edge_key(nodes, distances - radius), "left"
                ),
                np.searchsorted(
                    self.edges, _edge_key(nodes, distances + radius), "right"
                ),
            )
            for start in range(0, len(frontier_indices), MAX_FRONTIER):
                batch = slice(start, start + MAX_FRONTIER)
                stack.append(
                    (
                        queries[frontier_indices[batch]],
                        self.children[edge_indices[batch]],
                    )
                )
