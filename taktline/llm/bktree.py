"""Burkhard-Keller trees (BK-trees) over 64-bit fingerprints, stored in flat arrays.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, if a query
is at distance ``d`` from the node, every descendant within radius ``r`` of the query is under edges
``d - r`` to ``d + r``. All trees in a forest are built and searched together, one level at a time.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from taktline.llm.batches import expand_ranges

_NUM_DISTANCES = 65


class BKForest(NamedTuple):
    """Named BK-trees. ``edges[i]`` is ``parent * 65 + distance`` and leads to ``children[i]``."""

    names: np.ndarray
    roots: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, tree_names: np.ndarray, fingerprints: np.ndarray) -> BKForest:
        """Build a forest, inserting ``fingerprints[i]`` into the tree ``tree_names[i]``."""
        names, roots, tree_idx = np.unique(
            tree_names, return_index=True, return_inverse=True
        )
        pending = np.arange(len(tree_names))
        nodes = roots[tree_idx]
        edges, children = [pending[:0]], [pending[:0]]
        while (is_pending := pending != nodes).any():
            pending = pending[is_pending]
            nodes = nodes[is_pending]
            keys = nodes * _NUM_DISTANCES + hamming_distance(
                fingerprints[pending], fingerprints[nodes]
            )
            new_edges, first_idx, edge_idx = np.unique(
                keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(pending[first_idx])
            nodes = pending[first_idx][edge_idx]
        edges = np.concatenate(edges)
        children = np.concatenate(children)
        order = np.argsort(edges)
        return cls(names, roots, fingerprints, edges[order], children[order])

    def search(
        self, tree_names: np.ndarray, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each query's tree, yielding ``(queries, matches)`` within ``radius`` per level."""
        nodes = self.roots[np.searchsorted(self.names, tree_names)]
        while queries.size:
            distance = hamming_distance(queries, self.fingerprints[nodes])
            is_match = distance <= radius
            yield queries[is_match], self.fingerprints[nodes[is_match]]
            min_key = nodes * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            max_key = nodes * _NUM_DISTANCES + np.minimum(
                distance + radius, _NUM_DISTANCES - 1
            )
            starts = np.searchsorted(self.edges, min_key)
            query_idx, edge_idx = expand_ranges(
                starts, np.searchsorted(self.edges, max_key + 1) - starts
            )
            queries = queries[query_idx]
            nodes = self.children[edge_idx]

    def to_bytes(self) -> bytes:
        """Serialize the forest for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> BKForest:
        """Deserialize a forest produced by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits in each pair of elements."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
