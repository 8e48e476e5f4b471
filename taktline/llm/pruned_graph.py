"""A robust-pruned directed graph over one shard's vectors, based on Subramanya et al. (2019).

Nodes are inserted in batches. A greedy search of the partial graph finds each node's candidate
neighbours. Candidates are visited nearest first, and one is pruned if an already selected neighbour
is much closer to it, which keeps edge directions diverse. Reverse edges are also added, subject to
the same pruning.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

NO_NODE = -1

_NUM_ENTRY_POINTS = 64
_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4


class GraphConfig(NamedTuple):
    """Graph settings: each node keeps up to ``degree`` edges out of ``proposals`` candidates.

    A candidate is pruned if a selected neighbour is ``relaxation`` times closer to it than the
    node is.
    """

    degree: int = 40
    proposals: int = 64
    relaxation: float = 1.2


class Graph(NamedTuple):
    """Node vectors, adjacency lists (``edges``) padded with ``NO_NODE``, and search entry points."""

    vectors: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Run a beam search for the nodes with the largest inner product with each query.

        Results are sorted best first and padded with ``NO_NODE``. All queries advance in lockstep,
        and a query finishes once every node in its beam has been expanded.
        """
        # The last column is a sentinel for NO_NODE.
        visited = np.zeros((len(queries), len(self.vectors) + 1), bool)
        visited[:, [*self.entries, NO_NODE]] = True
        beam = np.full((len(queries), beam_width), NO_NODE)
        scores = np.full(beam.shape, -np.inf, queries.dtype)
        unexpanded = np.zeros(beam.shape, bool)

        active = np.arange(len(queries))
        candidates = np.broadcast_to(self.entries, (len(queries), len(self.entries)))
        candidate_scores = queries @ self.vectors[self.entries].T
        while True:
            merged_scores = np.hstack([scores[active], candidate_scores])
            top_idx = (
                np.arange(len(active))[:, None],
                np.argsort(-merged_scores, axis=1)[:, :beam_width],
            )
            scores[active] = merged_scores[top_idx]
            beam[active] = np.hstack([beam[active], candidates])[top_idx]
            unexpanded[active] = np.hstack([unexpanded[active], candidates != NO_NODE])[
                top_idx
            ]
            if not (active := np.flatnonzero(unexpanded.any(axis=1))).size:
                return beam
            expansions = (
                self._expand(beam, unexpanded, visited, active)
                for _ in range(_EXPANSIONS_PER_STEP)
            )
            candidates = _compact_rows(np.hstack(list(expansions)))
            candidate_scores = (self.vectors[candidates] @ queries[active, :, None])[
                ..., 0
            ]
            candidate_scores[candidates == NO_NODE] = -np.inf

    def _expand(
        self,
        beam: np.ndarray,
        unexpanded: np.ndarray,
        visited: np.ndarray,
        active: np.ndarray,
    ) -> np.ndarray:
        """Mark and return the unvisited neighbours of each active query's best unexpanded node."""
        beam_idx = unexpanded[active].argmax(axis=1)
        unexpanded[active, beam_idx] = False
        neighbour_idx = active[:, None], self.edges[beam[active, beam_idx]]
        unvisited = np.where(visited[neighbour_idx], NO_NODE, neighbour_idx[1])
        visited[neighbour_idx] = True
        return unvisited


def build_graph(vectors: np.ndarray, config: GraphConfig) -> Graph:
    """Build a graph over distinct, non-zero vectors in which every node is reachable.

    Distances are computed between points that combine a vector's direction with the log of its
    norm. Inner product search converges on high-norm vectors, which would otherwise be too far
    apart to be linked to each other.
    """
    norms = np.hypot.reduce(vectors, axis=1, initial=0)
    points = np.column_stack([vectors / norms[:, None], np.log(norms)])
    points = (points - points.mean(axis=0)).astype(np.float32)
    # Add a dimension to both sides so that maximising the inner product minimises the distance.
    index_points = np.column_stack([points, -np.square(points).sum(axis=1) / 2])
    query_points = np.column_stack([points, np.ones(len(points), np.float32)])

    order = np.random.default_rng(0).permutation(len(points))
    # Reserve spare slots for reverse edges, so that nodes need pruning less often.
    edges = np.full((len(points), config.degree * 3 // 2), NO_NODE, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        batch = order[
            num_inserted : num_inserted + min(num_inserted // 4 + 1, _BATCH_SIZE)
        ]
        partial_graph = Graph(
            index_points, edges, order[: min(num_inserted, _NUM_ENTRY_POINTS)]
        )
        neighbours = robust_prune(
            points,
            batch,
            partial_graph.search(query_points[batch], config.proposals),
            config,
        )
        edges[batch, : neighbours.shape[1]] = neighbours
        _add_reverse_edges(points, edges, batch, config)
        num_inserted += len(batch)

    overfull = np.flatnonzero((edges[:, config.degree :] != NO_NODE).any(axis=1))
    _prune_edges(points, edges, overfull, edges[overfull], config)
    edges = edges[:, : config.degree]
    high_norm_nodes = np.argsort(norms)[-_NUM_ENTRY_POINTS:]
    return Graph(
        vectors,
        edges,
        _add_unreachable_entries(
            edges, np.union1d(order[:_NUM_ENTRY_POINTS], high_norm_nodes)
        ),
    )


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select each node's neighbours from its ``candidates``.

    Candidates that pass without relaxation are selected first, so a dense cluster cannot take all
    of a node's edges.
    """
    offsets = vectors[candidates] - vectors[nodes, None]
    sq_dists = np.where(
        candidates == NO_NODE, np.inf, np.einsum("ijk,ijk->ij", offsets, offsets)
    )
    nearest_first = np.arange(len(nodes))[:, None], np.argsort(sq_dists, axis=1)
    candidates = candidates[nearest_first]
    offsets = offsets[nearest_first]
    sq_dists = sq_dists[nearest_first]
    pairwise_sq_dists = (
        sq_dists[:, :, None]
        + sq_dists[:, None, :]
        - 2 * (offsets @ offsets.transpose(0, 2, 1))
    )

    selected = np.zeros(candidates.shape, bool)
    free_slots = np.full(len(nodes), config.degree)
    for relaxation in (1, config.relaxation):
        occluded_by = relaxation**2 * pairwise_sq_dists <= sq_dists[:, :, None]
        is_eligible = ~selected & (candidates != NO_NODE)
        for rank in range(candidates.shape[1]):
            is_occluded = (selected[:, :rank] & occluded_by[:, rank, :rank]).any(axis=1)
            accepted = is_eligible[:, rank] & ~is_occluded & (free_slots > 0)
            selected[:, rank] |= accepted
            free_slots -= accepted
    return _compact_rows(np.where(selected, candidates, NO_NODE))


def _add_reverse_edges(
    vectors: np.ndarray, edges: np.ndarray, batch: np.ndarray, config: GraphConfig
) -> None:
    """Add reverse edges for the batch, and prune nodes whose adjacency lists overflow."""
    source_idx, slot = np.nonzero(edges[batch] != NO_NODE)
    edge_targets = edges[batch[source_idx], slot]
    order = np.argsort(edge_targets, kind="stable")
    targets, group_starts, row = np.unique(
        edge_targets[order], return_index=True, return_inverse=True
    )
    column = np.arange(len(order)) - group_starts[row]
    incoming = np.full((len(targets), column.max() + 1), NO_NODE, np.int32)
    incoming[row, column] = batch[source_idx[order]]

    num_slots = edges.shape[1]
    merged_edges = _compact_rows(np.hstack([edges[targets], incoming]))
    edges[targets, : merged_edges.shape[1]] = merged_edges[:, :num_slots]
    is_overfull = (merged_edges[:, num_slots:] != NO_NODE).any(axis=1)
    _prune_edges(
        vectors, edges, targets[is_overfull], merged_edges[is_overfull], config
    )


def _prune_edges(
    vectors: np.ndarray,
    edges: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    config: GraphConfig,
) -> None:
    edges[nodes] = NO_NODE
    for start in range(0, len(nodes), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        neighbours = robust_prune(
            vectors, nodes[batch], _compact_rows(candidates[batch]), config
        )
        edges[nodes[batch], : neighbours.shape[1]] = neighbours


def _compact_rows(nodes: np.ndarray) -> np.ndarray:
    """Move each row's nodes to the front and drop the columns that contain only padding."""
    descending = np.sort(nodes, axis=1)[:, ::-1]
    return descending[:, : np.count_nonzero((descending != NO_NODE).any(axis=0))]


def _add_unreachable_entries(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    """Return the entry points plus every node that is unreachable from them."""
    visited = np.zeros(len(edges), bool)
    frontier = entry_points
    while len(frontier):
        visited[frontier] = True
        neighbours = np.unique(edges[frontier])
        frontier = neighbours[(neighbours != NO_NODE) & ~visited[neighbours]]
    return np.append(entry_points, np.flatnonzero(~visited))
