"""Mine hard negatives: rows with a different label that score close to an anchor's positives.

Vectors are quantized to integers, so scores are exact and reproducible across machines. Each anchor
block is paired with each candidate partition and scored tile by tile with Strassen multiplication.
The first pass keeps a top-k heap of positives per anchor. Each positive then defines a score range,
and the second pass keeps a heap per range. Heaps are merged across tiles, then across tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, collect_list, floor, struct

from taktline.llm.strassen import inner_products
from taktline.llm.vectors import (
    PartitionedVectors,
    top_k_by_score,
    partition_vectors,
    to_padded_matrices,
    map_partition_pairs,
    select_valid_vectors,
)
from taktline.workspace import materialize

BLOCK_ANCHORS = 4096
PART_CANDIDATES = 8192

TILE_ANCHORS = 256
TILE_CANDIDATES = 2048

_NO_SCORE = np.iinfo(np.int64).min


class MiningConfig(NamedTuple):
    """Mining settings: up to ``positives`` per anchor and up to ``negatives`` per positive.

    A negative must score between ``least_percent`` and ``most_percent`` of its positive's score.
    Lower-scoring rows give little training signal, and higher-scoring ones are often mislabelled.
    Each vector component ``x`` is quantized to ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (anchor, positive, negative) triplets with both scores and the negative's ``rank``.

    ``is_anchor`` is a predicate on ``vec_id`` and the integer ``label``. Positives are the
    top-scoring other rows with the anchor's label. Negatives are the top-scoring rows with a
    different label within a positive's score range. Ties go to the smaller id. A positive with an
    empty range, such as one with a score below zero, produces no rows. Empty input returns no rows.

    See ``vectors`` for which rows are valid; unlabelled rows are also excluded. Vectors with norms
    large enough that a score could overflow 64 bits raise an error and need a smaller scale.
    """
    candidates = partition_vectors(
        select_valid_vectors(embeddings, "label"), PART_CANDIDATES
    )
    anchors = partition_vectors(candidates.rows.where(is_anchor), BLOCK_ANCHORS)
    score_bounds = _compute_score_bounds(
        _find_positives(anchors, candidates, config), config
    )
    anchors = anchors._replace(
        rows=materialize(anchors.rows.join(score_bounds.hint("merge"), "vec_id"))
    )
    return _find_negatives(anchors, candidates, config).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


class TopKHeaps:
    """One min-heap per row of ``keys``, holding the top ``size`` candidates seen so far."""

    def __init__(self, keys: pa.Table, size: int) -> None:
        self._keys, self._size = keys, size
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in range(len(keys))]

    def merge(
        self,
        key_indices: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Merge the ``scores`` selected by ``mask``. Rows are keys; columns are ascending ids."""
        scores = np.where(mask, scores, _NO_SCORE)
        rows = np.arange(len(key_indices))
        for _ in range(self._size):
            best_columns = scores.argmax(axis=1)
            best_scores = scores[rows, best_columns]
            scores[rows, best_columns] = _NO_SCORE
            hits = (
                values[best_scores != _NO_SCORE].tolist()
                for values in (key_indices, best_scores, ids[best_columns])
            )
            for key_idx, score, vec_id in zip(*hits):
                heap = self._heaps[key_idx]
                push = heapq.heappush if len(heap) < self._size else heapq.heappushpop
                push(heap, (score, -vec_id))

    def rows(self) -> pa.Table:
        """Return one row per heap entry, with its key columns, ``score`` and ``vec_id``."""
        entries = np.array([entry for heap in self._heaps for entry in heap], np.int64)
        scores, negated_ids = entries.reshape(-1, 2).T
        sizes = np.array([len(heap) for heap in self._heaps], np.int64)
        keys = self._keys.take(np.repeat(np.arange(len(sizes)), sizes))
        return keys.append_column("score", [scores]).append_column(
            "vec_id", [-negated_ids]
        )


def _find_positives(
    anchors: PartitionedVectors, candidates: PartitionedVectors, config: MiningConfig
) -> DataFrame:
    def score_partition(block: pa.Table, part: pa.Table) -> pa.Table:
        part = part.sort_by("vec_id")
        anchor_vectors, candidate_vectors = _to_int_arrays(block, part, config.scale)
        anchor_ids = block["vec_id"].to_numpy()
        ids = part["vec_id"].to_numpy()
        anchor_labels = block["label"].to_numpy()
        labels = part["label"].to_numpy()
        heaps = TopKHeaps(pa.table({"anchor_id": anchor_ids}), config.positives)
        for label in np.intersect1d(anchor_labels, labels):
            label_indices = np.flatnonzero(anchor_labels == label), np.flatnonzero(
                labels == label
            )
            for rows, columns in _iter_tiles(*label_indices):
                scores = inner_products(
                    anchor_vectors[rows], candidate_vectors[columns]
                )
                heaps.merge(
                    rows, ids[columns], scores, anchor_ids[rows, None] != ids[columns]
                )
        return heaps.rows()

    scored = map_partition_pairs(
        anchors, candidates, score_partition, "anchor_id long, score long, vec_id long"
    )
    return top_k_by_score(scored, ["anchor_id"], config.positives)


def _compute_score_bounds(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Collect each anchor's positives with the ``low`` and ``high`` score bounds for negatives."""
    one_percent = col("score").cast("decimal(19, 0)") / 100
    bounds = struct(
        col("vec_id").alias("positive_id"),
        col("score").alias("positive_score"),
        ceil(one_percent * config.least_percent).cast("long").alias("low"),
        floor(one_percent * config.most_percent).cast("long").alias("high"),
    )
    by_anchor = positives.groupBy(col("anchor_id").alias("vec_id"))
    return by_anchor.agg(collect_list(bounds).alias("windows"))


def _find_negatives(
    anchors: PartitionedVectors, candidates: PartitionedVectors, config: MiningConfig
) -> DataFrame:
    def score_partition(block: pa.Table, part: pa.Table) -> pa.Table:
        part = part.sort_by("vec_id")
        anchor_vectors, candidate_vectors = _to_int_arrays(block, part, config.scale)
        ids = part["vec_id"].to_numpy()
        labels = part["label"].to_numpy()
        bounds = block["windows"].combine_chunks()
        anchor_idx = bounds.value_parent_indices().to_numpy()
        *positive_fields, low, high = (
            field.to_numpy() for field in bounds.flatten().flatten()
        )
        keys = [block["vec_id"].take(anchor_idx), *positive_fields]
        keys = pa.table(keys, names=["anchor_id", "positive_id", "positive_score"])
        heaps = TopKHeaps(keys, config.negatives)
        anchor_labels = block["label"].to_numpy()[anchor_idx]
        for rows, columns in _iter_tiles(np.arange(len(block)), np.arange(len(part))):
            key_idx = np.arange(*np.searchsorted(anchor_idx, [rows[0], rows[-1] + 1]))
            scores = inner_products(anchor_vectors[rows], candidate_vectors[columns])[
                anchor_idx[key_idx] - rows[0]
            ]
            in_range = (low[key_idx, None] <= scores) & (scores <= high[key_idx, None])
            label_differs = anchor_labels[key_idx, None] != labels[columns]
            heaps.merge(key_idx, ids[columns], scores, in_range & label_differs)
        return heaps.rows()

    schema = (
        "anchor_id long, positive_id long, positive_score long, score long, vec_id long"
    )
    scored = map_partition_pairs(anchors, candidates, score_partition, schema)
    return top_k_by_score(scored, ["anchor_id", "positive_id"], config.negatives)


def _to_int_arrays(block: pa.Table, part: pa.Table, scale: int) -> list[np.ndarray]:
    matrices = [np.floor(scale * matrix) for matrix in to_padded_matrices(block, part)]
    if (
        np.prod([np.linalg.norm(matrix, axis=1).max(initial=1) for matrix in matrices])
        >= 2**63
    ):
        raise OverflowError(
            f"scores of these vectors might not fit 64 bits at scale {scale}"
        )
    return [matrix.astype(np.int64) for matrix in matrices]


def _iter_tiles(
    rows: np.ndarray, columns: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    axes = (rows, TILE_ANCHORS), (columns, TILE_CANDIDATES)
    return product(
        *(
            np.array_split(indices, -(-len(indices) // max_size))
            for indices, max_size in axes
        )
    )
