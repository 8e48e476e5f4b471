"""Latent semantic analysis of text passages, using a distributed randomised SVD.

The matrix has one row per passage and one column per term. It holds L2-normalised TF-IDF weights
with binary term frequency, and is never materialised. Each task multiplies its own rows by a thin
matrix, and only those products are summed (Halko, Martinsson and Tropp, 2011). The data collected
to the driver scales with the vocabulary size, regardless of the corpus size.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from taktline.llm.batches import (
    WHITE_SPACE,
    Batches,
    HashedWords,
    expand_ranges,
    hash_words,
    slice_batches,
)

PASSAGE_WORDS = 32

# Number of hash slots for terms. Slot 0 is reserved for padding.
TERM_SLOTS = 2**20

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_FAN_IN = 16
_ROWS_IN_CACHE = 256
_PAIRS_IN_CACHE = 4096
_GROUP_SIZE = 8


def hash_terms(texts: pa.Array) -> HashedWords:
    """Lowercase the texts, split on whitespace and ASCII punctuation, and hash the words."""
    return hash_words(pc.utf8_lower(texts), _SEPARATORS)


def term_slots(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to its term slot."""
    return np.maximum((hashes // np.uint64(2**64 // TERM_SLOTS)).astype(np.int32), 1)


class Passages(NamedTuple):
    """Each passage's zero-padded distinct ``terms``, ``text`` index and ``start`` word offset."""

    terms: np.ndarray
    text: np.ndarray
    start: np.ndarray

    @classmethod
    def cut(cls, words: HashedWords) -> Passages:
        """Split each text into sliding-window passages with 50% overlap."""
        stride = PASSAGE_WORDS // 2
        word_counts = np.diff(words.bounds)
        last_start = np.maximum(word_counts - PASSAGE_WORDS, 0)
        text_idx, window_idx = expand_ranges(
            np.zeros_like(word_counts), -(-last_start // stride) + (word_counts > 0)
        )
        start = np.minimum(window_idx * stride, last_start[text_idx])
        slots = np.pad(term_slots(words.hashes), (0, PASSAGE_WORDS))
        terms = sliding_window_view(slots, PASSAGE_WORDS)[
            words.bounds[text_idx] + start
        ]
        terms *= np.arange(PASSAGE_WORDS) < word_counts[text_idx, None]
        terms.sort(axis=1)
        terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
        return cls(terms, text_idx, start)

    def frequencies(self) -> np.ndarray:
        """Count the passages containing each term. Slot 0 holds the total passage count."""
        counts = np.bincount(self.terms.ravel(), minlength=TERM_SLOTS)
        counts[0] = len(self.terms)
        return counts


class PassageMatrix(NamedTuple):
    """Sparse TF-IDF matrix, stored as column indices per row, column weights and row scales."""

    columns: np.ndarray
    weights: np.ndarray
    scales: np.ndarray

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply this matrix by ``dense``, which has one row per column of this matrix."""
        return _sum_rows(self.columns, dense * self.weights) * self.scales

    def transposed_times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply the transpose of this matrix by ``dense``, which has one row per passage."""
        num_rows = len(dense)
        entries = (self.columns.astype(np.int64) << 32 | np.arange(num_rows)[:, None])[
            self.columns > 0
        ]
        entries.sort()
        column_nnz = np.bincount(entries >> 32, minlength=len(self.weights))
        group_counts = -(-column_nnz // _GROUP_SIZE)
        first_group = np.cumsum(group_counts) - group_counts
        # Pack each column's row indices into fixed-size groups. Padding points to an all-zero row.
        row_indices = np.full(group_counts.sum() * _GROUP_SIZE, num_rows)
        row_indices[expand_ranges(first_group * _GROUP_SIZE, column_nnz)[1]] = (
            entries & (2**32 - 1)
        )
        padded = np.pad(dense * self.scales, ((0, 1), (0, 0)))
        group_sums = _sum_rows(row_indices.reshape(-1, _GROUP_SIZE), padded)
        product = np.zeros((len(column_nnz), dense.shape[1]), np.float32)
        product[column_nnz > 0] = np.add.reduceat(
            group_sums, first_group[column_nnz > 0]
        )
        return product * self.weights


def _sum_rows(row_indices: np.ndarray, dense: np.ndarray) -> np.ndarray:
    sums = np.empty((len(row_indices), dense.shape[1]), dense.dtype)
    for offset in range(0, len(row_indices), _ROWS_IN_CACHE):
        chunk = slice(offset, offset + _ROWS_IN_CACHE)
        dense.take(row_indices[chunk].T, axis=0).sum(axis=0, out=sums[chunk])
    return sums


def count_passage_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute ``Passages.frequencies`` over all ``texts`` in a single pass."""
    return _sum_over_passages(
        texts, Passages.frequencies, np.zeros(TERM_SLOTS, np.int64)
    )


class Vocabulary(NamedTuple):
    """Mappings from each slot to its ``idf`` and matrix ``column``, and from columns to slots.

    A term without a matrix column still contributes to the L2 norm of its passage.
    """

    idf: np.ndarray
    column: np.ndarray
    slots: np.ndarray

    @classmethod
    def fit(
        cls, corpus_counts: np.ndarray, queries: Passages, common_terms: int
    ) -> Vocabulary:
        """Fit IDF weights on the queries and ``corpus_counts`` from ``count_passage_frequencies``.

        Only query terms and the most frequent terms are assigned a matrix column.
        """
        counts = corpus_counts + queries.frequencies()
        idf = np.log((counts[0] + 1) / (counts + 0.5)).astype(np.float32)
        idf[0] = 0
        top_slots = np.argsort(-counts, kind="stable")[: common_terms + 1]
        slots = np.union1d(top_slots[counts[top_slots] > 0], queries.terms)
        column = np.zeros(TERM_SLOTS, np.int32)
        column[slots] = np.arange(len(slots))
        return cls(idf, column, slots)

    def weigh(self, passages: Passages) -> PassageMatrix:
        """Build the normalised TF-IDF matrix for the passages."""
        norms = np.linalg.norm(self.idf.take(passages.terms), axis=1, keepdims=True)
        columns = self.column.take(passages.terms)
        return PassageMatrix(columns, self.idf[self.slots, None], 1 / norms)

    def cosines(
        self, left: Passages, rows: np.ndarray, right: Passages, right_rows: np.ndarray
    ) -> np.ndarray:
        """Compute the exact TF-IDF cosine similarity for each pair of passages.

        Pair ``i`` is passage ``rows[i]`` of ``left`` and passage ``right_rows[i]`` of ``right``.
        """
        cosines = np.empty(len(rows), np.float32)
        for offset in range(0, len(rows), _PAIRS_IN_CACHE):
            chunk = slice(offset, offset + _PAIRS_IN_CACHE)
            pair_terms = left.terms[rows[chunk]], right.terms[right_rows[chunk]]
            merged = np.sort(np.hstack(pair_terms), axis=1)
            shared = merged[:, 1:] * (merged[:, 1:] == merged[:, :-1])
            dot, *squared_norms = (
                np.square(self.idf.take(t)).sum(axis=1) for t in (shared, *pair_terms)
            )
            cosines[chunk] = dot / np.sqrt(np.multiply(*squared_norms))
        return cosines


def randomised_svd(
    texts: DataFrame,
    queries: Passages,
    vocabulary: Vocabulary,
    rank: int,
    power_iterations: int = 0,
    oversampling: int = 8,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading right singular vectors, as columns, and their singular values.

    The matrix contains all passages from ``texts`` and ``queries``. Each set is scaled to a total
    weight of one so that a large corpus does not dominate the latent space. Requires one pass
    over ``texts``, plus one per power iteration.
    """
    query_matrix = vocabulary.weigh(queries)

    def multiply_covariance(dense: np.ndarray) -> np.ndarray:
        dense = dense.astype(np.float32)

        def compute_partial_product(passages: Passages) -> np.ndarray:
            matrix = vocabulary.weigh(passages)
            partial = matrix.transposed_times(matrix.times(dense))
            partial[0] = len(passages.terms)
            return partial

        # The padding row is otherwise zero, so it is reused to store the passage count.
        corpus_product = _sum_over_passages(
            texts, compute_partial_product, np.zeros_like(dense)
        )
        corpus_product, corpus_product[0] = (
            corpus_product / max(corpus_product[0, 0], 1),
            0,
        )
        query_product = query_matrix.transposed_times(query_matrix.times(dense)) / len(
            queries.terms
        )
        return (corpus_product + query_product).astype(np.float64)

    sketch = np.random.default_rng(seed).normal(
        size=(len(vocabulary.slots), rank + oversampling)
    )
    for _ in range(power_iterations + 1):
        basis = np.linalg.qr(sketch).Q
        sketch = multiply_covariance(basis)
    # Given A @ basis = Q @ R, the projection A.T @ Q is sketch @ inv(R), and R.T @ R is basis.T @ sketch.
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_significant = eigenvalues > eigenvalues[-1] * 1e-5
    projection = (
        sketch @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    vectors, values, _ = np.linalg.svd(projection, full_matrices=False)
    return vectors[:, :rank].astype(np.float32), values[:rank]


def _sum_over_passages(
    texts: DataFrame, measure: Callable[[Passages], np.ndarray], start: np.ndarray
) -> np.ndarray:
    """Sum ``measure`` over all passages using tree aggregation, and add ``start``."""
    dtype, shape = start.dtype, start.shape

    def sum_and_serialise(arrays) -> Batches:
        acc = np.zeros(shape, dtype)
        for array in arrays:
            acc += array
        if acc.any():
            yield pa.record_batch({"part": [acc.tobytes()]})

    def aggregate_partition(batches: Batches) -> Batches:
        slices = slice_batches(batches, 2**21)
        return sum_and_serialise(
            measure(Passages.cut(hash_terms(batch["text"]))) for batch in slices
        )

    def deserialise(buffer) -> np.ndarray:
        return np.frombuffer(buffer, dtype).reshape(shape)

    def merge_partial_sums(batches: Batches) -> Batches:
        return sum_and_serialise(
            deserialise(part.as_buffer()) for batch in batches for part in batch["part"]
        )

    partial_sums = texts.select("text").mapInArrow(aggregate_partition, "part binary")
    num_partitions = partial_sums.rdd.getNumPartitions()
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        partial_sums = partial_sums.repartition(num_partitions).mapInArrow(
            merge_partial_sums, "part binary"
        )
    return sum((deserialise(row.part) for row in partial_sums.collect()), start)
