"""Generate and verify MinHash compact windows, following Peng, Wang and Deng (2023).

Each shingle of a text is assigned a random hash. In the Cartesian tree of those hashes, a node is
the minimum of its subtree's range, so all subsequences in that range that include the node share a
min-hash and can be represented by one compact window. Only nodes whose range fits a full passage
are needed, a fraction of about ``2 / span``. These are the sliding-window minima, so they can be
found without building the lower levels of the tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from taktline.llm.batches import HashedWords, expand_ranges, mix64

_POSITION_MASK = np.uint64(2**32 - 1)


def hash_shingles(words: HashedWords, shingle_words: int) -> HashedWords:
    """Hash each text's shingles, returning them in the same layout as ``words``."""
    sizes = np.maximum(np.diff(words.bounds) - shingle_words + 1, 0)
    hashes = words.hashes
    for offset in range(1, shingle_words):
        hashes = mix64(hashes[:-1]) + words.hashes[offset:]
    _, starts = expand_ranges(words.bounds[:-1], sizes)
    return HashedWords(mix64(hashes[starts]), np.cumsum([0, *sizes]))


class CompactWindows(NamedTuple):
    """Ranges of passages in a ``text``, starting at ``first`` to ``last``, that share a min-hash.

    ``min_hash`` comes from the shingle at ``centre``, whose subtree extends to the end of the last
    passage.
    """

    min_hash: np.ndarray
    text: np.ndarray
    centre: np.ndarray
    first: np.ndarray
    last: np.ndarray


def build_compact_windows(
    shingles: HashedWords, span: int, hashes: int, band_size: int = 1
) -> Iterator[CompactWindows]:
    """For each hash function, yield the windows covering all passages of ``span`` shingles.

    Among equal shingles, the leftmost is the ancestor, and a chain of equal nodes forms one window.
    A compound hash function combines ``band_size`` min-hashes, each with its own tree. Its windows
    are the ranges over which all of them are constant, and use the centre of the last one.
    """
    text_idx, starts = _enumerate_passages(shingles, span)
    if not len(starts):
        return
    is_text_start = np.diff(text_idx, prepend=-1) != 0
    positions = np.arange(len(shingles.hashes), dtype=np.uint64)
    seed_ids = np.arange(1, hashes * band_size + 1, dtype=np.uint64) + np.uint64(
        (band_size - 1) << 32
    )
    for seeds in mix64(seed_ids).reshape(hashes, band_size):
        min_hash = np.zeros(len(starts), np.int64)
        for seed in seeds:
            values = mix64(shingles.hashes ^ seed)
            minima = _sliding_minimum(values & ~_POSITION_MASK | positions, span)
            centre = (minima[starts] & _POSITION_MASK).view(np.int64)
            min_hash += values[centre].view(np.int64)
        first_idx = np.flatnonzero(is_text_start | (min_hash != np.roll(min_hash, 1)))
        last_idx = np.append(first_idx[1:], len(starts)) - 1
        offset = shingles.bounds[text_idx[first_idx]]
        window_positions = (centre[first_idx], starts[first_idx], starts[last_idx])
        yield CompactWindows(
            min_hash[first_idx],
            text_idx[first_idx],
            *((p - offset).astype(np.int32) for p in window_positions),
        )


def build_passage_windows(shingles: HashedWords, span: int) -> CompactWindows:
    """Build one window per passage, keyed by a hash of all its shingles."""
    text_idx, starts = _enumerate_passages(shingles, span)
    prefix_sums = np.cumsum(np.append(np.uint64(0), mix64(shingles.hashes)))
    offsets = (starts - shingles.bounds[text_idx]).astype(np.int32)
    return CompactWindows(
        (prefix_sums[starts + span] - prefix_sums[starts]).view(np.int64),
        text_idx,
        offsets,
        offsets,
        offsets,
    )


def _enumerate_passages(
    shingles: HashedWords, span: int
) -> tuple[np.ndarray, np.ndarray]:
    return expand_ranges(
        shingles.bounds[:-1], np.maximum(np.diff(shingles.bounds) - span + 1, 0)
    )


def _sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    width = 1
    while step := min(width, span - width):
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


class SimilarRun(NamedTuple):
    """A run of similar passages from ``first`` to ``last``, with its outermost shared shingles."""

    first: int
    last: int
    first_shared: int
    last_shared: int
    similarity: float


def find_similar_runs(
    left: np.ndarray, right: np.ndarray, span: int, least: float
) -> Iterator[SimilarRun]:
    """Yield runs of aligned passages in two shingle arrays with Jaccard similarity >= ``least``."""
    size = min(len(left), len(right))
    if size < span:
        return
    pairs = np.column_stack([left[:size], right[:size]])
    left_count, right_count, union_count = (
        _count_distinct_shingles(part, span)
        for part in (pairs[:, :1], pairs[:, 1:], pairs)
    )
    jaccard = (left_count + right_count - union_count) / union_count
    boundaries = np.flatnonzero(np.diff(jaccard >= least, prepend=False, append=False))
    for start, stop in boundaries.reshape(-1, 2).tolist():
        run_slice = slice(start, stop + span - 1)
        shared = start + np.flatnonzero(_isin_sorted(left[run_slice], right[run_slice]))
        yield SimilarRun(
            start, stop - 1, shared[0], shared[-1], jaccard[start:stop].max()
        )


def find_equal_runs(
    left: np.ndarray, right: np.ndarray, span: int
) -> list[tuple[int, int]]:
    """Return the first and last passage offsets of each run where two shingle arrays are equal."""
    size = min(len(left), len(right))
    mismatches = [-1, *np.flatnonzero(left[:size] != right[:size]).tolist(), size]
    return [
        (low + 1, high - span)
        for low, high in pairwise(mismatches)
        if high - low > span
    ]


def _isin_sorted(values: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    candidates = np.sort(candidates)
    return candidates.take(candidates.searchsorted(values), mode="clip") == values


def _count_distinct_shingles(shingles: np.ndarray, span: int) -> np.ndarray:
    """Count the distinct 32-bit shingles in each sliding window of ``span`` rows.

    Starts from the maximum count and subtracts one for each shingle whose next occurrence falls in
    the same window.
    """
    size, width = shingles.shape
    keys = (shingles.astype(np.int64) << 31 | np.arange(size)[:, None]).ravel()
    keys.sort()
    gaps = keys[1:] - keys[:-1]
    if not len(duplicate_idx := np.flatnonzero(gaps < span)):
        return np.full(size - span + 1, span * width)
    positions = keys[duplicate_idx] & (2**31 - 1)
    duplicates_added = np.bincount(
        np.maximum(positions + gaps[duplicate_idx] - span + 1, 0), minlength=size + 1
    )
    duplicates_removed = np.bincount(positions + 1, minlength=size + 1)
    return (
        span * width
        - np.cumsum(duplicates_added - duplicates_removed)[: size - span + 1]
    )


def departures(
    left: np.ndarray, right: np.ndarray, span: int, reach: int
) -> list[tuple[int, int, int]]:
    """Find the positions where ``left`` diverges from ``right``.

    Each result holds the position, a hash combining the shingles at that position and ``reach``
    positions later, and the number of shared shingles within ``span`` on either side.
    """
    if not len(right):
        return []
    is_shared = _isin_sorted(left, right)
    positions = np.flatnonzero(is_shared[:-1] & ~is_shared[1:]) + 1
    positions = positions[positions + reach < len(left)]
    signatures = (left[positions].astype(np.int64) << 32) | left[positions + reach]
    prefix_sums = np.cumsum(is_shared)
    shared_counts = prefix_sums.take(positions + span, mode="clip") - prefix_sums.take(
        positions - span, mode="clip"
    )
    return list(zip(positions.tolist(), signatures.tolist(), shared_counts.tolist()))
