"""Find word pairs at edit distance one by dynamic programming over sorted word lists.

Each query scans its list, computing one edit-matrix row per character of the current word. Rows for
the prefix shared with the next word are reused. Once a row has no cell below two, no word with that
prefix can match, so the whole range is pruned. Only the three cells around the diagonal can be
below two, so each row stores just that band. The scan is vectorized across all queries.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from taktline.llm.batches import expand_ranges

_DISTANCE_CAP = 2
_BAND_WIDTH = 3


class SortedWordLists:
    """Concatenated lists of distinct words, each sorted by code point.

    ``is_list_start`` marks the first word of each list. Words are stored zero-terminated, so that
    none is a prefix of another.
    """

    def __init__(self, words: Sequence[str], is_list_start: np.ndarray) -> None:
        self._sizes = np.array([len(word) + 1 for word in words], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._letters = (
            np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), "<u4") + 1
        )
        self._letters[self._starts + self._sizes - 1] = 0
        self._borders = np.append(np.flatnonzero(is_list_start), len(words))

        successors = np.flatnonzero(~is_list_start)
        self._shared = np.zeros(len(words) + 1, np.int64)
        self._shared[successors] = self.common_prefix(successors - 1, successors)
        self._beyond = self._ends_of_prefixes()

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length for each pair of distinct words."""
        min_sizes = np.minimum(self._sizes[left], self._sizes[right])
        pair, pos = expand_ranges(np.zeros_like(min_sizes), min_sizes)
        left_char, right_char = (
            self._letters[self._starts[side][pair] + pos] for side in (left, right)
        )
        mismatches = np.flatnonzero(left_char != right_char)
        return pos[mismatches[np.searchsorted(pair[mismatches], np.arange(len(left)))]]

    def near_words(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of (query, word) pairs in the same list at edit distance one."""
        list_idx = np.searchsorted(self._borders, queries, side="right")
        word, end = self._borders[list_idx - 1], self._borders[list_idx]
        row_counts = self._sizes[queries] + _BAND_WIDTH
        row_offset, depth = np.cumsum(row_counts) - row_counts, np.zeros_like(word)
        rows = np.empty((_BAND_WIDTH, row_counts.sum()), np.int8)
        rows[:, row_offset] = [[_DISTANCE_CAP], [0], [1]]

        pairs = [np.empty((2, 0), np.int64)]
        while len(queries):
            pos = self._starts[word] + depth
            row = self._next_row(
                rows[:, row_offset + depth], queries, depth, self._letters[pos]
            )
            depth += 1
            rows[:, row_offset + depth] = row

            is_word_end = depth == self._sizes[word]
            final_cell = self._sizes[queries] - depth + 1
            completed = np.flatnonzero(
                is_word_end & (final_cell >= 0) & (final_cell < _BAND_WIDTH)
            )
            matches = completed[row[final_cell[completed], completed] == 1]
            pairs.append(np.stack([queries[matches], word[matches]]))

            advancing = np.flatnonzero(is_word_end | (row.min(axis=0) == _DISTANCE_CAP))
            word[advancing] = self._beyond[pos[advancing]]
            depth[advancing] = self._shared[word[advancing]]
            if not (is_active := word < end).all():
                queries, word, end, row_offset, depth = (
                    state[is_active]
                    for state in (queries, word, end, row_offset, depth)
                )
        return tuple(np.hstack(pairs))

    def _next_row(
        self,
        prev_row: np.ndarray,
        queries: np.ndarray,
        depth: np.ndarray,
        char: np.ndarray,
    ) -> np.ndarray:
        """Advance the band by ``char``. Cell ``i`` covers ``depth + i`` characters of the query."""
        row = np.full_like(prev_row, _DISTANCE_CAP)
        query_pos = self._starts[queries] + depth - 1
        remaining = self._sizes[queries] - depth
        for cell in range(_BAND_WIDTH):
            cost = prev_row[cell] + (
                self._letters.take(query_pos + cell, mode="clip") != char
            )
            if cell + 1 < _BAND_WIDTH:
                cost = np.minimum(cost, prev_row[cell + 1] + 1)
            if cell > 0:
                cost = np.minimum(cost, row[cell - 1] + 1)
            np.minimum(cost, _DISTANCE_CAP, out=row[cell], where=cell <= remaining)
        return row

    def _ends_of_prefixes(self) -> np.ndarray:
        """Map each character that ends a new prefix to the next word without that prefix.

        Ranges of equal-length prefixes never overlap, so sorting by length pairs starts with ends.
        """
        prev_lcp = self._shared[:-1]
        next_lcp = self._shared[1:]
        first_word, start_depth = expand_ranges(prev_lcp, self._sizes - prev_lcp)
        last_word, end_depth = expand_ranges(next_lcp, self._sizes - next_lcp)
        positions = (self._starts[first_word] + start_depth)[
            np.argsort(start_depth, kind="stable")
        ]
        skip_table = np.zeros(len(self._letters), np.int64)
        skip_table[positions] = last_word[np.argsort(end_depth, kind="stable")] + 1
        return skip_table
