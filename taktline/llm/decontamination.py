"""Detect verbatim or paraphrased benchmark items in a corpus.

Every document passage is compared with the benchmark passages by cosine similarity in a latent
semantic space. Similar pairs are rechecked in bulk by the cosine of their sparse TF-IDF vectors.
Quotations can be too short for either check, so they are looked up by n-gram hash. Each candidate
is then verified by aligning the item with the surrounding text by longest common subsequence (LCS)
and searching for the item's answer.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from taktline.llm.batches import (
    Batches,
    HashedWords,
    expand_ranges,
    slice_batches,
    mix64,
    to_batch,
)
from taktline.llm.documents import identity, to_keyed_rows, text_or_empty
from taktline.llm.latent import (
    PASSAGE_WORDS,
    TERM_SLOTS,
    Passages,
    Vocabulary,
    count_passage_frequencies,
    randomised_svd,
    hash_terms,
    term_slots,
)
from taktline.operators.lookup import Lookup

# The benchmark is processed in blocks of about this size to limit the data sent to each task.
BLOCK_BYTES = 2**23

# A higher rank reduces spurious similarity, so add these dimensions when the benchmark doubles.
RANK_PER_DOUBLING = 16
MIN_RANK = 64

# Smoothing prior: estimate a word's frequency as if this many extra passages did not contain it.
_PRIOR_PASSAGES = 1024

_COSINES_PER_BATCH = 2**20
_MIN_BATCH_ROWS = 32
_LEAK_SCHEMA = pa.schema(
    {
        "doc": pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()}),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "term_share": pa.float64(),
        "has_answer": pa.bool_(),
        "has_quote": pa.bool_(),
    }
)


class LeakCriteria(NamedTuple):
    """Settings for candidate retrieval and leak verification.

    A passage is a candidate if it reaches ``cosine`` times the latent cosine of a verbatim copy and
    ``term_cosine`` times the sparse one. The default ``rank`` depends on the benchmark size.
    It is a leak if one window of the document contains ``term_share`` of the item's TF-IDF weight
    and ``lcs_share`` of its words in order, or only ``lcs_share_with_answer`` plus the full answer.
    Excerpts of long items miss these thresholds, so ``quote_words`` consecutive words also count as
    a leak, regardless of cosine. If an item has no answer, its last ``answer_words`` words are used.
    An item with fewer than ``least_words`` words must match verbatim, and the surprisal (negative
    log probability) of its words occurring together must be at least ``least_surprise``.
    """

    rank: int | None = None
    power_iterations: int = 0
    common_terms: int = 2048
    cosine: float = 0.45
    term_cosine: float = 0.3
    term_share: float = 0.5
    lcs_share: float = 0.6
    lcs_share_with_answer: float = 0.3
    quote_words: int = 13
    answer_words: int = 5
    least_words: int = 8
    least_surprise: float = 40.0


class LeakEvidence(NamedTuple):
    """Overlap metrics between a document window and a benchmark item."""

    lcs_share: float
    term_share: float
    has_answer: bool
    has_quote: bool


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return one row per ``doc`` and leaked ``item_id``, with the cosine and ``LeakEvidence``.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Null and empty texts on
    either side never match, and duplicate rows are reported once. Items with identical texts are
    all reported. If a document matches in several places, the highest term share is used. Texts are
    never truncated, and no rows are returned if either input is empty.
    """
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    answer = coalesce(answer.cast("string"), lit("")).alias("answer")
    text = concat_ws(" ", text_or_empty(), answer).alias("text")
    items = benchmark.select(col("item_id").cast("long"), text, answer).distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / BLOCK_BYTES
    )

    texts = docs.select(identity(), text_or_empty())
    leak_dfs = [docs.sparkSession.createDataFrame([], from_arrow_schema(_LEAK_SCHEMA))]
    frequencies = count_passage_frequencies(texts) if n_blocks else None
    for block in range(n_blocks):
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        block_table = block_items.toArrow().sort_by("text")
        if retriever := _Retriever.fit(texts, frequencies, block_table, criteria):
            leak_dfs.append(
                texts.mapInArrow(retriever.search, from_arrow_schema(_LEAK_SCHEMA))
            )
    return reduce(DataFrame.union, leak_dfs).dropDuplicates(["doc", "item_id"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks`` and return the other rows unchanged."""
    leaked = Lookup(
        find_leaks(docs, benchmark, criteria).select("doc").distinct(), ["doc"]
    )
    return leaked.join(to_keyed_rows(docs), "anti").select("row.*")


class _NgramIndex(NamedTuple):
    """Each item's distinct ``size``-word n-grams, sorted by hash, with a mask of occupied slots."""

    size: int
    hashes: np.ndarray
    item: np.ndarray
    start: np.ndarray
    is_filled: np.ndarray

    @classmethod
    def of(cls, items: HashedWords, size: int, is_wanted: np.ndarray) -> _NgramIndex:
        """Index the n-grams of the items selected by ``is_wanted``."""
        ngram_counts = np.maximum(np.diff(items.bounds) - size + 1, 0) * is_wanted
        item, pos = expand_ranges(items.bounds[:-1], ngram_counts)
        hashes = _hash_ngrams(items.hashes, size)[pos]
        _, unique = np.unique(np.rec.fromarrays([hashes, item]), return_index=True)
        is_filled = np.bincount(term_slots(hashes), minlength=TERM_SLOTS) > 0
        return cls(
            size,
            hashes[unique],
            item[unique],
            (pos - items.bounds[item])[unique],
            is_filled,
        )

    def find(self, words: HashedWords) -> Iterator[tuple[int, int, int, int]]:
        """Return n-gram matches as ``(text, item, start, item_start)``, one per alignment."""
        hashes = _hash_ngrams(words.hashes, self.size)
        pos = np.flatnonzero(self.is_filled[term_slots(hashes)])
        low, high = (
            self.hashes.searchsorted(hashes[pos], side) for side in ("left", "right")
        )
        text = words.bounds.searchsorted(pos, "right") - 1
        is_in_one_text = pos + self.size <= words.bounds[text + 1]
        hit, ngram = expand_ranges(low, (high - low) * is_in_one_text)
        text, start = text[hit], (pos - words.bounds[text])[hit]
        item = self.item[ngram]
        item_start = self.start[ngram]
        _, unique = np.unique(
            np.rec.fromarrays([text, item, start - item_start]), return_index=True
        )
        return zip(text[unique], item[unique], start[unique], item_start[unique])


class _Retriever(NamedTuple):
    """Latent-space index for a block of items. Each column of ``targets`` embeds an item passage.

    A passage's entry in ``copy_cosines`` is NaN if its item can only match verbatim.
    """

    criteria: LeakCriteria
    item_ids: list[int | None]
    items: HashedWords
    answer_words: np.ndarray
    passages: Passages
    vocabulary: Vocabulary
    basis: np.ndarray
    targets: np.ndarray
    copy_cosines: np.ndarray
    quotes: list[_NgramIndex]

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        frequencies: np.ndarray,
        block: pa.Table,
        criteria: LeakCriteria,
    ) -> _Retriever | None:
        """Fit the latent space on ``block`` and ``texts``. Return None if no item has any words."""
        items = hash_terms(block["text"])
        if not len(items.hashes):
            return None
        sizes = np.diff(items.bounds)
        answer_sizes = np.diff(hash_terms(block["answer"]).bounds)
        passages = Passages.cut(items)
        vocabulary = Vocabulary.fit(frequencies, passages, criteria.common_terms)
        rank = criteria.rank or _choose_rank(len(passages.text))
        basis, sigma = randomised_svd(
            texts, passages, vocabulary, rank, criteria.power_iterations
        )
        # Whiten by corpus variance, otherwise common words would make all passages look similar.
        variances = sigma**2 - np.square(
            vocabulary.weigh(passages).times(basis)
        ).mean(axis=0)
        basis /= np.sqrt(np.maximum(variances, sigma[-1] ** 2 / 2)).astype(np.float32)

        is_short = sizes < criteria.least_words
        surprisal = np.bincount(
            passages.text, _surprisal(passages, frequencies), len(sizes)
        )
        is_distinctive = is_short & (surprisal >= criteria.least_surprise) & (sizes > 0)
        quotes = [_NgramIndex.of(items, criteria.quote_words, ~is_short)]
        quotes += [
            _NgramIndex.of(items, n, is_distinctive & (sizes == n))
            for n in set(sizes[is_distinctive])
        ]
        copy_cosines = np.where(
            is_short, np.nan, np.sqrt(np.minimum(sizes / PASSAGE_WORDS, 1))
        )
        return cls(
            criteria,
            block["item_id"].to_pylist(),
            items,
            np.where(answer_sizes > 0, answer_sizes, criteria.answer_words),
            passages,
            vocabulary,
            basis,
            _normalize_rows(vocabulary.weigh(passages).times(basis)).T,
            copy_cosines[passages.text].astype(np.float32),
            quotes,
        )

    def search(self, batches: Batches) -> Batches:
        """Yield the leaks found in one partition of documents."""
        for batch in slice_batches(batches):
            words, leaks = hash_terms(batch["text"]), []
            for (text, item), hits in self.candidates(words).items():
                cosines, offsets = zip(*hits)
                if evidence := self.convict(item, words.of(text), np.array(offsets)):
                    cosine = round(min(max(cosines), 1.0), 3)
                    leaks.append(
                        (
                            batch["doc"][text].as_py(),
                            self.item_ids[item],
                            cosine,
                            *evidence,
                        )
                    )
            yield to_batch(leaks, _LEAK_SCHEMA)

    def candidates(
        self, words: HashedWords
    ) -> dict[tuple[int, int], list[tuple[float, int]]]:
        """Map ``(text, item)`` to the cosine and item offset of each similarity or n-gram hit."""
        doc_passages = Passages.cut(words)
        hits = defaultdict(list)
        embeddings = _normalize_rows(
            self.vocabulary.weigh(doc_passages).times(self.basis)
        )
        thresholds = self.criteria.cosine * self.copy_cosines
        batch_size = max(_COSINES_PER_BATCH // len(thresholds), _MIN_BATCH_ROWS)
        for first_row in range(0, len(embeddings), batch_size):
            cosines = embeddings[first_row : first_row + batch_size] @ self.targets
            rows, targets = np.divmod(
                np.flatnonzero(cosines >= thresholds), len(thresholds)
            )
            sparse = self.vocabulary.cosines(
                doc_passages, first_row + rows, self.passages, targets
            )
            is_similar = (
                sparse >= self.criteria.term_cosine * self.copy_cosines[targets]
            )
            for row, target in zip(
                rows[is_similar].tolist(), targets[is_similar].tolist()
            ):
                offset = (
                    doc_passages.start[first_row + row] - self.passages.start[target]
                )
                pair = doc_passages.text[first_row + row], self.passages.text[target]
                hits[pair].append((float(cosines[row, target]), offset))
        for text, item, start, item_start in chain(
            *(index.find(words) for index in self.quotes)
        ):
            target = self.targets[
                :, _find_passage_index(self.passages, item, item_start)
            ]
            cosine = embeddings[_find_passage_index(doc_passages, text, start)] @ target
            hits[text, item].append((float(cosine), start - item_start))
        return hits

    def convict(
        self, item: int, text: np.ndarray, offsets: np.ndarray
    ) -> LeakEvidence | None:
        """Verify a candidate on windows 1.5x the item's length, within a passage of each offset."""
        item_words = self.items.of(item)
        width = len(item_words) * 3 // 2
        step = max(len(item_words) // 4, 1)
        nearby = np.add.outer(
            offsets, np.arange(-PASSAGE_WORDS, PASSAGE_WORDS + step, step)
        )
        starts = np.unique(np.maximum(nearby, 0) // step * step)
        windows = text.take(starts[:, None] + np.arange(width), mode="clip")
        shares = self._term_shares(item_words, windows)
        criteria = self.criteria
        quotes = np.isin(
            *(
                _hash_ngrams(rows, criteria.quote_words)
                for rows in (windows, item_words)
            )
        )
        has_quote = quotes.any(axis=1)
        has_terms = shares >= criteria.term_share

        answer = item_words[-self.answer_words[item] :]
        for idx in sorted(
            np.flatnonzero(has_quote | has_terms), key=lambda row: -shares[row]
        ):
            suffix = text[starts[idx] :]
            lcs_share = lcs_length(item_words.tolist(), suffix[:width].tolist()) / len(
                item_words
            )
            has_answer = _contains_phrase(suffix[: width + PASSAGE_WORDS], answer)
            threshold = (
                criteria.lcs_share_with_answer if has_answer else criteria.lcs_share
            )
            if lcs_share >= threshold or has_quote[idx]:
                return LeakEvidence(
                    lcs_share, shares[idx], has_answer, bool(has_quote[idx])
                )
        return None

    def _term_shares(self, item_words: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return the fraction of the item's TF-IDF weight present in each window."""
        terms = np.unique(item_words)
        weights = self.vocabulary.idf[term_slots(terms)].astype(np.float64)
        term_idx = np.minimum(np.searchsorted(terms, windows), len(terms) - 1)
        is_term = terms[term_idx] == windows
        present = np.zeros((len(windows), len(terms)))
        present[is_term.nonzero()[0], term_idx[is_term]] = 1
        return np.round(present @ weights / weights.sum(), 3)


def _choose_rank(n_passages: int) -> int:
    return MIN_RANK + RANK_PER_DOUBLING * (n_passages // 1024).bit_length()


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _surprisal(passages: Passages, frequencies: np.ndarray) -> np.ndarray:
    """Return the negative log probability of each passage, assuming independent words."""
    total_words = PASSAGE_WORDS * (frequencies[0] + _PRIOR_PASSAGES)
    term_surprisals = np.log(total_words / (frequencies[passages.terms] + 1))
    return term_surprisals.sum(axis=1, where=passages.terms > 0)


def _find_passage_index(passages: Passages, text: int, word: int) -> int:
    """Return the index of the last passage of ``text`` starting at or before offset ``word``."""
    low, high = passages.text.searchsorted([text, text + 1])
    return low + passages.start[low:high].searchsorted(word, "right") - 1


def _hash_ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` words along the last axis."""
    if words.shape[-1] < size:
        return words[..., :0]
    factors = mix64(np.arange(size, dtype=np.uint64)) | np.uint64(1)
    return sliding_window_view(words, size, axis=-1) @ factors


def _contains_phrase(words: np.ndarray, phrase: np.ndarray) -> bool:
    if len(words) < len(phrase):
        return False
    return bool((sliding_window_view(words, len(phrase)) == phrase).all(axis=1).any())


def lcs_length(one: Sequence[int], other: Sequence[int]) -> int:
    """Return the longest common subsequence length using bit vectors (Crochemore et al., 2001)."""
    match_masks: dict[int, int] = {}
    for pos, word in enumerate(one):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    unmatched = full_mask = 2 ** len(one) - 1
    for word in other:
        matches = unmatched & match_masks.get(word, 0)
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(one) - unmatched.bit_count()
