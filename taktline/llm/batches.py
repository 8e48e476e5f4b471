"""Arrow and NumPy helpers for processing a task's rows in bounded batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from xxhash import xxh64_intdigest

Batches = Iterator[pa.RecordBatch]

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


@contextmanager
def small_batches(spark: SparkSession, batch_bytes: int) -> Iterator[None]:
    """Temporarily limit the Arrow batch size, since tasks hold several copies of each batch."""
    previous_limit = spark.conf.get(_MAX_BATCH_BYTES_KEY)
    spark.conf.set(_MAX_BATCH_BYTES_KEY, batch_bytes)
    try:
        yield
    finally:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, previous_limit)


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int = 2**20
) -> Batches:
    """Split batches at row boundaries into slices with about ``text_bytes`` of ``text`` each."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        _, offsets, sizes = np.unique(
            ends // text_bytes, return_index=True, return_counts=True
        )
        for offset, size in zip(offsets, sizes):
            yield batch.slice(offset, size)


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - (np.cumsum(sizes) - sizes))[range_idx],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * _ODD_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _ODD_MULTIPLIER
    return values


class HashedWords(NamedTuple):
    """Concatenated word hashes of several texts. Text ``i`` starts at offset ``bounds[i]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def of(self, text_idx: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]


def hash_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> HashedWords:
    """Tokenize texts on ASCII ``separators``, lowercase A-Z and hash each word to 64 bits."""
    encoded = as_bytes(texts)
    separator_table = bytes.maketrans(separators, b" " * len(separators))
    joined = b" ".join([b"", *encoded, b" " * 8]).lower().translate(separator_table)
    is_word = np.frombuffer(joined, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(is_word[1:] != is_word[:-1]) + 1
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    hashes += sizes.astype(np.uint64)
    long_words = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = sizes[long_words] - offset
        block = (
            uint64_view[starts[long_words] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[long_words] = mix64(mix64(hashes[long_words]) ^ block)
        long_words = long_words[remaining > 8]
    for i in long_words:
        hashes[i] = xxh64_intdigest(joined[starts[i] : starts[i] + sizes[i]])

    text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
    return HashedWords(hashes, np.searchsorted(starts, text_starts))
