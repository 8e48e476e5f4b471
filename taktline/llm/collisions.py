"""Find windows that share a signature.

There are several windows per twenty words, so they are packed before the shuffle: each chunk of a
task's windows produces one row per signature bucket. The bucket count scales to keep buckets small.
To avoid skew, a signature that is frequent within a chunk sends only its first window (the
delegate) and a count to its bucket. Its other windows get their origin later from a salted join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.pandas.types import from_arrow_schema

from taktline.llm.batches import Batches, expand_ranges, mix64
from taktline.operators.lookup import Lookup
from taktline.workspace import materialize_as_table

CHUNK_WINDOWS = 2**19
WINDOWS_PER_BUCKET = 2**19
HOT_SIGNATURE_THRESHOLD = 32

_POSITION_FIELDS = ["centre", "first", "last"]
_WINDOW_DTYPE = np.dtype(
    [
        ("signature", "<u8"),
        ("doc_id", "<i8"),
        *((name, "<i4") for name in _POSITION_FIELDS),
    ]
    + [("stands_for", "<i4"), ("preference", "<i2"), ("seeks", "?")]
)
_COLLISION_SCHEMA = pa.schema(
    dict.fromkeys(["signature", "doc_id", "origin_id", "holders"], pa.int64())
    | dict.fromkeys([*_POSITION_FIELDS, "shift"], pa.int32())
    | dict.fromkeys(["seeks", "is_delegate"], pa.bool_())
)


def build_window_records(signature: np.ndarray, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array of windows with ``doc_id``, ``centre``, ``first`` and ``last``.

    Optional fields are ``preference`` (lowest is chosen as the origin) and ``seeks`` (whether to
    look up an origin for the window).
    """
    windows = np.zeros(len(signature), _WINDOW_DTYPE)
    windows["signature"], windows["stands_for"] = mix64(signature.view(np.uint64)), 1
    for name, values in fields.items():
        windows[name] = values
    return windows


def find_collisions(
    rows: DataFrame,
    extract_windows: Callable[[Batches], Iterable[np.ndarray]],
    estimated_windows: float,
    few: int = 0,
) -> DataFrame:
    """Extract windows from ``rows`` and align those that share a signature.

    ``extract_windows`` yields ``build_window_records`` arrays, with about ``estimated_windows``
    windows in total.

    When a signature occurs in several documents, each of its windows gets an ``origin_id`` and
    ``shift`` relative to the first window, ordered by preference, document and position. If the
    signature's window count (``holders``) is at most ``few``, each window with ``seeks`` set is
    instead aligned with all matching windows in earlier documents.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    buckets = max(math.ceil(estimated_windows / WINDOWS_PER_BUCKET), parallelism)
    hot_threshold = max(HOT_SIGNATURE_THRESHOLD, few)

    def pack_windows(batches: Batches) -> Batches:
        return (
            _bucket_windows(chunk, buckets, hot_threshold)
            for chunk in _iter_chunks(extract_windows(batches))
        )

    def align_bucket(packed: pa.Table) -> pa.Table:
        windows = np.frombuffer(b"".join(packed["windows"].to_pylist()), _WINDOW_DTYPE)
        deferred = windows[windows["stands_for"] == 0]
        unaligned = _build_collision_table(
            deferred, deferred, np.zeros(len(deferred), np.int64)
        )
        return pa.concat_tables(
            [unaligned, *_align_windows(windows[windows["stands_for"] > 0], few)]
        )

    by_bucket = rows.mapInArrow(pack_windows, "bucket long, windows binary").groupBy(
        "bucket"
    )
    collisions = materialize_as_table(
        by_bucket.applyInArrow(align_bucket, from_arrow_schema(_COLLISION_SCHEMA))
    )
    origin_centre = (col("centre") + col("shift")).alias("origin_centre")
    origins = collisions.where("is_delegate").select(
        "signature", "origin_id", "holders", origin_centre
    )
    origins = Lookup(origins.distinct(), ["signature"], signatures=count("*"))
    if not origins.measured["signatures"]:
        return collisions
    deferred_rows = collisions.where("holders = 0").drop("origin_id", "holders")
    deferred_rows = origins.join(deferred_rows, rows_per_key="holders")
    deferred_rows = deferred_rows.withColumn(
        "shift", col("origin_centre") - col("centre")
    )
    return collisions.where("holders > 0").unionByName(
        deferred_rows.drop("origin_centre")
    )


def _iter_chunks(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        if (size := size + len(array)) >= CHUNK_WINDOWS:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def _bucket_windows(
    windows: np.ndarray, buckets: int, hot_threshold: int
) -> pa.RecordBatch:
    """Bucket a chunk's windows by signature, or by document if a delegate represents them."""
    hot_idx, starts, sizes = _group_by_signature(windows, larger_than=hot_threshold)
    windows["stands_for"][hot_idx] = 0
    windows["stands_for"][hot_idx[starts]] = sizes
    partition_key = windows["signature"].copy()
    deferred_idx = np.delete(hot_idx, starts)
    partition_key[deferred_idx] = mix64(windows["doc_id"][deferred_idx].view(np.uint64))
    bucket = (partition_key % np.uint64(buckets)).view(np.int64)
    order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
    bucket_starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    packed = [
        part.tobytes() for part in np.split(windows.take(order), bucket_starts[1:])
    ]
    return pa.record_batch({"bucket": bucket[order[bucket_starts]], "windows": packed})


def _group_by_signature(
    windows: np.ndarray, larger_than: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted window indices, offsets and sizes of signature groups above ``larger_than``."""
    order = np.argsort(windows["signature"])
    signatures = windows["signature"][order]
    sizes = np.diff(
        np.flatnonzero(np.r_[True, signatures[1:] != signatures[:-1], True])
    )
    is_large = sizes > larger_than
    member_idx = order[
        expand_ranges((np.cumsum(sizes) - sizes)[is_large], sizes[is_large])[1]
    ]
    keys = [
        windows[name][member_idx]
        for name in ("centre", "doc_id", "preference", "signature")
    ]
    sizes = sizes[is_large]
    return member_idx[np.lexsort(keys)], np.cumsum(sizes) - sizes, sizes


def _align_windows(windows: np.ndarray, few: int) -> Iterator[pa.Table]:
    # Add a zero-weight copy of each delegate so it forms a group even with no other match.
    delegates = windows[windows["stands_for"] > 1]
    delegates["stands_for"] = 0
    windows = np.concatenate([windows, delegates])
    member_idx, starts, sizes = _group_by_signature(windows, larger_than=1)
    if not len(member_idx):
        return
    windows = windows.take(member_idx)
    group_start = np.repeat(starts, sizes)
    window_counts = np.repeat(
        np.add.reduceat(windows["stands_for"].astype(np.int64), starts), sizes
    )
    is_collision = (windows["doc_id"] != windows["doc_id"][group_start]) | (
        windows["stands_for"] > 1
    )
    is_shared = np.repeat(np.logical_or.reduceat(is_collision, starts), sizes)

    frequent_idx = np.flatnonzero(
        is_shared & (window_counts > few) & (windows["stands_for"] > 0)
    )
    yield _build_collision_table(
        windows.take(frequent_idx),
        windows.take(group_start[frequent_idx]),
        window_counts[frequent_idx],
    )

    query_idx = np.flatnonzero((window_counts <= few) & windows["seeks"])
    range_idx, origin_idx = expand_ranges(
        group_start[query_idx], query_idx - group_start[query_idx]
    )
    is_earlier = windows["doc_id"][origin_idx] < windows["doc_id"][query_idx[range_idx]]
    query_idx = query_idx[range_idx[is_earlier]]
    origin_idx = origin_idx[is_earlier]
    yield _build_collision_table(
        windows.take(query_idx), windows.take(origin_idx), window_counts[query_idx]
    )


def _build_collision_table(
    windows: np.ndarray, origins: np.ndarray, window_counts: np.ndarray
) -> pa.Table:
    columns = {name: windows[name] for name in ("doc_id", *_POSITION_FIELDS, "seeks")}
    columns["signature"] = windows["signature"].view(np.int64)
    columns["is_delegate"] = windows["stands_for"] > 1
    columns["origin_id"], columns["holders"] = origins["doc_id"], window_counts
    columns["shift"] = origins["centre"] - windows["centre"]
    return pa.table(
        {name: np.ascontiguousarray(columns[name]) for name in _COLLISION_SCHEMA.names}
    )
