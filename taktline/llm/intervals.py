"""Interval joins within documents, using a single sweep-line pass over the endpoints.

An interval spans ``first`` to ``last``, inclusive, and is keyed by ``doc_id`` and optional extra
keys. Each task holds one batch of complete documents in memory at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from taktline.llm.batches import Batches


class IntervalLayer(NamedTuple):
    """Intervals that each add ``weight`` to the coverage depth ``name`` over their range."""

    intervals: DataFrame
    name: str
    weight: int = 1


def sweep_intervals(
    keys: Sequence[str], state_fn: Callable[..., np.ndarray], *layers: IntervalLayer
) -> DataFrame:
    """Return the maximal ranges with a constant, nonzero ``state`` for each key.

    ``state_fn`` computes the state from the coverage depths, passed as keywords by layer name.
    """
    names = list(dict.fromkeys(layer.name for layer in layers))
    weights = np.array(
        [[layer.weight * (layer.name == name) for layer in layers] for name in names]
    )

    def sweep_table(table: pa.Table) -> pa.RecordBatch:
        *key_cols, first, last, layer_ids = (
            column.to_numpy() for column in table.columns
        )
        positions = np.append(first, last + 1)
        order = np.lexsort(
            (positions, *(np.tile(col, 2) for col in reversed(key_cols)))
        )
        row_idx = order % len(table)
        sign = np.where(order < len(table), 1, -1)
        event_cols = [*(col[row_idx] for col in key_cols), positions[order]]
        is_last_event = np.append(
            np.any([col[1:] != col[:-1] for col in event_cols], axis=0), True
        )
        depths = np.cumsum(weights[:, layer_ids[row_idx]] * sign, axis=1)[
            :, is_last_event
        ]
        states = state_fn(**dict(zip(names, depths))).astype(np.int32)
        boundaries = np.flatnonzero(np.diff(states, prepend=0))
        *key_cols, positions = (col[is_last_event][boundaries] for col in event_cols)
        starts = np.flatnonzero(states[boundaries])
        range_cols = [
            *(column[starts] for column in (*key_cols, positions)),
            positions[starts + 1] - 1,
        ]
        return pa.record_batch(
            [*range_cols, states[boundaries][starts]], [*keys, "first", "last", "state"]
        )

    def sweep_partition(batches: Batches) -> Batches:
        return map(sweep_table, _rebatch_by_document(batches))

    layer_dfs = (
        layer.intervals.select(*keys, "first", "last", lit(layer_id).alias("state"))
        for layer_id, layer in enumerate(layers)
    )
    intervals = reduce(DataFrame.union, layer_dfs).repartition("doc_id")
    return intervals.sortWithinPartitions("doc_id").mapInArrow(
        sweep_partition, intervals.schema
    )


def find_overlaps(
    intervals: DataFrame, keys: Sequence[str], min_depth: int = 1
) -> DataFrame:
    """Return the maximal ranges covered by at least ``min_depth`` intervals for each key."""
    return sweep_intervals(
        keys, lambda depth: depth >= min_depth, IntervalLayer(intervals, "depth")
    ).drop("state")


def _rebatch_by_document(batches: Batches) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``doc_id`` so that no document is split across tables."""
    pending = []
    for batch in filter(len, batches):
        doc_ids = batch["doc_id"].to_numpy()
        if last_doc_start := np.searchsorted(doc_ids, doc_ids[-1]):
            yield pa.Table.from_batches([*pending, batch[:last_doc_start]])
            pending = []
        pending.append(batch[last_doc_start:])
    if pending:
        yield pa.Table.from_batches(pending)
