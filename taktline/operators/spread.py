"""Repartition by row count so that per-task memory does not grow with the input."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def spread(
    rows: DataFrame, keys: Sequence[str], size: int, *, in_order: bool = False
) -> DataFrame:
    """Repartition large inputs by ``keys`` so a downstream aggregation or sort runs in small tasks.

    ``size`` is an upper bound on the row count.

    Spark sizes tasks by compressed bytes, so one task can hold many millions of narrow rows. When
    keys are nearly unique, partial aggregation also builds a hash table without reducing the
    shuffle. This function shuffles first, into as many waves of tasks as the row count requires.

    ``in_order`` uses range partitioning to keep adjacent keys together, at the cost of an extra
    sampling pass over the input.
    """
    if size <= ROWS_PER_TASK:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(size / (parallelism * ROWS_PER_TASK))
    return (
        rows.repartitionByRange(num_partitions, *keys)
        if in_order
        else rows.repartition(num_partitions, *keys)
    )
