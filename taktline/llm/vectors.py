"""Shared helpers for embedding operators: row validation and blockwise all-pairs processing.

An embedding row has a ``vec_id`` and an ``embedding`` array. Rows are dropped if either is null, or
if any component is null or non-finite. Duplicate IDs resolve to the smallest row, and shorter
vectors are zero-padded. Columns that an operator does not request are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from taktline.workspace import materialize_with_metrics


class PartitionedVectors(NamedTuple):
    """Vectors with a partition ID column, ``part``, in the range ``[0, count)``."""

    rows: DataFrame
    count: int


def select_valid_vectors(embeddings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per ``vec_id``, with a ``vector`` of doubles and non-null ``extra_cols``."""
    vector = col("embedding").cast("array<double>").alias("vector")
    non_null_df = embeddings.select(
        col("vec_id").cast("long"), vector, *extra_cols
    ).dropna()
    valid_df = non_null_df.where(
        forall("vector", lambda component: F.abs(component) < math.inf)
    )
    min_row = F.min(struct("vector", *extra_cols)).alias("least")
    return valid_df.groupBy("vec_id").agg(min_row).select("vec_id", "least.*")


def partition_vectors(
    vectors: DataFrame, rows_per_partition: int
) -> PartitionedVectors:
    """Materialize the vectors and hash them by ID into partitions of about the given size.

    Hashing the ID spreads duplicate vectors and rows with the same label across all partitions.
    """
    vectors, metrics = materialize_with_metrics(vectors, rows=F.count("*"))
    num_parts = max(math.ceil(metrics["rows"] / rows_per_partition), 1)
    return PartitionedVectors(
        vectors.withColumn("part", pmod(xxhash64("vec_id"), lit(num_parts))), num_parts
    )


def map_partition_pairs(
    queries: PartitionedVectors,
    corpus: PartitionedVectors,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every pair of a query partition and a corpus partition.

    A task holds one partition from each side at a time, and neither side is broadcast.
    """

    def replicate_rows(vectors: PartitionedVectors, num_copies: int) -> DataFrame:
        other_part = explode(sequence(lit(0).cast("long"), lit(num_copies - 1)))
        return vectors.rows.withColumn("other", other_part)

    def apply_if_non_empty(left: pa.Table, right: pa.Table) -> pa.Table:
        return func(left, right) if len(left) and len(right) else pa.table({})

    query_groups = replicate_rows(queries, corpus.count).groupBy("part", "other")
    corpus_groups = replicate_rows(corpus, queries.count).groupBy("other", "part")
    return query_groups.cogroup(corpus_groups).applyInArrow(apply_if_non_empty, schema)


def top_k_by_score(scored_df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` rows per key by ``score``, with their ``rank``.

    Ties go to the smaller ``vec_id``. Spark applies the limit within each task before the shuffle.
    """
    window_spec = Window.partitionBy(*keys).orderBy(desc("score"), "vec_id")
    return scored_df.withColumn("rank", row_number().over(window_spec)).where(
        col("rank") <= k
    )


def to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's ``vector`` column to a matrix, zero-padded to a common width."""
    lengths_per_table = [
        pc.list_value_length(table["vector"]).to_numpy() for table in tables
    ]
    width = max(1, *(lengths.max() for lengths in lengths_per_table))
    matrices = [np.zeros((len(lengths), width)) for lengths in lengths_per_table]
    for matrix, lengths, table in zip(matrices, lengths_per_table, tables):
        matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
    return matrices
