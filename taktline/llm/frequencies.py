"""Count text units, such as words or byte n-grams, and sum per-unit values over each text.

Units follow Zipf's law. The few frequent units would be hot keys in a join, so they are broadcast.
The many rare units each have few occurrences, so they use a sort-merge join. No unit is dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, length, octet_length

from taktline.llm.batches import Batches, small_batches
from taktline.llm.documents import DOC_KEY_FIELD
from taktline.workspace import materialize_as_table

FREQUENT_UNITS_BYTES = 24 * 1024**2

_BATCH_BYTES = 2**21
_VALUE_BYTES = 8


class Tokenizer(NamedTuple):
    """Splits each text with ``cut`` into a non-empty list of units of SQL type ``kind``."""

    kind: str
    cut: Callable[[pa.Array], pa.ListArray]

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Dictionary-encode the units. Return the dictionary, indices and unit count per text."""
        tokenized = self.cut(texts)
        encoded = pc.dictionary_encode(tokenized.flatten())
        sizes = pc.list_value_length(tokenized)
        # Arrow's allocator would otherwise retain freed hash table memory that NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        return encoded.dictionary, encoded.indices.to_numpy(), sizes.to_numpy()


def count_units(texts: DataFrame, units: Tokenizer) -> DataFrame:
    """Count each ``unit`` in all texts (``n``) and in rows where ``train`` is true (``n_train``)."""

    def count_batches(batches: Batches) -> Batches:
        for batch in batches:
            dictionary, unit, sizes = units.encode(batch["text"])
            is_train = np.repeat(batch["train"].to_numpy(zero_copy_only=False), sizes)
            held_out = np.bincount(unit[~is_train], minlength=len(dictionary))
            total = np.bincount(unit)
            yield pa.record_batch(
                {"unit": dictionary, "n": total, "n_train": total - held_out}
            )

    schema = f"unit {units.kind}, n long, n_train long"
    by_unit = (
        texts.select("text", "train").mapInArrow(count_batches, schema).groupBy("unit")
    )
    with small_batches(texts.sparkSession, _BATCH_BYTES):
        return materialize_as_table(by_unit.agg(*_sum_columns(["n", "n_train"])))


def sum_over_units(texts: DataFrame, units: Tokenizer, lookup: DataFrame) -> DataFrame:
    """Sum each value column of ``lookup`` over the units of each distinct ``doc``.

    ``lookup`` has ``unit`` and ``n`` from ``count_units``, then the value columns. Sums are doubles.
    """
    spark = texts.sparkSession
    lookup = materialize_as_table(lookup)
    value_cols = lookup.columns[2:]
    is_frequent = col("n") >= _find_broadcast_threshold(lookup)
    broadcast = spark.sparkContext.broadcast(
        lookup.where(is_frequent).drop("n").toArrow()
    )

    def sum_frequent_units(batches: Batches) -> Batches:
        frequent = broadcast.value
        for batch in batches:
            dictionary, unit, sizes = units.encode(batch["text"])
            indices = pc.index_in(
                frequent["unit"].cast(dictionary.type), value_set=dictionary
            )
            matched = frequent.filter(pc.is_valid(indices))
            indices = indices.drop_null().to_numpy()
            sums, starts = {}, np.cumsum(sizes) - sizes
            for name in value_cols:
                values = np.zeros(len(dictionary))
                values[indices] = matched[name].to_numpy()
                sums[name] = np.add.reduceat(values[unit], starts)
            is_rare = np.ones(len(dictionary), bool)
            is_rare[indices] = False
            rare_positions = np.flatnonzero(is_rare[unit])
            text_idx = np.searchsorted(starts, rare_positions, side="right") - 1
            rare = _build_unit_counts(
                dictionary, unit[rare_positions], text_idx, len(batch)
            )
            yield pa.record_batch({"doc": batch["doc"], **sums, "rare": rare})

    fields = [DOC_KEY_FIELD, *(f"{name} double" for name in value_cols)]
    schema = ", ".join(
        [*fields, f"rare array<struct<unit: {units.kind}, times: long>>"]
    )
    partial_sums = (
        texts.select("doc", "text")
        .mapInArrow(sum_frequent_units, schema)
        .dropDuplicates(["doc"])
    )
    with small_batches(spark, _BATCH_BYTES):
        partial_sums = materialize_as_table(partial_sums)
    broadcast.destroy()
    rare = partial_sums.select("doc", inline("rare"))
    rare = rare.join(lookup.where(~is_frequent).hint("merge"), "unit")
    rare_sums = rare.select(
        "doc", *((col(name) * col("times")).alias(name) for name in value_cols)
    )
    combined = partial_sums.drop("rare").unionByName(rare_sums)
    return combined.groupBy("doc").agg(*_sum_columns(value_cols))


def _sum_columns(names: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _find_broadcast_threshold(lookup: DataFrame) -> int:
    """Return the lowest power of two such that units at least that frequent fit the broadcast."""
    size = octet_length(col("unit").cast("string")) + _VALUE_BYTES * (
        len(lookup.columns) - 2
    )
    buckets = lookup.groupBy(length(F.bin("n")).alias("bits")).agg(F.sum(size))
    total_bytes = 0
    for bits, bucket_bytes in sorted(buckets.collect(), reverse=True):
        total_bytes += bucket_bytes
        if total_bytes > FREQUENT_UNITS_BYTES:
            return 2**bits
    return 1


def _build_unit_counts(
    dictionary: pa.Array, unit: np.ndarray, owner: np.ndarray, n_texts: int
) -> pa.ListArray:
    pairs, counts = np.unique(owner * len(dictionary) + unit, return_counts=True)
    owner, unit = np.divmod(pairs, len(dictionary))
    entries = pa.StructArray.from_arrays(
        [dictionary.take(unit), pa.array(counts)], ["unit", "times"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(owner, np.arange(n_texts + 1)), entries
    )
