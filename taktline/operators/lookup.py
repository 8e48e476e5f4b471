"""Many-to-one lookup joins that handle key skew by broadcasting or salting."""

from __future__ import annotations

import copy
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from taktline.functions.columns import all_not_null
from taktline.workspace import materialize, materialize_with_metrics

BROADCAST_LIMIT_BYTES = 64 * 1024**2

# Target number of rows per salt bucket of a hot key.
ROWS_PER_SALT = 1_000_000

# Only this many of the largest keys are salted, which bounds the size of the hot key broadcast. Any
# other key is joined unsalted, and accounts for less than 1 / SPLIT_KEYS of the rows.
SPLIT_KEYS = 20_000

# Pushdown filters use an IN list for up to this many values, and a min/max range beyond that.
MAX_FILTER_VALUES = 1000

_SALT_COLUMN = "_salt"
_SALT_COUNT_COLUMN = "_salts"
_ROW_COUNT_COLUMN = "_rows"
_SLOT_BYTES = 8
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b")


class Lookup:
    """A materialized lookup table that chooses its join strategy from its measured size.

    Tables within ``BROADCAST_LIMIT_BYTES`` are broadcast, which avoids shuffling the other side.
    For larger tables, the other side's keys are counted and hot keys are salted in proportion to
    their row counts. Any ``metrics`` are aggregates computed during materialization and stored in
    ``measured``. Set ``grows`` for a table that scales with the other side. It is then never
    broadcast, so a test run on a sample uses the same plan as the full job.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        *,
        grows: bool = False,
        **metrics: Column,
    ) -> None:
        self.keys = list(keys)
        size_bytes = zeroifnull(F.sum(_estimate_row_bytes(table.schema)))
        self.table, self.measured = materialize_with_metrics(
            table, _bytes=size_bytes, **metrics
        )
        self.is_small = (
            self.measured.pop("_bytes") <= BROADCAST_LIMIT_BYTES and not grows
        )

    def among(self, other: Lookup) -> Lookup:
        """Return a copy filtered to the keys in ``other``, without recomputing the table."""
        filtered = copy.copy(self)
        filtered.table = other.join(self.table, "semi", skewed=False)
        return filtered

    def join(
        self,
        rows: DataFrame,
        how: str = "inner",
        *,
        skewed: bool = True,
        rows_per_key: str | None = None,
    ) -> DataFrame:
        """Join ``rows`` to the lookup table with an inner, left, semi or anti join.

        To skip counting ``rows`` by key, pass ``skewed=False`` if there can be no hot keys, or set
        ``rows_per_key`` to a column of the lookup table that already holds the counts.
        """
        if self.is_small:
            return rows.join(broadcast(self.table), self.keys, how)
        # The merge hints prevent Spark from auto-broadcasting when it underestimates the table size.
        if not skewed:
            return rows.join(self.table.hint("merge"), self.keys, how)
        if rows_per_key:
            key_counts = self.table.select(
                *self.keys, col(rows_per_key).alias(_ROW_COUNT_COLUMN)
            )
        else:
            key_counts = rows.groupBy(self.keys).agg(
                count("*").alias(_ROW_COUNT_COLUMN)
            )
        salted, replicated = self._split_hot_keys(rows, key_counts)
        return salted.join(
            replicated.hint("merge"), [*self.keys, _SALT_COLUMN], how
        ).drop(_SALT_COLUMN)

    def _split_hot_keys(
        self, rows: DataFrame, key_counts: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Salt ``rows`` and replicate each lookup row once per salt value of its key.

        The salt is derived from the row hash plus the input partition ID. The hash spreads a key's
        rows from the same partition, and the ID spreads exact duplicates from different partitions.
        A retried task reads the same partition, so it assigns the same salts as the first attempt.
        """
        salt_counts = key_counts.select(
            *self.keys,
            ceil(col(_ROW_COUNT_COLUMN) / ROWS_PER_SALT).alias(_SALT_COUNT_COLUMN),
        )
        top_keys = (
            salt_counts.where(col(_SALT_COUNT_COLUMN) > 1)
            .orderBy(desc(_SALT_COUNT_COLUMN))
            .limit(SPLIT_KEYS)
        )
        hot_keys = broadcast(materialize(top_keys))
        hashable_columns = [
            name
            for name, dtype in rows.dtypes
            if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
        ]
        num_salts = coalesce(_SALT_COUNT_COLUMN, lit(1))
        raw_salt = (
            shiftrightunsigned(xxhash64(*hashable_columns), 2) + spark_partition_id()
        )

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            return (
                df.join(hot_keys, self.keys, "left")
                .withColumn(_SALT_COLUMN, salt)
                .drop(_SALT_COUNT_COLUMN)
            )

        # Rows with a null join key never match, so they can go to any partition.
        row_salt = when(all_not_null(*self.keys), raw_salt % num_salts).otherwise(
            raw_salt
        )
        all_salts = explode(sequence(lit(0), num_salts - 1))
        return with_salt(rows, row_salt), with_salt(self.table, all_salts)


def build_pushdown_filter(rows: DataFrame, column: str) -> Column:
    """Build a predicate that matches at least the non-null values of ``column`` in ``rows``.

    Unlike a join, it is pushed down to the file scan, which skips row groups with no matches.
    """
    values = rows.select(column).dropna()
    distinct_values = [
        row[0] for row in values.distinct().limit(MAX_FILTER_VALUES + 1).collect()
    ]
    if len(distinct_values) <= MAX_FILTER_VALUES:
        return col(column).isin(distinct_values)
    return col(column).between(*values.agg(F.min(column), F.max(column)).first())


def _estimate_row_bytes(schema: StructType) -> Column:
    size = lit(_SLOT_BYTES * (len(schema) + 1)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += zeroifnull(octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            size += zeroifnull(octet_length(to_json(field.name)))
    return size
