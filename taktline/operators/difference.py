"""An anti join optimized for two large, mostly identical tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_if,
    last,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from taktline.functions.columns import ColumnOrName, alias_columns, row_hash
from taktline.operators.lookup import Lookup

_GROUP_COLUMN = "_group"


def find_missing_rows(
    stored: DataFrame,
    incoming: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[ColumnOrName],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return ``incoming`` rows with no null-safe match on ``columns`` in their ``stored`` group.

    Both sides are first aggregated to a count and a checksum per group. Matching groups have no
    missing rows, and groups with no stored rows are missing entirely. Only the remaining groups are
    shuffled and compared. ``incoming`` is read up to three times, and ``stored`` twice.

    ``partition_by`` optionally names a subset of the columns that identifies small runs of similar
    rows. Each run is then shuffled to the same partition, which compresses far better.
    """
    output_columns = incoming.columns
    stored, incoming = (
        df.withColumn(_GROUP_COLUMN, xxhash64(*group_by)) for df in (stored, incoming)
    )
    changed_groups = Lookup(
        _find_changed_groups(stored, incoming, columns),
        [_GROUP_COLUMN],
        held=count_if("_is_held"),
    )
    candidates = changed_groups.join(incoming)
    missing = candidates.where("NOT _is_held").select(output_columns)
    if not changed_groups.measured["held"]:
        return missing
    stored_subset = changed_groups.join(stored, "semi")
    incoming_subset = candidates.where("_is_held").select(output_columns)
    return missing.union(
        _anti_join(stored_subset, incoming_subset, columns, partition_by or columns)
    )


def _anti_join(
    stored: DataFrame,
    incoming: DataFrame,
    columns: Sequence[str],
    partition_by: Sequence[str],
) -> DataFrame:
    """Anti join, shuffling only by ``partition_by``. Stored rows sort before their matches."""
    join_key = struct(*columns)
    is_stored = col("_is_stored")
    window = Window.partitionBy(*partition_by).orderBy(
        *columns, is_stored.desc_nulls_last()
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stored_keys = stored.select(*columns, lit(True).alias("_is_stored"))
    return (
        incoming.unionByName(stored_keys, allowMissingColumns=True)
        .withColumn(
            "_last_stored", last(when(is_stored, join_key), True).over(running_window)
        )
        .where(~col("_last_stored").eqNullSafe(join_key))
        .select(incoming.columns)
    )


def _find_changed_groups(
    stored: DataFrame, incoming: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the new or changed groups in ``incoming``, flagging those that exist in ``stored``."""
    stored_hashes, incoming_hashes = (
        df.select(
            _GROUP_COLUMN, *alias_columns(content=row_hash(columns), sign=lit(sign))
        )
        for df, sign in ((stored, -1), (incoming, 1))
    )
    sign = col("sign")
    # Duplicate rows cancel out under XOR, so compare a sum of the hashes as well.
    hash_sum = F.sum(sign * shiftright("content", 32))
    is_changed = (F.sum(sign) != 0) | (bit_xor("content") != 0) | (hash_sum != 0)
    flags = alias_columns(
        _is_held=F.min(sign) < 0, is_wanted=(F.max(sign) > 0) & is_changed
    )
    return (
        stored_hashes.union(incoming_hashes)
        .groupBy(_GROUP_COLUMN)
        .agg(*flags)
        .where("is_wanted")
        .drop("is_wanted")
    )
