"""Row numbers, ranks, top-N and exact medians that avoid sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from taktline.functions.columns import alias_columns
from taktline.operators.lookup import Lookup
from taktline.workspace import materialize


def number_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based row number per key, sorted ascending by ``order_by``.

    Range partitioning splits a large key across sorted partitions. A row's number is its position
    within its partition plus the key's row count in all preceding partitions.
    """
    sorted_rows = materialize(
        rows.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_stretch": spark_partition_id(),
                output_column: monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_rows.groupBy(*keys, "_stretch").agg(
        *alias_columns(size=count("*"), last=F.max(output_column))
    )
    cumulative_count = F.sum("size").over(Window.partitionBy(*keys).orderBy("_stretch"))
    offsets = partition_stats.select(
        *keys, "_stretch", (cumulative_count - col("last")).alias("_shift")
    )
    return (
        Lookup(offsets, [*keys, "_stretch"])
        .join(sorted_rows)
        .withColumn(output_column, col(output_column) + col("_shift"))
        .drop("_stretch", "_shift")
    )


def rank_by_count(
    rows: DataFrame, keys: Sequence[str], count_column: str, output_column: str
) -> DataFrame:
    """Rank rows per key by ``count_column`` descending; ties share a rank and leave gaps.

    Only the distinct counts are sorted, and counts that sum to n have at most about sqrt(2n)
    distinct values. ``rows`` is read twice.
    """
    tie_counts = rows.groupBy(*keys, count_column).agg(count("*").alias("_ties"))
    cumulative_count = F.sum("_ties").over(
        Window.partitionBy(*keys).orderBy(desc(count_column))
    )
    ranks = tie_counts.select(
        *keys, count_column, (cumulative_count - col("_ties") + 1).alias(output_column)
    )
    return Lookup(ranks, [*keys, count_column]).join(rows)


def top_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, sorted by ``order_by`` and numbered from 1.

    Spark applies the ``row_number`` limit within each input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(output_column, row_number).where(col(output_column) <= limit)


def compute_medians(
    rows: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute ``value_count``, exact ``median`` and ``lower_median`` of non-null durations per key.

    Rows are first aggregated into a histogram. Durations are whole or half seconds, so the sort
    size for a key depends on the range of its values rather than on its row count.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy(value_column)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = rows.groupBy(*keys, value_column).agg(count("*").alias("_rows"))
    midpoint_offset = 2 * F.sum("_rows").over(cumulative_window) - F.sum("_rows").over(
        full_window
    )
    lower = F.min(when(col("_past_middle") >= 0, col(value_column)))
    upper = F.min(when(col("_past_middle") > 0, col(value_column)))
    return (
        histogram.withColumn("_past_middle", midpoint_offset)
        .groupBy(*keys)
        .agg(
            *alias_columns(
                value_count=F.sum("_rows"),
                lower_median=lower,
                median=(lower + upper) / 2,
            )
        )
    )
