"""Table maintenance: row counts, size reports and compaction."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    posexplode,
    sort_array,
    struct,
    zeroifnull,
)

from taktline.functions.columns import alias_columns
from taktline.sinks.published import PublishedTable
from taktline.sinks.table import Table, TableSpec
from taktline.sinks.warehouse import Warehouse
from taktline.workspace import run_concurrently

MEBIBYTE = 1024**2

AnyTable = Table | PublishedTable


def union_table_summaries(
    tables: Sequence[AnyTable], summaries: Iterable[DataFrame]
) -> DataFrame:
    """Union the per-table summaries, adding a ``table_name`` column."""
    labelled_dfs = (
        summary.select(lit(table.spec.name).alias("table_name"), "*")
        for table, summary in zip(tables, summaries)
    )
    return reduce(lambda acc, df: acc.unionByName(df), labelled_dfs)


def _cycle_count(spec: TableSpec) -> Column:
    """Return an aggregate expression that counts the cycles represented by a data table's rows."""
    if "total_processes" in spec.names:
        return zeroifnull(F.sum("total_processes"))
    if "timestamp_equipment" in spec.names:
        return count_distinct("line_id", "timestamp_conveyor")
    return count("*")


def count_per_date(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Return ``row_count`` and ``cycles`` per date for the given rows of a data table."""
    grouped = df.groupBy(col(spec.date_column).alias("process_date"))
    return grouped.agg(*alias_columns(row_count=count("*"), cycles=_cycle_count(spec)))


def count_stored_rows_per_date(tables: Sequence[AnyTable]) -> DataFrame:
    """Count stored rows and cycles per table and date for reconciliation."""
    return union_table_summaries(
        tables, (count_per_date(table.spec, table.scan()) for table in tables)
    )


def measure_tables(tables: Sequence[Table]) -> DataFrame:
    """Return each table's ``row_count`` and ``size_mb``, ranked by descending size."""
    sizes = union_table_summaries(tables, map(_size, tables))
    entry = struct((-col("size_mb")).alias("falling_size"), *sizes.columns)
    ranked = sizes.agg(sort_array(collect_list(entry)).alias("tables"))
    return ranked.select(posexplode("tables").alias("place", "entry")).select(
        *(f"entry.{name}" for name in sizes.columns),
        (col("place") + 1).alias("size_rank"),
    )


def _size(table: Table) -> DataFrame:
    size_df = table.files().agg(F.round(zeroifnull(F.sum("bytes")) / MEBIBYTE, 2))
    return (
        table.scan()
        .agg(count("*").alias("row_count"))
        .withColumn("size_mb", size_df.scalar())
    )


def compact_all(tables: Sequence[Table]) -> DataFrame:
    """Compact each table in place and report its row and file counts before and after.

    A table that fails keeps its files. The others are still compacted before the error is raised.
    """
    tasks = (partial(_compact, table) for table in tables)
    return union_table_summaries(tables, run_concurrently(tables[0].spark, *tasks))


def compact_warehouse(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compact the small files that frequent runs leave in the five data tables."""
    return compact_all(Warehouse(spark, output_dir).data_tables())


def _compact(table: Table) -> DataFrame:
    rows_before = table.scan().count()
    files_before = table.files().count()
    table.compact()
    return table.scan().agg(
        *alias_columns(
            rows_before=lit(rows_before).cast("bigint"),
            rows_after=count("*"),
            cycles=_cycle_count(table.spec),
            files_before=lit(files_before).cast("bigint"),
            files_after=lit(table.files().count()).cast("bigint"),
        )
    )
