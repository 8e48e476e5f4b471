"""Look up stored cycles by operator, order or product without a full table scan.

An index maps each code to the dates on which it occurs, so other partitions are not even listed.
Within a partition, dictionaries and Bloom filters skip row groups that lack the code. Dates that
any job has written since the last index update are scanned directly, so results are complete even
when the index is stale.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, create_map, explode, lit

from taktline import defaults
from taktline.jobs.statistics import process_statistics
from taktline.operators.lookup import Lookup, build_pushdown_filter
from taktline.plans.statistics import date_table
from taktline.sinks.table import Table, TableSpec, by_month
from taktline.sinks.warehouse import CYCLE_CODES, Warehouse
from taktline.workspace import materialize

CODE_DATES = TableSpec(
    "code_dates",
    "lookup_by string, code string, process_date date",
    key=("lookup_by", "code", "process_date"),
    partitioning=by_month("process_date"),
    searched_by=("code",),
)

TRACE_COLUMNS = (
    "lookup_by",
    "line_id",
    "code_timestamp",
    "process_date",
    "start_time",
    "product_code",
    "code_description",
    "operator_code",
    "order_id",
    "total_time_minutes",
    "production_time_minutes",
    "is_incomplete",
    "is_discarded",
)


def has_code_index(warehouse: Warehouse) -> bool:
    """Return whether the warehouse's process table has been indexed."""
    return not Table(
        warehouse.spark, warehouse.root, CODE_DATES, read_only=True
    ).is_empty()


def update_code_index(warehouse: Warehouse) -> None:
    """Reindex the process table dates that changed since the last index update."""
    index = warehouse.open(CODE_DATES)
    changes = warehouse.processes.changes.reader(CODE_DATES.name)
    dates = None if index.is_empty() else changes.dates
    code_map = create_map(
        *(
            arg
            for lookup_by, column in CYCLE_CODES.items()
            for arg in (lit(lookup_by), column)
        )
    )
    entries = warehouse.processes.read(dates).select(explode(code_map), "process_date")
    entries = entries.toDF(*index.columns).dropna().distinct()
    if dates is None:
        index.replace_all(entries)
    elif dates:
        changed_dates_df = date_table(warehouse.spark, dates).toDF("process_date")
        index.replace(entries, scope=Lookup(changed_dates_df, ["process_date"]))
    changes.done()


def find_cycles(
    warehouse: Warehouse,
    lookup_by: str,
    codes: DataFrame | Collection[str | None],
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Return stored process rows whose operator, order or product exactly matches one of ``codes``.

    ``codes`` is a small collection or a single-column DataFrame of any size. Nulls never match.
    ``start`` and ``end`` are optional inclusive date bounds. Nothing is written.
    """
    column = CYCLE_CODES[lookup_by]
    processes = warehouse.processes
    index = warehouse.open(CODE_DATES)
    if not isinstance(codes, DataFrame):
        codes = warehouse.spark.range(1).select(
            explode(lit(list(codes)).cast("array<string>"))
        )
    code_lookup = Lookup(codes.toDF(column).dropna().distinct(), [column])
    pushdown_filter = build_pushdown_filter(code_lookup.table, column)

    def filter_by_codes(df: DataFrame) -> DataFrame:
        return code_lookup.join(df.where(pushdown_filter), "semi")

    start, end = start or dt.date.min, end or dt.date.max
    dates = processes.changes.reader(CODE_DATES.name).dates
    if dates is None or index.is_empty():
        dates = processes.dates()
    else:
        months = [
            month for month in index.dates() if start.replace(day=1) <= month <= end
        ]
        entries = index.read(months).where(col("lookup_by") == lookup_by)
        matched_entries = filter_by_codes(entries.withColumnRenamed("code", column))
        dates |= set(matched_entries.agg(collect_set("process_date")).first()[0])
    cycles = filter_by_codes(
        processes.read([date for date in dates if start <= date <= end])
    )
    return cycles.select(lit(lookup_by).alias("lookup_by"), *processes.columns)


def index_stored_cycles(spark: SparkSession, output_dir: str) -> DataFrame:
    """Update the index used by ``trace_cycles`` and return its entry count per lookup type.

    Once the index exists at a location, ``full_processing_run`` keeps it up to date.
    """
    warehouse = Warehouse(spark, output_dir)
    update_code_index(warehouse)
    return warehouse.open(CODE_DATES).read().groupBy("lookup_by").count()


def trace_cycles(
    spark: SparkSession,
    output_dir: str,
    operator: str | None = None,
    order: str | None = None,
    product: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Return stored cycles for an operator, order or product, optionally within a date range."""
    warehouse = Warehouse(spark, output_dir, read_only=True)
    lookups = zip(CYCLE_CODES, (operator, order, product))
    results = (
        find_cycles(warehouse, lookup_by, [code], start, end)
        for lookup_by, code in lookups
    )
    return reduce(DataFrame.union, results).select(*TRACE_COLUMNS)


def lookup_stored_cycles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    operator: str | None = defaults.OPERATOR,
    start: dt.date | None = defaults.EARLY_CUTOFF.date(),
    end: dt.date | None = defaults.START_DAY,
    order: str | None = defaults.ORDER,
) -> DataFrame:
    """Return an operator's cycles in a period, plus all cycles for an order and for its products.

    A cycle appears once per matching lookup. The logs are read only to populate an empty process
    table.
    """
    warehouse = Warehouse(spark, output_dir)
    if warehouse.processes.is_empty():
        process_statistics(spark, data_dir, warehouse.root)
    update_code_index(warehouse)
    operator_cycles = find_cycles(warehouse, "operator", [operator], start, end)
    order_cycles = materialize(find_cycles(warehouse, "order", [order]))
    product_cycles = find_cycles(
        warehouse, "product", order_cycles.select("product_code")
    )
    return (
        operator_cycles.union(order_cycles).union(product_cycles).select(*TRACE_COLUMNS)
    )
