"""Maintain the four statistics tables.

Metrics for a date are always recomputed from all of its cycles. Existing rows are updated in place
and keep their ``created_at``, and rows made obsolete by late-arriving events are deleted. Other
dates are left unchanged.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from taktline import defaults
from taktline.functions.clock import date_literal, in_dates
from taktline.jobs.additions import Additions
from taktline.jobs.cycle_dates import CyclePlacement
from taktline.jobs.file_index import with_file_index
from taktline.jobs.passes import Schedule
from taktline.operators.lookup import Lookup
from taktline.plans.catalog import ProductCatalog
from taktline.plans.correlation import (
    Dates,
    correlate,
    add_product_descriptions,
    read_inputs,
)
from taktline.plans.cycles import (
    build_cycles,
    build_process_rows,
    build_stored_cycles,
    read_cycles,
)
from taktline.plans.statistics import (
    compute_daily_metrics,
    date_range,
    day_totals,
    finalize_daily_metrics,
    operator_figures,
    product_figures,
)
from taktline.rules import DEFAULT_RULES, Rules
from taktline.sinks.journal import ChangeReader, JournalEntry
from taktline.sinks.table import Table
from taktline.sinks.warehouse import ARCHIVED_FACTS, Warehouse
from taktline.workspace import run_concurrently

logger = logging.getLogger(__name__)


def get_pending_fact_changes(warehouse: Warehouse) -> ChangeReader:
    """Return the fact changes not yet applied to the statistics, ignoring archival."""
    return warehouse.facts.changes.reader("statistics", ignoring=ARCHIVED_FACTS.name)


def refresh_stale_statistics(
    warehouse: Warehouse, catalog: ProductCatalog, additions: Additions | None = None
) -> None:
    """Refresh the four statistics tables and the stored cycles for dates whose facts have changed.

    Incremental passes never retract facts, so a late-arriving request can leave a scan's facts on
    both sides of midnight. The scan then counts only toward the later date, and its previous date
    is recomputed too.

    An incremental pass supplies its ``additions``. If the stored cycles are otherwise up to date,
    the additions are merged in without reading the date's earlier facts.
    """
    changes = get_pending_fact_changes(warehouse)
    rules = str(warehouse.rules)
    dates = changes.dates
    watermarks = (
        changes.saved.get("marks", {}) if changes.saved.get("rules") == rules else {}
    )
    if dates is None or warehouse.cycles.is_empty():
        tables = filter(None, (warehouse.facts, warehouse.archive(), warehouse.cycles))
        dates, watermarks = {date for table in tables for date in table.dates()}, {}
    if not dates:
        return
    while True:
        cycles = _get_current_cycles(warehouse, dates, additions, watermarks)
        placement = CyclePlacement(warehouse, cycles, dates)
        if not placement.earlier:
            break
        # Record the dates as pending: once the old process row is deleted, nothing else would
        # show that its date still needs recomputing.
        dates = dates | placement.earlier
        changes.done(postponed=dates)

    cycles = placement.not_moved_on()
    run_concurrently(
        warehouse.spark,
        lambda: refresh_calendar(warehouse.days, day_totals(cycles), dates),
        lambda: _refresh_details(warehouse, cycles, catalog, dates),
        lambda: warehouse.cycles.replace(cycles, dates),
    )
    changes.done(
        rules=rules, marks=additions.marks(watermarks, dates) if additions else {}
    )


def _get_current_cycles(
    warehouse: Warehouse,
    dates: set[dt.date],
    additions: Additions | None,
    watermarks: JournalEntry,
) -> DataFrame:
    """Build cycles from the facts of ``dates``, reusing stored cycles if ``watermarks`` allow."""
    incremental_dates = additions.continued(watermarks) & dates if additions else set()
    facts = warehouse.all_facts(dates - incremental_dates)
    if not incremental_dates:
        return build_stored_cycles(facts, warehouse.rules)
    facts = facts.union(additions.scan(incremental_dates).select(facts.columns))
    return build_stored_cycles(
        facts, warehouse.rules, warehouse.cycles.read(incremental_dates)
    )


def refresh_calendar(
    table: Table, totals: DataFrame, changed_dates: Collection[dt.date]
) -> None:
    """Upsert ``changed_dates`` from their ``day_totals``, keeping the date range contiguous.

    The daily table spans the first to the last date with a cycle. Gaps are zero-filled, and idle
    dates at either end are deleted.
    """
    upserts, deletes = _get_calendar_changes(table.read(), totals, changed_dates)
    if deletes is None:
        return table.upsert(finalize_daily_metrics(totals, upserts))
    table.replace(
        finalize_daily_metrics(totals, upserts),
        scope=Lookup(upserts.union(deletes), ["date"]),
    )


def build_refreshed_calendar(
    table: Table, totals: DataFrame, changed_dates: Collection[dt.date]
) -> DataFrame:
    """Return the full daily table that ``refresh_calendar`` would produce, without writing it."""
    upserts, deletes = _get_calendar_changes(table.read(), totals, changed_dates)
    replaced_dates = upserts if deletes is None else upserts.union(deletes)
    return (
        table.read()
        .join(replaced_dates, "date", "anti")
        .unionByName(finalize_daily_metrics(totals, upserts))
    )


def _get_calendar_changes(
    existing: DataFrame, totals: DataFrame, changed_dates: Collection[dt.date]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the dates to upsert and the dates to delete (``None`` if there are none)."""
    date = col("date")
    is_changed = in_dates("date", changed_dates)
    active_date = when((col("total_processes") > 0) & ~is_changed, date).alias("active")
    known_dates = existing.select(date, active_date).union(totals.select(date, date))
    date_bounds = known_dates.agg(
        F.min("active"), F.max("active"), F.min(date), F.max(date)
    )
    first, last, *known_range = date_bounds.first()
    calendar = date_range(existing.sparkSession, first, last)
    upserts = calendar.join(existing.where(~is_changed), "date", "anti")
    in_range = date.between(date_literal(first), date_literal(last)).eqNullSafe(True)
    return upserts, (
        None if known_range == [first, last] else existing.where(~in_range).select(date)
    )


def _refresh_details(
    warehouse: Warehouse, cycles: DataFrame, catalog: ProductCatalog, dates: Dates
) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.operators.replace_dates(operator_figures(cycles), dates),
        lambda: _refresh_processes_and_products(warehouse, cycles, catalog, dates),
    )


def _refresh_processes_and_products(
    warehouse: Warehouse, cycles: DataFrame, catalog: ProductCatalog, dates: Dates
) -> None:
    """Write the process rows first, then derive the product metrics from the stored rows."""
    processes = warehouse.processes
    processes.replace_dates(build_process_rows(cycles, catalog, warehouse.rules), dates)
    warehouse.products.replace_dates(
        product_figures(processes.read(dates), catalog), dates
    )


def _get_cycles_with_former_dates(
    warehouse: Warehouse, cycles_on: Callable[[Dates], DataFrame], dates: Dates
) -> tuple[DataFrame, Dates]:
    """Return the cycles and dates to write: ``dates`` plus any date their scans have moved from.

    A late-arriving request can claim a scan from the previous date. Unless that date is also
    recomputed, the cycle would be duplicated in the process table.
    """
    if dates is None:
        return cycles_on(dates), dates
    placement = CyclePlacement(warehouse, cycles_on(dates), dates)
    if former_dates := placement.earlier | placement.later:
        return _get_cycles_with_former_dates(
            warehouse, cycles_on, {*dates, *former_dates}
        )
    return placement.cycles, dates


def _get_cycles_for_dates(
    warehouse: Warehouse, cycles_on: Callable[[Dates], DataFrame], dates: Dates
) -> tuple[DataFrame, Dates]:
    """Return the cycles for ``dates`` only, warning about each date a cycle has moved from."""
    placement = CyclePlacement(warehouse, cycles_on(dates), dates)
    for stale_date in sorted(placement.earlier | placement.later):
        logger.warning(
            "%s still holds a cycle that has moved, and needs a refresh too", stale_date
        )
    return placement.cycles, dates


def process_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the process table: one row per cycle with minutes per phase, wait times and flags.

    Incomplete and overlong cycles are flagged, not removed. Returns the rows for ``dates`` (all
    dates by default).
    """
    warehouse = Warehouse(spark, output_dir, rules)
    cycles_on = partial(read_cycles, spark, data_dir, rules=rules)
    cycles, affected_dates = _get_cycles_with_former_dates(warehouse, cycles_on, dates)
    process_rows = build_process_rows(
        cycles, ProductCatalog.read(spark, data_dir), rules
    )
    warehouse.processes.replace_dates(process_rows, affected_dates)
    return warehouse.processes.read(dates)


def daily_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the daily table: plant output, cycle times, wait times and completion rate per date.

    Without ``dates``, it covers every date from the first cycle to the last. Idle dates get a
    zero-filled row to distinguish them from dates that were never computed.
    """
    table = Warehouse(spark, output_dir).days
    daily_metrics = compute_daily_metrics(
        read_cycles(spark, data_dir, dates, rules), dates
    )
    if dates is None:
        table.replace_all(daily_metrics)
        return table.read()
    table.upsert(daily_metrics)
    return table.read().where(in_dates("date", dates))


def operator_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the operator table: output, durations and completion rate per operator and date.

    Badges are matched exactly, and cycles scanned without a badge are excluded.
    """
    table = Warehouse(spark, output_dir).operators
    table.replace_dates(
        operator_figures(read_cycles(spark, data_dir, dates, rules)), dates
    )
    return table.read(dates)


def product_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the product table: output, durations and hourly rate per product and date.

    The process table is refreshed first and the metrics are derived from its rounded minutes, so
    the two tables are always consistent.
    """
    warehouse = Warehouse(spark, output_dir, rules)
    cycles_on = partial(read_cycles, spark, data_dir, rules=rules)
    cycles, affected_dates = _get_cycles_with_former_dates(warehouse, cycles_on, dates)
    _refresh_processes_and_products(
        warehouse, cycles, ProductCatalog.read(spark, data_dir), affected_dates
    )
    return warehouse.products.read(dates)


def refresh_one_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date: dt.date = defaults.TARGET_DATE,
    rules: Rules = DEFAULT_RULES,
    cascade: bool = False,
) -> DataFrame:
    """Recompute a single date in the four statistics tables and return its process rows.

    This is a cheap way to backfill corrected logs. If the warehouse stores facts, the date's facts
    and cycles are also rebuilt so that later runs preserve the correction. Work that ran past
    midnight is attributed to its request's date. By default, no other date is written: if a cycle
    has moved here from another date, that date is logged in a warning and left for the next
    scheduled run. Set ``cascade`` to recompute it as well.
    """
    warehouse = Warehouse(spark, output_dir, rules)
    events, catalog = read_inputs(spark, data_dir)
    if has_facts := not warehouse.facts.is_empty():
        events = with_file_index(Schedule(warehouse), events)

    def cycles_on(target_dates: Dates) -> DataFrame:
        return build_cycles(correlate(events, target_dates, rules), rules)

    cycles, dates = (
        _get_cycles_with_former_dates if cascade else _get_cycles_for_dates
    )(warehouse, cycles_on, [date])
    if has_facts:
        warehouse.replace_facts(
            add_product_descriptions(correlate(events, dates, rules), catalog), dates
        )
    run_concurrently(
        spark,
        lambda: warehouse.days.upsert(compute_daily_metrics(cycles, dates)),
        lambda: _refresh_details(warehouse, cycles, catalog, dates),
    )
    if has_facts:
        warehouse.cycles.replace(cycles, dates)
    return warehouse.processes.read([date])
