"""Correct the output of incremental passes for late-arriving rows.

Passes log the lines and dates of late rows, so a repair only checks the data they could affect. It
audits the full history on request, or when that log is insufficient: the warehouse was not
populated by a pass, the source logs were rewritten, or the rules or catalog have changed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    struct,
    to_date,
    zeroifnull,
)

from taktline import defaults
from taktline.functions.clock import to_clamped_date
from taktline.functions.columns import alias_columns, row_hash
from taktline.jobs.file_index import with_file_index
from taktline.jobs.full_run import process_logs
from taktline.jobs.maintenance import union_table_summaries
from taktline.jobs.passes import LATE_ROWS, Schedule
from taktline.jobs.replay import PASS_CUTOFFS
from taktline.jobs.statistics import (
    refresh_stale_statistics,
    build_refreshed_calendar,
    get_pending_fact_changes,
)
from taktline.operators.lookup import Lookup, build_pushdown_filter
from taktline.plans.catalog import ProductCatalog
from taktline.plans.correlation import (
    CycleFilter,
    Dates,
    WindowSelection,
    select_windows_and_readings,
    add_product_descriptions,
    match_scans,
    read_inputs,
)
from taktline.plans.cycles import build_process_rows, build_stored_cycles
from taktline.plans.nearest import find_previous_requests
from taktline.plans.statistics import (
    compute_daily_metrics,
    day_totals,
    operator_figures,
    product_figures,
)
from taktline.rules import DEFAULT_RULES, Rules
from taktline.sinks.journal import Journal
from taktline.sinks.table import Table
from taktline.sinks.warehouse import FACTS, Warehouse
from taktline.sources.arrivals import Arrivals
from taktline.sources.logs import PlantEvents
from taktline.workspace import (
    materialize,
    materialize_as_table,
    materialize_with_metrics,
    run_concurrently,
)

LINE_DAY = ["line_id", "process_date"]


class BackfillCandidates:
    """The lines and dates whose facts may be stale since the repair ``job`` last completed.

    ``line_days`` is None when a full audit is needed. Rows not yet ingested by a pass count as
    late. ``events`` holds the input events, with a file index for date pruning where useful.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        events: PlantEvents,
        catalog: ProductCatalog,
        job: str,
        *,
        audit: bool = False,
    ) -> None:
        schedule = Schedule(warehouse)
        self._repairs = Journal(warehouse.spark, schedule.state.root, job)
        last_pass = schedule.journal.last()
        basis = schedule.basis(catalog)
        self._note = {"pass": last_pass.get("number", 0), "basis": basis}
        last_repair = self._repairs.last() or {"pass": 0, "basis": basis}
        self.line_days, self.events = None, events
        if (
            audit
            or not last_pass
            or {last_pass["basis"], last_repair["basis"]} != {basis}
        ):
            return
        arrivals = Arrivals(events, last_pass["logs"])
        if arrivals.is_continued and last_pass["unbroken_since"] <= last_repair["pass"]:
            passes = range(last_repair["pass"] + 1, last_pass["number"] + 1)
            logged_rows = (
                schedule.state.open(LATE_ROWS)
                .read(passes)
                .select("line_id", "first_event")
            )
            late_rows = logged_rows.union(
                arrivals.events().select("line_id", "event_time")
            )
            self.events = with_file_index(schedule, events, arrivals)
            self.line_days = _find_stale_line_days(late_rows, self.events)

    def done(self) -> None:
        """Mark the repair complete. Until then, a rerun finds the same candidates."""
        self._repairs.add(self._note)


def _find_stale_line_days(late_rows: DataFrame, events: PlantEvents) -> Lookup:
    """Return the lines and dates invalidated by late rows.

    A late row affects its own date and that of the preceding request, whose window may contain it.
    """
    days = late_rows.groupBy("line_id", to_clamped_date("first_event").alias("origin"))
    days, metrics = materialize_with_metrics(
        days.agg(F.min("first_event").alias("time")), origins=collect_set("origin")
    )
    previous_requests = find_previous_requests(
        events.requests_within, days, metrics["origins"]
    ).asks
    date = explode(array("origin", to_date("found"))).alias("process_date")
    stale_line_days = previous_requests.select("line_id", date).dropna().distinct()
    return Lookup(stale_line_days, LINE_DAY, dates=collect_set("process_date"))


def _join_versions(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Full outer join ``old`` and ``new`` by key, with rows as structs for null-safe comparison."""
    row = struct(*old.columns)
    sides = old.select(*key_cols, row.alias("old")), new.select(
        *key_cols, row.alias("new")
    )
    return sides[0].join(sides[1], list(key_cols), "full")


def _change_counts(prefix: str) -> dict[str, Column]:
    """Build aggregate expressions that count added, removed and changed rows."""
    return {
        f"{prefix}_added": count_if(isnull("old")),
        f"{prefix}_removed": count_if(isnull("new")),
        f"{prefix}_changed": count_if(col("old") != col("new")),
    }


def _with_process_date(df: DataFrame) -> DataFrame:
    return df.withColumn("process_date", to_date("timestamp_conveyor"))


def _find_mismatched_line_days(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the lines and dates whose facts differ. Matching row hashes cancel out under XOR."""
    checksum = bit_xor(row_hash(FACTS.names)).alias("digest")
    grouped = stored.unionByName(expected).groupBy(LINE_DAY)
    return grouped.agg(checksum).where("digest != 0").drop("digest")


class Repair:
    """Recomputed facts for the lines and ``dates`` whose stored facts are incorrect.

    ``search_scope`` is a collection of dates, a lookup of candidate lines and dates, or None for
    the full history. One checksum per line and date detects mismatches, and only those are compared
    row by row. Candidates are likely to be incorrect, so they are correlated once and materialized.
    A wider search skips that materialization and recomputes the mismatches.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        events: PlantEvents,
        catalog: ProductCatalog,
        search_scope: Lookup | Dates = None,
    ) -> None:
        self._warehouse = warehouse
        candidates = search_scope if isinstance(search_scope, Lookup) else None
        dates = candidates.measured["dates"] if candidates else search_scope
        stored = warehouse.all_facts(dates)
        if candidates:
            events = events.where(build_pushdown_filter(candidates.table, "line_id"))
        if dates is None:
            matched = match_scans(events.requests, events.scans, rules=warehouse.rules)
            windows, readings = _with_process_date(matched), events.readings
        else:
            windows, readings = select_windows_and_readings(
                events, CycleFilter.of(dates), warehouse.rules
            )
        if candidates:
            windows = candidates.join(windows, "semi")
            stored = candidates.join(stored, "semi")

        def recompute_facts(selection: WindowSelection) -> DataFrame:
            return add_product_descriptions(selection.facts(readings), catalog).select(
                FACTS.names
            )

        selected_windows = WindowSelection.of(windows)
        expected = recompute_facts(selected_windows)
        expected = _with_process_date(
            materialize_as_table(expected) if candidates and dates else expected
        )
        mismatched_line_days = _find_mismatched_line_days(stored, expected)
        self._scope = Lookup(
            mismatched_line_days, LINE_DAY, dates=collect_set("process_date")
        )
        self.dates = self._scope.measured["dates"]
        self._corrected = warehouse.all_facts([])
        if self.dates and candidates:
            self._corrected = self._scope.join(expected, "semi")
        elif self.dates:
            affected_windows = WindowSelection.of(
                self._scope.join(selected_windows.windows, "semi")
            )
            self._corrected = materialize(
                _with_process_date(recompute_facts(affected_windows))
            )

    def changes(self) -> DataFrame:
        """Count the facts that ``store`` will add, remove and change per line and date."""
        stale_facts = self._scope.join(self._warehouse.all_facts(self.dates), "semi")
        key_cols = [*FACTS.key, "process_date"]
        content_hash = row_hash(FACTS.names)
        old = stale_facts.select(*key_cols, content_hash.alias("old"))
        versions = old.join(
            self._corrected.select(*key_cols, content_hash.alias("new")),
            key_cols,
            "full",
        )
        counts = alias_columns(**_change_counts("facts"), facts_after=count("new"))
        return materialize(versions.groupBy(LINE_DAY).agg(*counts))

    def store(self) -> None:
        """Overwrite the affected lines and dates with the corrected facts."""
        if self.dates:
            self._warehouse.replace_facts(self._corrected, self.dates, self._scope)


def backfill(
    warehouse: Warehouse,
    events: PlantEvents,
    catalog: ProductCatalog,
    dates: Dates = None,
    *,
    audit: bool = False,
) -> DataFrame:
    """Recompute facts for ``dates`` (by default the backfill candidates) and overwrite mismatches.

    Also refreshes the warehouse's statistics, if it has any. Returns ``Repair.changes``.
    """
    candidates = BackfillCandidates(
        warehouse, events, catalog, "backfills", audit=audit or dates is not None
    )
    repair = Repair(
        warehouse, candidates.events, catalog, candidates.line_days or dates
    )
    changes = repair.changes()
    repair.store()
    if not warehouse.processes.is_empty():
        refresh_stale_statistics(warehouse, catalog)
    if dates is None:
        candidates.done()
    return changes


def restate(
    warehouse: Warehouse,
    events: PlantEvents,
    catalog: ProductCatalog,
    *,
    audit: bool = False,
) -> DataFrame:
    """Reconcile facts, cycles and statistics with the full logs and return change counts.

    Each table is compared with its expected contents on the dates whose facts changed, or on all
    dates in an audit, so an interrupted run is safe to retry.
    """
    candidates = BackfillCandidates(
        warehouse, events, catalog, "restatements", audit=audit
    )
    Repair(warehouse, candidates.events, catalog, candidates.line_days).store()
    pending_changes = get_pending_fact_changes(warehouse)
    rules = warehouse.rules
    dates = pending_changes.dates if candidates.line_days else None
    cycles = materialize(build_stored_cycles(warehouse.all_facts(dates), rules))
    processes, days, operators, products = tables = warehouse.statistics_tables()

    def build_daily_metrics() -> DataFrame:
        if dates is None:
            return compute_daily_metrics(cycles)
        return build_refreshed_calendar(days, day_totals(cycles), dates)

    *changes, _ = run_concurrently(
        warehouse.spark,
        lambda: _apply_corrections(
            processes, build_process_rows(cycles, catalog, rules), dates
        ),
        lambda: _apply_corrections(days, build_daily_metrics(), None),
        lambda: _apply_corrections(operators, operator_figures(cycles), dates),
        lambda: _apply_corrections(warehouse.cycles, cycles, dates),
    )
    changes.append(
        _apply_corrections(
            products, product_figures(processes.read(dates), catalog), dates
        )
    )
    pending_changes.done()
    candidates.done()
    return union_table_summaries(tables, changes)


def _apply_corrections(table: Table, expected: DataFrame, dates: Dates) -> DataFrame:
    """Sync ``dates`` to ``expected``, writing only differences, and count the changes per date."""
    date_col = table.spec.date_column
    key_cols = list(dict.fromkeys([*table.spec.key, date_col]))
    versions = _join_versions(table.read(dates), expected, key_cols)
    diff, metrics = materialize_with_metrics(
        versions.where(~col("old").eqNullSafe(col("new"))),
        partitions=collect_set(expr(table.spec.partitioning.expression)),
    )
    if metrics["partitions"]:
        corrected = diff.where(isnotnull("new")).select("new.*")
        table.replace(
            corrected, metrics["partitions"], Lookup(diff.select(key_cols), key_cols)
        )
    counts_after = table.read(metrics["partitions"]).groupBy(date_col).count()
    counts = (
        diff.groupBy(date_col)
        .agg(*alias_columns(**_change_counts("rows")))
        .join(counts_after, date_col, "left")
    )
    counts = counts.withColumn("rows_after", zeroifnull("count")).drop("count")
    return materialize(counts.withColumnRenamed(date_col, "process_date"))


def backfill_late_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
    cutoffs: Sequence[dt.datetime] = PASS_CUTOFFS,
    rules: Rules = DEFAULT_RULES,
    audit: bool = False,
) -> DataFrame:
    """Backfill stored facts for rows that arrived behind a cursor and return correction counts.

    Only lines and dates with added, removed or changed facts are listed. ``audit`` checks all lines
    and dates, not just those affected by late rows. Without ``output_dir``, this is a dry run on
    facts produced by replaying passes at ``cutoffs``.
    """
    events, catalog = read_inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, rules)
    if output_dir is None:
        Schedule(warehouse).replay(events, catalog, cutoffs)
    return backfill(warehouse, events, catalog, dates, audit=audit)


def restate_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.datetime = defaults.CUTOFF,
    rules: Rules = DEFAULT_RULES,
    audit: bool = False,
) -> DataFrame:
    """Restate the four statistics tables and report which published dates changed.

    Catalog or rule changes are also applied and trigger an ``audit`` of all dates. Unchanged rows
    keep their ``updated_at``. An empty warehouse is first populated from the rows logged before
    ``cutoff``.
    """
    events, catalog = read_inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, rules)
    if all(table.is_empty() for table in warehouse.data_tables()):
        process_logs(warehouse, events.known_before(cutoff), catalog)
    return restate(warehouse, events, catalog, audit=audit)
