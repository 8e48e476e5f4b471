"""End-to-end pipeline that builds facts, statistics and cursors from the raw logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from taktline.jobs.ledger import Ledger
from taktline.jobs.lookups import has_code_index, update_code_index
from taktline.jobs.maintenance import measure_tables, union_table_summaries
from taktline.jobs.passes import Pass, Schedule, warning_duty
from taktline.jobs.publishing import publish_changes
from taktline.jobs.statistics import refresh_stale_statistics
from taktline.jobs.totals import FACT_COUNTS, FactCounts, count_statistics
from taktline.jobs.warning_log import WARNINGS
from taktline.plans.catalog import ProductCatalog
from taktline.plans.correlation import read_inputs
from taktline.rules import DEFAULT_RULES, Rules
from taktline.sinks.warehouse import Warehouse
from taktline.sources.logs import PlantEvents


def process_logs(
    warehouse: Warehouse,
    events: PlantEvents,
    catalog: ProductCatalog,
    start_day: dt.date | None = None,
    *,
    ledger: bool = False,
) -> None:
    """Run an incremental batch, log its warnings and refresh statistics where facts changed.

    Cursors are committed last, so a run that fails at any step is safe to retry. Lost cursors are
    recovered from the facts. Fact counts are reported before and after the run.
    """

    def refresh_statistics(run: Pass) -> None:
        refresh_stale_statistics(warehouse, catalog, run.additions)
        if has_code_index(warehouse):
            update_code_index(warehouse)

    def update_fact_counts(run: Pass) -> None:
        counts = FactCounts(warehouse, run)
        counts.save()
        counts.report("end")

    warehouse.data_tables()
    schedule = Schedule(warehouse)
    hooks = [
        refresh_statistics,
        update_fact_counts,
        warning_duty(warehouse.open(WARNINGS)),
    ]
    if ledger:
        hooks.append(Ledger(schedule).enter)
    FactCounts(warehouse).report("start")
    schedule.run(events, catalog, *hooks, start_day=start_day)


def full_processing_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_day: dt.date | None = None,
    rules: Rules = DEFAULT_RULES,
    ledger: bool = False,
    publish: bool = False,
    prefix: str | None = None,
) -> DataFrame:
    """Update every stored table from the logs. This is the entry point for scheduled runs.

    Lines without a cursor start on ``start_day``, or at their first request if it is None. Returns
    row and cycle counts per table and date for reconciliation. With ``ledger``, the run also
    maintains the ``scheduled_pass_ledger`` table. With ``publish``, it finishes by publishing the
    statistics for changed dates to catalog tables named ``prefix`` plus the table name, where each
    date is updated atomically for readers.
    """
    warehouse = Warehouse(spark, output_dir, rules)
    process_logs(warehouse, *read_inputs(spark, data_dir), start_day, ledger=ledger)
    if publish:
        publish_changes(warehouse, prefix)
    fact_counts = (
        warehouse.open(FACT_COUNTS).read().select("process_date", "row_count", "cycles")
    )
    fact_summary = union_table_summaries([warehouse.facts], [fact_counts])
    return fact_summary.unionByName(count_statistics(warehouse))


def table_size_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the five data tables and report their row counts and sizes, largest first."""
    warehouse = Warehouse(spark, output_dir)
    process_logs(warehouse, *read_inputs(spark, data_dir))
    return measure_tables(warehouse.data_tables())
