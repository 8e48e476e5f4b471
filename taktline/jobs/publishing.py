"""Publish the four statistics tables to the Spark catalog so reports can read during updates."""

from __future__ import annotations

import datetime as dt
import logging
import zlib
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from taktline import defaults
from taktline.jobs.maintenance import count_stored_rows_per_date
from taktline.plans.catalog import ProductCatalog
from taktline.plans.correlation import Dates, correlate, read_inputs
from taktline.plans.cycles import build_cycles, build_process_rows
from taktline.plans.statistics import (
    compute_daily_metrics,
    operator_figures,
    product_figures,
)
from taktline.rules import DEFAULT_RULES, Rules
from taktline.sinks.published import StagedWrite, PublishedTable
from taktline.sinks.table import Table
from taktline.sinks.warehouse import DAYS, OPERATORS, PROCESSES, PRODUCTS, Warehouse
from taktline.sources.logs import PlantEvents
from taktline.workspace import materialize, resolve_output_folder, run_concurrently

logger = logging.getLogger(__name__)


class UpdateFailedError(RuntimeError):
    """Raised when an update fails before any of its rows become visible."""


class Publication:
    """The published ``tables`` of an output location, each named ``prefix`` plus the table name.

    The default prefix is derived from the location, so multiple locations can share a catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        prefix: str | None = None,
    ) -> None:
        self._spark = spark
        root = f"{resolve_output_folder(spark, output_dir).rstrip('/')}/published"
        prefix = f"plant_{zlib.crc32(root.encode()):08x}_" if prefix is None else prefix
        specs = (PROCESSES, DAYS, OPERATORS, PRODUCTS)
        self.tables = [
            PublishedTable(spark, root, spec, prefix + spec.name) for spec in specs
        ]

    def update(
        self,
        dfs: list[DataFrame],
        dates: Sequence[Dates] = (None,) * 4,
        approve: Callable[[StagedWrite], None] = lambda draft: None,
    ) -> None:
        """Overwrite each table's ``dates`` with its DataFrame; None overwrites the whole table.

        All four writes are staged and passed to ``approve`` before any is committed. Commits happen
        in order, so the process table changes before the product table.
        """

        def stage_write(
            table: PublishedTable, df: DataFrame, table_dates: Dates
        ) -> StagedWrite:
            try:
                staged_write = table.draft(df, table_dates)
                approve(staged_write)
            except Exception as error:
                logger.error(
                    "%s keeps its rows, as its update failed: %s", table.name, error
                )
                raise UpdateFailedError(table.name) from error
            return staged_write

        tasks = (
            partial(stage_write, *args)
            for args in zip(self.tables, dfs, dates, strict=True)
        )
        for table, staged_write in zip(
            self.tables, run_concurrently(self._spark, *tasks)
        ):
            table.release(staged_write)
            logger.info(
                "%s: published %d partitions", table.name, len(staged_write.changed)
            )

    def copy(self, sources: Sequence[Table], dates: Sequence[Dates]) -> None:
        """Publish each source table for its ``dates``, and the daily table always in full."""
        dates = [
            None if table.spec is DAYS else table_dates
            for table, table_dates in zip(sources, dates)
        ]
        self.update(
            [table.read(table_dates) for table, table_dates in zip(sources, dates)],
            dates,
        )


def publish_changes(warehouse: Warehouse, prefix: str | None = None) -> None:
    """Read and publish only the dates that any job has written since the last publish.

    Only the location's single writer may call this, as an in-progress write would count as done.
    """
    tables = warehouse.statistics_tables()
    readers = [table.changes.reader("published") for table in tables]
    Publication(warehouse.spark, warehouse.root, prefix).copy(
        tables, [r.dates for r in readers]
    )
    for reader in readers:
        reader.done()


def publish_statistics(
    spark: SparkSession, output_dir: str, prefix: str | None = None, dates: Dates = None
) -> DataFrame:
    """Publish a location's stored statistics as catalog tables and return row counts per date.

    Only ``dates`` (default: all) are compared with the published data, and only those that differ
    are rewritten. ``full_processing_run`` can do the same for just the dates that it changes.
    """
    tables = Warehouse(spark, output_dir, read_only=True).statistics_tables()
    publication = Publication(spark, output_dir, prefix)
    publication.copy(tables, [dates] * len(tables))
    return count_stored_rows_per_date(publication.tables)


def _compute_statistics(
    events: PlantEvents, catalog: ProductCatalog, rules: Rules
) -> list[DataFrame]:
    cycles = materialize(build_cycles(correlate(events, rules=rules), rules))
    processes = materialize(build_process_rows(cycles, catalog, rules))
    metrics = (
        compute_daily_metrics(cycles),
        operator_figures(cycles),
        product_figures(processes, catalog),
    )
    return [processes, *metrics]


def _inject_failure(draft: StagedWrite) -> None:
    raise OSError(f"staged failure after writing {len(draft.changed)} partitions")


def publish_statistics_atomically(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str | None = None,
    cutoff: dt.datetime = defaults.CUTOFF,
    skip_failure: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update the published statistics from the logs and report what a reader sees at each stage.

    If all tables are empty, they are first seeded from the logs before ``cutoff``. Unless
    ``skip_failure`` is set, one failure is injected after staging to show that staged rows stay
    invisible and a plain retry succeeds. Use ``full_processing_run`` for scheduled runs.
    """
    events, catalog = read_inputs(spark, data_dir)
    publication = Publication(spark, output_dir, prefix)
    snapshots = []

    def snapshot_counts(stage: str) -> None:
        counts = count_stored_rows_per_date(publication.tables)
        snapshots.append(materialize(counts.select(lit(stage).alias("stage"), "*")))

    if all(table.scan().isEmpty() for table in publication.tables):
        publication.update(
            _compute_statistics(events.known_before(cutoff), catalog, rules)
        )
    snapshot_counts("before")
    statistics_dfs = _compute_statistics(events, catalog, rules)
    if not skip_failure:
        try:
            publication.update(statistics_dfs, approve=_inject_failure)
        except UpdateFailedError:
            snapshot_counts("failed")
    publication.update(statistics_dfs)
    snapshot_counts("after")
    return reduce(DataFrame.union, snapshots)
