"""The plant's warehouse tables: facts, cursors, cycles and the four statistics tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from taktline.operators.lookup import Lookup
from taktline.rules import DEFAULT_RULES, Rules
from taktline.sinks.journal import Journal
from taktline.sinks.table import Table, TableSpec, by_century, by_date, by_hash
from taktline.sources.files import CYCLES
from taktline.workspace import resolve_output_folder

FACTS = TableSpec(
    "combined_data",
    """line_id bigint, timestamp_conveyor timestamp_ntz, code_timestamp timestamp_ntz,
    timestamp_equipment timestamp_ntz, field_24 bigint, v24_description string,
    is_completed string, product_code string, code_description string, operator_code string,
    order_id string""",
    key=("line_id", "timestamp_conveyor", "code_timestamp", "timestamp_equipment"),
    partitioning=by_date("process_date", of="timestamp_conveyor"),
    time="timestamp_conveyor",
    tracked=True,
    alike=("line_id", "timestamp_conveyor"),
)
ARCHIVED_FACTS = replace(FACTS, name="archived_facts", time=None, tracked=False)

# Columns used to look up stored cycles.
CYCLE_CODES = {
    "operator": "operator_code",
    "order": "order_id",
    "product": "product_code",
}

CURSORS = TableSpec(
    "cursors",
    "line_id bigint, last_processed_time timestamp_ntz, write_id bigint, updated_at timestamp_ntz",
    key=("line_id",),
    partitioning=by_hash("line_id"),
)

STORED_CYCLES = TableSpec(
    CYCLES.name,
    CYCLES.columns,
    key=("line_id", "timestamp_conveyor", "code_timestamp"),
    partitioning=by_date("process_date"),
    time="timestamp_conveyor",
    searched_by=tuple(CYCLE_CODES.values()),
)

PROCESSES = TableSpec(
    "process_statistics",
    """line_id bigint, code_timestamp timestamp_ntz, process_date date, start_time string,
    timestamp_mark timestamp_ntz, product_code string, code_description string,
    operator_code string, order_id string, equipment_records_count bigint,
    total_time_minutes double, production_time_minutes double, wait_time_minutes double,
    conveyor_to_code_minutes double, conveyor_to_equipment_minutes double,
    code_to_start_minutes double, pre_production_time_minutes double, time_side_a_minutes double,
    auto_flip_time_minutes double, manual_flip_time_minutes double, time_side_b_minutes double,
    final_time_minutes double, post_production_time_minutes double, is_incomplete int,
    is_discarded int""",
    key=("line_id", "code_timestamp"),
    partitioning=by_date("process_date"),
    audited=True,
    # Reconstruct the request time. A precision of 0.01 minutes is enough to recover whole seconds.
    time="code_timestamp - CAST(bigint(round(conveyor_to_code_minutes * 60)) AS INTERVAL SECOND)",
    tracked=True,
    searched_by=tuple(CYCLE_CODES.values()),
)

DAYS = TableSpec(
    "daily_statistics",
    """date date, total_processes bigint, average_time_minutes double, max_time_minutes double,
    min_time_minutes double, standard_deviation double, completed_processes bigint,
    incomplete_processes bigint, average_efficiency double, average_wait_time_seconds double,
    max_wait_time_seconds double, min_wait_time_seconds double""",
    key=("date",),
    partitioning=by_century("date"),
    audited=True,
)

OPERATORS = TableSpec(
    "operator_statistics",
    """operator_code string, start_date date, end_date date, total_processes bigint,
    average_time_minutes double, max_time_minutes double, min_time_minutes double,
    standard_deviation double, average_efficiency double, different_products bigint,
    distinct_product_codes bigint, processes_per_hour double""",
    key=("operator_code", "start_date", "end_date"),
    partitioning=by_date("start_date"),
    audited=True,
    tracked=True,
)

PRODUCTS = TableSpec(
    "product_statistics",
    """product_code string, start_date date, end_date date, code_description string,
    total_processes bigint, average_total_time_minutes double,
    average_production_time_minutes double, max_total_time_minutes double,
    min_total_time_minutes double, standard_deviation double, average_efficiency double,
    products_per_hour double""",
    key=("product_code", "start_date", "end_date"),
    partitioning=by_date("start_date"),
    audited=True,
    tracked=True,
)


class Warehouse:
    """An output location whose tables are created or validated on first access.

    ``output_dir`` defaults to a new folder inside the session's shared folder. Jobs that only
    query the tables open them ``read_only``, and streams create them ``by_hour``. All jobs that
    write to the same location should use the same ``rules``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        rules: Rules = DEFAULT_RULES,
        *,
        read_only: bool = False,
        by_hour: bool = False,
    ) -> None:
        self.spark = spark
        self.rules = rules
        self.read_only = read_only
        self.by_hour = by_hour
        self.root = resolve_output_folder(spark, output_dir)

    def open(self, spec: TableSpec) -> Table:
        """Open the table defined by ``spec`` in this warehouse."""
        return Table(
            self.spark, self.root, spec, read_only=self.read_only, by_hour=self.by_hour
        )

    @cached_property
    def facts(self) -> Table:
        return self.open(FACTS)

    @cached_property
    def cursors(self) -> Table:
        return self.open(CURSORS)

    @cached_property
    def cycles(self) -> Table:
        return self.open(STORED_CYCLES)

    @cached_property
    def processes(self) -> Table:
        return self.open(PROCESSES)

    @cached_property
    def days(self) -> Table:
        return self.open(DAYS)

    @cached_property
    def operators(self) -> Table:
        return self.open(OPERATORS)

    @cached_property
    def products(self) -> Table:
        return self.open(PRODUCTS)

    @cached_property
    def archiving(self) -> Journal:
        """The journal of the archive's ``location`` and whether facts are ``moving`` to it."""
        return Journal(self.spark, self.root, ARCHIVED_FACTS.name)

    def archive(self) -> Table | None:
        """Return the archived facts table, or None if nothing has been archived."""
        location = self.archiving.last().get("location")
        return location and Table(
            self.spark, location, ARCHIVED_FACTS, read_only=self.read_only
        )

    def all_facts(self, dates: Collection[dt.date] | None = None) -> DataFrame:
        """Read live and archived facts for ``dates`` (default: all), including ``process_date``."""
        columns = [*FACTS.names, "process_date"]
        live_df = self.facts.scan(dates).select(columns)
        archive = self.archive()
        if archive is None:
            return live_df
        archived_df = archive.scan(dates)
        if self.archiving.last()["moving"]:
            archived_df = archived_df.join(
                live_df.hint("merge"), list(FACTS.key), "anti"
            )
        return live_df.unionByName(archived_df)

    def replace_facts(
        self, df: DataFrame, dates: Collection[dt.date], scope: Lookup | None = None
    ) -> None:
        """Apply ``Table.replace`` to live and archived facts. New rows stay live until archived."""
        archive = self.archive()
        if archive and (archived_dates := set(archive.dates()).intersection(dates)):
            self.facts.changes.announce(archived_dates)
            archive.replace(df.limit(0), archived_dates, scope)
        self.facts.replace(df, dates, scope)

    def statistics_tables(self) -> list[Table]:
        """Return the four statistics tables derived from the facts."""
        return [self.processes, self.days, self.operators, self.products]

    def data_tables(self) -> list[Table]:
        """Return the fact table and the statistics tables."""
        return [self.facts, *self.statistics_tables()]
