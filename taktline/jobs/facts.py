"""Jobs that update the facts table and the per-line cursors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    count,
    isnotnull,
    lit,
    localtimestamp,
    to_date,
    xxhash64,
)

from taktline import defaults
from taktline.jobs.warning_log import log_warnings
from taktline.operators.lookup import Lookup
from taktline.plans.catalog import ProductCatalog
from taktline.plans.correlation import (
    WindowSelection,
    add_product_descriptions,
    match_scans,
    read_facts,
    read_inputs,
    windows_with_scans,
)
from taktline.plans.cursors import (
    CURSOR_COLUMN,
    ResumePositions,
    find_events_behind_cursors,
    compute_cursor_progress,
    get_latest_request_cursors,
    reconcile_cursors,
    parse_valid_writes,
)
from taktline.plans.cycles import build_cycles
from taktline.plans.statistics import summarize_fact_table
from taktline.rules import DEFAULT_RULES, Rules
from taktline.sinks.table import Table, TableSpec, by_date
from taktline.sinks.warehouse import FACTS, Warehouse
from taktline.sources.files import CURSOR_WRITES
from taktline.sources.logs import REQUESTS, SCANS, PlantEvents
from taktline.workspace import materialize

LINE_SECOND = ["line_id", "timestamp_equipment"]
LINE_DAY = ["line_id", "event_date"]

LATE_EVENTS = TableSpec(
    "late_events",
    """source_table string, source_id bigint, line_id bigint, event_time timestamp_ntz,
    cursor_time timestamp_ntz, seconds_behind bigint""",
    key=("source_table", "source_id"),
    partitioning=by_date("event_date", of="event_time"),
)


class IncrementalBatch:
    """The request windows and facts of one run, starting at each line's resume position.

    ``dates_in_reach`` covers every date that can hold stored facts at or after those positions.
    """

    def __init__(
        self,
        events: PlantEvents,
        catalog: ProductCatalog,
        positions: ResumePositions,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        pending = positions.pending(events)
        self._starts = positions
        self._rules = rules
        self._catalog = catalog
        self._taken = WindowSelection.of(
            windows_with_scans(pending.requests, pending.scans, rules)
        )
        self._readings, self.windows = pending.readings, self._taken.windows
        self._facts = add_product_descriptions(
            self._taken.facts(self._readings), catalog
        )
        self._dates = {start_date for start_date, _ in self._taken.spans}
        self.dates_in_reach = self._dates | positions.dates

    def add_facts(
        self, table: Table, keys: DataFrame | None = None, **extra_columns: Column
    ) -> DataFrame:
        """Append facts with new keys, adding ``extra_columns``, and return the existing keys.

        Only stored facts at or after the resume positions can conflict. That is usually one window
        per line, so their keys are broadcast to avoid shuffling the new facts. Pass those ``keys``,
        if already available, to avoid reading them from the table.
        """
        if table.is_empty():
            table.append(self._facts.withColumns(extra_columns))
            # The table now holds only this batch, so read it back instead of correlating again.
            self._facts = table.read()
            return table.read([]).select(*FACTS.key)
        keys = table.read(self.dates_in_reach) if keys is None else keys
        existing_keys = Lookup(self.within_reach(keys), FACTS.key)
        new_facts = existing_keys.join(self._facts, "anti", skewed=False)
        table.append_within(new_facts.withColumns(extra_columns), self._dates)
        return existing_keys.table

    def within_reach(self, facts: DataFrame) -> DataFrame:
        """Return the keys of the ``facts`` at or after the resume positions."""
        return self._starts.due(facts.select(*FACTS.key), "timestamp_conveyor")

    def add_new_seconds(self, warehouse: Warehouse) -> None:
        """Like ``add_facts``, but skip any (line, second) already stored under any request.

        Stored and incoming timestamps are first compared by a checksum per line and day. Only
        mismatched days are joined, so a rerun neither copies nor shuffles the stored keys.
        """
        if warehouse.facts.is_empty() and warehouse.archive() is None:
            self.add_facts(warehouse.facts)
            return
        stored_keys = warehouse.all_facts().select(LINE_SECOND)
        mismatched_days = Lookup(
            find_mismatched_days(stored_keys, self._facts), LINE_DAY, days=count("*")
        )
        if mismatched_days.measured["days"]:
            incoming_facts = self._taken.facts(
                mismatched_days.join(self._readings, "semi")
            )
            keys_to_skip = mismatched_days.join(
                stored_keys.withColumn("event_date", _reading_date()), "semi"
            )
            new_facts = incoming_facts.join(
                keys_to_skip.hint("merge"), LINE_SECOND, "anti"
            )
            warehouse.facts.append_within(
                add_product_descriptions(new_facts, self._catalog), self._dates
            )

    def add_warnings(self, table: Table, run_number: int) -> None:
        """Log the warnings for this batch's requests under ``run_number``."""
        cycles = build_cycles(self._facts, self._rules)
        log_warnings(table, self._taken, cycles, run_number, self._rules)

    def cursors(self) -> DataFrame:
        """Return the new cursor for each line that matched a scan."""
        return get_latest_request_cursors(self._taken.matched())

    def move_cursors(self, table: Table) -> None:
        """Commit the batch by advancing the cursors. Call this after all other writes.

        A failed run then leaves the cursors unchanged, so the next run retries the same requests.
        """
        store_cursors(table, self.cursors())


def find_mismatched_days(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return each line and ``event_date`` where the two inputs' reading timestamps differ."""
    timestamps = stored_df.select(LINE_SECOND).union(incoming_df.select(LINE_SECOND))
    by_line_day = timestamps.groupBy("line_id", _reading_date().alias("event_date"))
    checksums = by_line_day.agg(
        bit_xor(xxhash64("timestamp_equipment")).alias("digest")
    )
    return checksums.where("digest != 0").drop("digest")


def _reading_date() -> Column:
    return to_date("timestamp_equipment")


def load_cursors(table: Table) -> DataFrame | None:
    """Return the stored cursors, or None if the table is empty."""
    return None if table.is_empty() else table.read()


def store_cursors(table: Table, cursors: DataFrame, *, forward: bool = False) -> None:
    """Upsert the given cursors. With ``forward``, only apply updates that advance a cursor."""
    if not table.is_empty():
        cursors = cursors.join(table.read(), ["line_id", CURSOR_COLUMN], "anti")
    audit_columns = {
        "write_id": lit(None).cast("bigint"),
        "updated_at": localtimestamp(),
    }
    table.upsert(
        cursors.withColumns(audit_columns), order=[CURSOR_COLUMN] if forward else []
    )


def import_cursor_writes(table: Table, writes: DataFrame) -> None:
    """Upsert checkpoint writes into the cursors. The latest wins, even if it rewinds a cursor."""
    table.upsert(parse_valid_writes(writes), order=("updated_at", "write_id"))


def correlate_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Correlate the three logs into the facts table, the source of all statistics, and return it.

    All requests are processed regardless of the cursors. An existing (line, second) is skipped and
    never updated, even if a late request or scan would now assign it to another cycle. The job is
    therefore idempotent and never stores a reading twice.
    """
    warehouse = Warehouse(spark, output_dir, rules)
    batch = IncrementalBatch(
        *read_inputs(spark, data_dir), ResumePositions(None), rules
    )
    batch.add_new_seconds(warehouse)
    batch.move_cursors(warehouse.cursors)
    return warehouse.facts.read()


def resume_from_cursor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_day: dt.date = defaults.START_DAY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Resume from an interrupted run's checkpoints and return the stored facts.

    A line with no valid checkpoint starts on ``start_day``. Earlier requests are not reprocessed.
    """
    warehouse = Warehouse(spark, output_dir, rules)
    import_cursor_writes(warehouse.cursors, CURSOR_WRITES.read(spark, data_dir))
    positions = ResumePositions(load_cursors(warehouse.cursors), start_day)
    batch = IncrementalBatch(*read_inputs(spark, data_dir), positions, rules)
    batch.add_facts(warehouse.facts)
    batch.move_cursors(warehouse.cursors)
    return warehouse.facts.read()


def upsert_cursor_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the checkpoint write history into one stored cursor per line.

    The latest valid write wins even if it moves the cursor backwards, since that is how a line is
    rewound.
    """
    cursor_table = Warehouse(spark, output_dir).cursors
    import_cursor_writes(cursor_table, CURSOR_WRITES.read(spark, data_dir))
    return cursor_table.read()


def advance_cursor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set each line's cursor to its latest request with a scan, and count unmatched requests.

    Unmatched requests after the cursor may still get a scan; those before it are abandoned. No
    facts are written, and later runs at the same location skip everything before these cursors.
    """
    requests = REQUESTS.read_events(spark, data_dir)
    scans = SCANS.read_events(spark, data_dir)
    windows = windows_with_scans(requests, scans)
    timestamps = materialize(
        windows.select("line_id", "timestamp_conveyor", "code_timestamp")
    )
    progress = materialize(compute_cursor_progress(timestamps))
    store_cursors(
        Warehouse(spark, output_dir).cursors, progress.where(isnotnull(CURSOR_COLUMN))
    )
    return progress


def recover_cursor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reset each cursor to its line's latest stored fact and report the direction of the change.

    A cursor ahead of the facts would leave a permanent gap. Lines without facts keep their cursor.
    """
    warehouse = Warehouse(spark, output_dir)
    import_cursor_writes(warehouse.cursors, CURSOR_WRITES.read(spark, data_dir))
    facts = _stored_or_fresh_facts(spark, data_dir, output_dir)
    recovered_cursors = materialize(reconcile_cursors(warehouse.cursors.read(), facts))
    store_cursors(warehouse.cursors, recovered_cursors)
    return recovered_cursors


def processing_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a one-row summary of the facts: row, request and scan counts, and the time range."""
    return summarize_fact_table(_stored_or_fresh_facts(spark, data_dir, output_dir))


def _stored_or_fresh_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Read the facts at ``output_dir``, or compute them from the logs if it is None (trial run)."""
    if output_dir is None:
        return read_facts(spark, data_dir)
    return Warehouse(spark, output_dir, read_only=True).facts.read()


def late_event_handling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.datetime = defaults.CUTOFF,
) -> DataFrame:
    """Store late events: rows logged at or after ``cutoff`` but behind the cursors as of that time.

    Later runs will not process these rows, so the table shows how much a backfill would recover.
    """
    events = PlantEvents.read(spark, data_dir)
    prior_events = events.known_before(cutoff)
    cursors = get_latest_request_cursors(
        match_scans(prior_events.requests, prior_events.scans)
    )
    late_events_table = Warehouse(spark, output_dir).open(LATE_EVENTS)
    late_events_table.insert_new(
        find_events_behind_cursors(events.logged_since(cutoff), cursors)
    )
    return late_events_table.read()
