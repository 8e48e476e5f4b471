"""Archive old cycles to keep the live facts table small.

The warehouse records its archive location. Jobs that need a date's facts, such as statistics
refreshes and repairs, read both tables, so archiving neither changes metrics nor causes facts to be
reinserted. Streaming jobs do not, so only archive warehouses maintained by scheduled runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, lit, to_date

from taktline import defaults
from taktline.functions.clock import date_literal
from taktline.functions.columns import alias_columns
from taktline.jobs.full_run import process_logs
from taktline.operators.difference import find_missing_rows
from taktline.operators.lookup import Lookup
from taktline.plans.correlation import LINE_KEYS, read_inputs
from taktline.plans.cursors import CURSOR_COLUMN, get_latest_request_cursors
from taktline.rules import DEFAULT_RULES, Rules
from taktline.sinks.table import Table
from taktline.sinks.warehouse import ARCHIVED_FACTS, FACTS, Warehouse


class ArchiveMismatchError(RuntimeError):
    """Raised when archive verification fails. No facts have been deleted from the live table."""


def archive_facts(
    warehouse: Warehouse, before: dt.date, archive_dir: str | None = None
) -> Table:
    """Archive facts with a request date earlier than ``before`` and return the archive table.

    Each line retains its latest cycle and any cycles at or after its cursor. Facts are copied,
    verified in the archive and only then deleted, so the job is safe to rerun after any failure.
    """
    facts = warehouse.facts
    last_entry = warehouse.archiving.last()
    location = (archive_dir or last_entry.get("location") or warehouse.root).rstrip("/")
    if last_entry.get("location", location) != location:
        raise ValueError(f"this location is archived in {last_entry['location']}")
    archive = Table(warehouse.spark, location, ARCHIVED_FACTS)

    cursors = get_latest_request_cursors(facts.read()).union(
        warehouse.cursors.read().select(*LINE_KEYS, CURSOR_COLUMN)
    )
    cursors = Lookup(
        cursors.groupBy(LINE_KEYS).agg(F.min(CURSOR_COLUMN).alias(CURSOR_COLUMN)),
        LINE_KEYS,
    )
    request_time = col("timestamp_conveyor")
    should_archive = (to_date(request_time) < date_literal(before)) & (
        request_time < col(CURSOR_COLUMN)
    )
    candidates = cursors.join(
        facts.scan([date for date in facts.dates() if date < before])
    )
    if (
        dates := candidates.where(should_archive)
        .agg(collect_set("process_date"))
        .first()[0]
    ):
        warehouse.archiving.add({"location": location, "moving": True})
        candidates = cursors.join(facts.read(dates))
        archive.insert_new(candidates.where(should_archive))
        _verify_archive(candidates.where(should_archive), archive.read(dates))
        with facts.changes.signed(ARCHIVED_FACTS.name):
            facts.replace(candidates.where(~should_archive), dates)
    if warehouse.archiving.last().get("moving"):
        warehouse.archiving.add({"location": location, "moving": False})
    return archive


def _verify_archive(expected: DataFrame, archived: DataFrame) -> None:
    line_day = ["line_id", to_date("timestamp_conveyor")]
    if missing_count := find_missing_rows(
        archived, expected, FACTS.names, line_day
    ).count():
        raise ArchiveMismatchError(
            f"{missing_count} facts are missing or different in the archive"
        )


def archive_old_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: dt.date = defaults.ARCHIVE_BEFORE,
    archive_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Archive whole cycles requested before a date and return fact counts per storage tier.

    Each line's latest cycle is retained regardless of age, because incremental passes reread it and
    cursors are recovered from it. Cursors and statistics are unchanged. An empty warehouse is first
    populated from the logs.
    """
    warehouse = Warehouse(spark, output_dir, rules)
    if warehouse.cursors.is_empty():
        process_logs(warehouse, *read_inputs(spark, data_dir))
    archive = archive_facts(warehouse, before, archive_dir)
    time_col = "timestamp_equipment"
    live = warehouse.facts.scan().withColumn("tier", lit("live"))
    archived = archive.scan().withColumn("tier", lit("archive"))
    return (
        archived.union(live.select(archived.columns))
        .groupBy("tier", "line_id", "process_date")
        .agg(
            *alias_columns(
                facts=count("*"), cycles=count_distinct("timestamp_conveyor")
            ),
            *alias_columns(
                first_equipment=F.min(time_col), last_equipment=F.max(time_col)
            ),
        )
    )
