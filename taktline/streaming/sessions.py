"""Sessionize streaming scan events into operators' actual working sessions.

Scans in the same half-hour slot can never be more than the session gap apart. They are therefore
pre-aggregated per slot, and sessions are built from at most 48 slots per operator and day, even
for a badge that is in use on many lines at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    count_if,
    date_sub,
    isnotnull,
    lag,
    least,
    to_date,
    when,
)

from taktline.functions.clock import (
    MINUTE,
    to_clamped_date,
    date_literal,
    floor_time,
    seconds_between,
)
from taktline.functions.columns import alias_columns
from taktline.operators.lookup import Lookup
from taktline.sinks.table import TableSpec, by_date
from taktline.sources.logs import SCANS
from taktline.streaming.job import StreamingJob
from taktline.workspace import materialize_with_metrics

# An inactivity gap longer than this ends a session.
SESSION_GAP_SECONDS = 30 * MINUTE

OPERATOR_KEY = ["operator_id"]

SLOTS = TableSpec(
    "scan_slots",
    """operator_id string, slot timestamp_ntz, line_id bigint, scans bigint,
    first_scan timestamp_ntz, last_scan timestamp_ntz""",
    key=("operator_id", "slot", "line_id"),
    partitioning=by_date("process_date", of="slot"),
    time="slot",
)


def count_scans_per_slot(scans: DataFrame) -> DataFrame:
    """Return the distinct scan count and first and last scan time per operator, slot and line."""
    event_time = col("event_time")
    aggregates = alias_columns(
        scans=count_distinct("scan_id"),
        first_scan=F.min(event_time),
        last_scan=F.max(event_time),
    )
    slot = floor_time(event_time, SESSION_GAP_SECONDS).alias("slot")
    return (
        scans.where(isnotnull("operator_id"))
        .groupBy(*OPERATOR_KEY, slot, "line_id")
        .agg(*aggregates)
    )


def sessionize_slots(slots: DataFrame) -> DataFrame:
    """Group each operator's slots into sessions by inactivity gap. ``slots`` is read twice."""
    operator_window = Window.partitionBy(*OPERATOR_KEY).orderBy("slot")
    gap_seconds = seconds_between(lag("closed").over(operator_window), "opened")
    session_ids = (
        slots.groupBy(*OPERATOR_KEY, "slot")
        .agg(*alias_columns(opened=F.min("first_scan"), closed=F.max("last_scan")))
        .withColumn("follows_break", gap_seconds > SESSION_GAP_SECONDS)
        .select(
            *OPERATOR_KEY,
            "slot",
            count_if("follows_break").over(operator_window).alias("session"),
        )
    )
    return (
        slots.join(session_ids, [*OPERATOR_KEY, "slot"])
        .groupBy(*OPERATOR_KEY, "session")
        .agg(
            *alias_columns(
                session_start=F.min("first_scan"),
                session_end=F.max("last_scan"),
                scan_count=F.sum("scans"),
                line_count=count_distinct("line_id"),
            )
        )
        .drop("session")
    )


class OperatorSessionsStream(StreamingJob):
    """Extend sessions incrementally, merging them when a late scan closes the gap between them."""

    logs = (SCANS,)
    result = TableSpec(
        "operator_sessions",
        """operator_id string, session_start timestamp_ntz, session_end timestamp_ntz,
        scan_count bigint, line_count bigint""",
        key=("operator_id", "session_end"),
        partitioning=by_date("end_date", of="session_end"),
    )

    def update(self, batch: DataFrame) -> None:
        scope = self.archive.revise_hours(batch)
        slots_table = self.state.open(SLOTS)
        scope.apply(
            slots_table,
            count_scans_per_slot(scope.restrict(scope.events.scans, "event_time")),
        )
        if not scope.dates:
            return

        # The cutoff is the day before the batch's first date; sessions that ended earlier cannot
        # change. Recompute the rest for the batch's operators, from their earliest session start.
        cutoff_date = to_clamped_date(date_sub(date_literal(min(scope.dates)), 1))
        candidate_sessions = self.table.scan().where(col("end_date") >= cutoff_date)
        start_dates = Lookup(
            batch.select(OPERATOR_KEY)
            .distinct()
            .join(candidate_sessions, OPERATOR_KEY, "left")
            .groupBy(OPERATOR_KEY)
            .agg(least(F.min(to_date("session_start")), cutoff_date).alias("since")),
            OPERATOR_KEY,
            oldest=F.min("since"),
        )
        min_start_date = date_literal(start_dates.measured["oldest"])
        recent_slots = slots_table.scan().where(col("process_date") >= min_start_date)
        affected_slots, metrics = materialize_with_metrics(
            start_dates.join(recent_slots).where(col("process_date") >= col("since")),
            dates=collect_set(
                when(col("process_date") >= cutoff_date, col("process_date"))
            ),
        )
        sessions = sessionize_slots(affected_slots).where(
            to_date("session_end") >= cutoff_date
        )
        self.table.replace(sessions, metrics["dates"], scope=start_dates)


def stream_operator_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Derive operators' actual working sessions from the scan stream."""
    return OperatorSessionsStream(spark, data_dir, output_dir).run(live=live)
