"""Per-line cursors that track the request time from which the next incremental run resumes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from taktline.functions.clock import (
    date_literal,
    floor_time,
    parse_timestamp,
    seconds_between,
    format_time_of_day,
)
from taktline.functions.columns import alias_columns
from taktline.operators.lookup import Lookup
from taktline.plans.correlation import LINE_KEYS
from taktline.sources.files import CURSOR_WRITES
from taktline.sources.logs import READINGS, REQUESTS, PlantEvents

CURSOR_COLUMN = "last_processed_time"


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse the saved checkpoint timestamps and flag each write as valid or invalid.

    A misparsed cursor would skip or reprocess data, so values are never trimmed or inferred.
    Malformed values produce nulls instead of failing the job.
    """
    writes = CURSOR_WRITES.read(spark, data_dir)
    parsed = writes.select(
        "write_id", "line_id", parse_timestamp(CURSOR_COLUMN).alias("parsed_time")
    )
    return parsed.distinct().select(
        "write_id",
        "line_id",
        isnotnull("parsed_time").alias("is_valid"),
        "parsed_time",
        floor_time("parsed_time").alias("whole_second"),
    )


def parse_valid_writes(writes: DataFrame) -> DataFrame:
    """Parse checkpoint timestamps, truncate them to whole seconds and drop invalid writes."""
    return writes.withColumn(
        CURSOR_COLUMN, floor_time(parse_timestamp(CURSOR_COLUMN))
    ).where(isnotnull(CURSOR_COLUMN))


def get_latest_request_cursors(rows: DataFrame) -> DataFrame:
    """Return a cursor at each line's latest request in the given matched windows or facts."""
    return rows.groupBy("line_id").agg(F.max("timestamp_conveyor").alias(CURSOR_COLUMN))


def compute_cursor_progress(windows: DataFrame) -> DataFrame:
    """Compute each line's cursor and count the unmatched requests before and after it.

    ``windows`` must be the unfiltered output of ``windows_with_scans``. It is read twice.
    """
    request_time = col("timestamp_conveyor")
    is_unmatched = isnull("code_timestamp")
    cursors = Lookup(
        get_latest_request_cursors(windows.where(~is_unmatched)), LINE_KEYS
    )
    return (
        cursors.join(windows, "left")
        .groupBy("line_id", CURSOR_COLUMN)
        .agg(
            count_if(isnull(CURSOR_COLUMN) | (request_time > col(CURSOR_COLUMN))).alias(
                "pending_requests"
            ),
            count_if(is_unmatched & (request_time < col(CURSOR_COLUMN))).alias(
                "skipped_requests"
            ),
        )
    )


def reconcile_cursors(saved_cursors: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile each line's cursor with its facts, reporting ``saved_cursor`` and ``outcome``."""
    saved_cursor = col("saved_cursor")
    fact_cursor = col(CURSOR_COLUMN)
    outcome = (
        when(fact_cursor.isNull(), "no_facts")
        .when(saved_cursor.isNull(), "initialized")
        .when(saved_cursor > fact_cursor, "pulled_back")
        .when(saved_cursor < fact_cursor, "advanced")
        .otherwise("unchanged")
    )
    return (
        saved_cursors.select("line_id", fact_cursor.alias("saved_cursor"))
        .join(get_latest_request_cursors(facts), "line_id", "full")
        .withColumns(
            {CURSOR_COLUMN: coalesce(fact_cursor, saved_cursor), "outcome": outcome}
        )
    )


class ResumePositions:
    """Per-line resume positions for an incremental run.

    Each line resumes from its cursor, falling back to ``start_day`` and then to its first event.
    The request at the cursor is reprocessed so that an in-progress cycle gets its remaining rows.
    With ``only_listed``, lines not in ``cursors`` are skipped. ``dates`` holds the cursor dates.
    """

    def __init__(
        self,
        cursors: DataFrame | None,
        start_day: dt.date | None = None,
        *,
        only_listed: bool = False,
    ) -> None:
        self._start_day = start_day
        self._join = "inner" if only_listed else "left"
        self._starts, self.dates = None, set()
        if cursors is not None:
            cursor_columns = alias_columns(
                _start=col(CURSOR_COLUMN),
                _date=to_date(CURSOR_COLUMN),
                _clock=format_time_of_day(CURSOR_COLUMN),
            )
            dates = collect_set(col("_date").cast("string"))
            self._starts = Lookup(
                cursors.select("line_id", *cursor_columns), LINE_KEYS, dates=dates
            )
            self.dates = set(map(dt.date.fromisoformat, self._starts.measured["dates"]))

    def pending(self, events: PlantEvents) -> PlantEvents:
        """Return the events at or after each line's resume position."""
        event_date = col("event_date")
        if self._start_day:
            events = events.where(
                event_date >= date_literal(min([self._start_day, *self.dates]))
            )
        # Valid time strings sort chronologically, so already processed readings need no parsing.
        is_pending_on_cursor_date = (event_date == col("_date")) & (
            col(READINGS.time_column) >= col("_clock")
        )
        return PlantEvents(
            self.due(events.requests, "event_time"),
            self.due(events.scans, "event_time"),
            self._keep(
                events.readings,
                event_date,
                (event_date > col("_date")) | is_pending_on_cursor_date,
            ),
        )

    def due(self, rows: DataFrame, time_column: str) -> DataFrame:
        """Return the rows whose ``time_column`` is at or after their line's resume position."""
        return self._keep(rows, to_date(time_column), col(time_column) >= col("_start"))

    def _keep(
        self, rows: DataFrame, date: Column, cursor_condition: Column
    ) -> DataFrame:
        start_day_condition = date >= self._start_day if self._start_day else lit(True)
        if self._starts is None:
            return rows.where(start_day_condition)
        is_pending = when(isnull("_start"), start_day_condition).otherwise(
            cursor_condition
        )
        return (
            self._starts.join(rows, self._join)
            .where(is_pending)
            .drop("_start", "_date", "_clock")
        )


def find_events_behind_cursors(events: PlantEvents, cursors: DataFrame) -> DataFrame:
    """Return the distinct events skipped when resuming from ``cursors``, with ``seconds_behind``.

    A request exactly at the cursor is reprocessed, so it is excluded. A scan or reading at the
    cursor belongs to the previous window, so it is included.
    """
    cursor_lookup = Lookup(
        cursors.select("line_id", col(CURSOR_COLUMN).alias("cursor_time")), LINE_KEYS
    )
    min_seconds_behind = when(col("source_table") == REQUESTS.name, 1).otherwise(0)
    return (
        cursor_lookup.join(events.stacked())
        .select("source_table", "source_id", "line_id", "event_time", "cursor_time")
        .withColumn("seconds_behind", seconds_between("event_time", "cursor_time"))
        .where(col("seconds_behind") >= min_seconds_behind)
        .distinct()
    )
