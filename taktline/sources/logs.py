"""The plant's three raw logs and the event time used to correlate them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, to_date, when

from taktline.functions.clock import (
    Periods,
    combine_date_time,
    timestamp_ntz_literal,
    floor_time,
    is_time_of_day,
    to_second_number,
    date_time_to_second_number,
    in_date_ranges,
)
from taktline.operators.timeline import DedupPolicy
from taktline.sources.files import Source
from taktline.workspace import run_concurrently


@dataclass(frozen=True)
class Log(Source):
    """A log whose event time is a single timestamp column."""

    id_column: str
    time_column: str

    def is_timed(self) -> Column:
        """Return whether a row has a valid event time; never null."""
        return col(self.time_column).isNotNull()

    def rejection_reason(self) -> Column:
        """Return the rejection reason for a row without a valid event time."""
        return lit("missing_time")

    def event_time(self) -> Column:
        """Return the event time truncated to seconds, or null if it is invalid."""
        return when(self.is_timed(), self._time())

    def event_second(self) -> Column:
        """Convert a valid event time to a second number; see ``to_second_number``."""
        return to_second_number(self.time_column)

    def events(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a valid time and add ``event_time`` and ``event_date``.

        Unlike a filter on the computed time, a filter on ``event_date`` is pushed down to the file
        scan. It also prunes partitions in a log partitioned by that column, such as a cleaned copy.
        """
        time_columns = {"event_time": self._time(), "event_date": self._date_in(df)}
        return df.where(self.is_timed()).withColumns(time_columns)

    def dated(self, df: DataFrame) -> DataFrame:
        """Like ``events``, but keep rows with a date and a malformed time, setting the time to null.

        Timeline operators skip these rows, and can measure daily volume without parsing strings.
        """
        time_columns = {
            "event_time": self.event_time(),
            "event_date": self._date_in(df),
        }
        return df.withColumns(time_columns).where(isnotnull("event_date"))

    def raw_rows(self, *, every_id: bool = False) -> DedupPolicy:
        """Return the timeline deduplication policy: one event per second, or per id if ``every_id``."""
        return DedupPolicy(self.id_column, "event_date", every_id)

    def read_events(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the log rows that have a valid event time; see ``events``."""
        return self.events(self.read(spark, data_dir, "event_date"))

    def read_dated(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the log rows that have an event date; see ``dated``."""
        return self.dated(self.read(spark, data_dir, "event_date"))

    def _date_in(self, df: DataFrame) -> Column:
        return col("event_date") if "event_date" in df.columns else self._date()

    def _time(self) -> Column:
        return floor_time(self.time_column)

    def _date(self) -> Column:
        return to_date(self.time_column)


@dataclass(frozen=True)
class SplitTimeLog(Log):
    """A log whose event time is split into a date column and a time-of-day string column."""

    date_column: str

    def is_timed(self) -> Column:
        return (
            self._date().isNotNull()
            & super().is_timed()
            & is_time_of_day(self.time_column)
        )

    def rejection_reason(self) -> Column:
        return (
            when(self._date().isNull(), "missing_date")
            .when(col(self.time_column).isNull(), "missing_time")
            .otherwise("malformed_time")
        )

    def event_second(self) -> Column:
        return date_time_to_second_number(self.date_column, self.time_column)

    def _time(self) -> Column:
        return combine_date_time(self.date_column, self.time_column)

    def _date(self) -> Column:
        return col(self.date_column)


REQUESTS = Log(
    "conveyor_requests",
    "request_id bigint, line_id bigint, code_timestamp timestamp_ntz, logged_at timestamp_ntz",
    id_column="request_id",
    time_column="code_timestamp",
)
SCANS = Log(
    "product_scans",
    "scan_id bigint, line_id bigint, scanner_timestamp timestamp_ntz, product_code string, "
    "operator_id string, work_order string, logged_at timestamp_ntz",
    id_column="scan_id",
    time_column="scanner_timestamp",
)
READINGS = SplitTimeLog(
    "equipment_records",
    "record_id bigint, line_id bigint, status_field double, date_field date, time_field string, "
    "logged_at timestamp_ntz",
    id_column="record_id",
    time_column="time_field",
    date_column="date_field",
)
ALL_LOGS = (REQUESTS, SCANS, READINGS)


def union_logs(logs: Iterable[tuple[Log, DataFrame]]) -> DataFrame:
    """Union several logs, tagging each row with ``source_table`` and ``source_id``."""
    tagged_dfs = (
        df.withColumns({"source_table": lit(log.name), "source_id": col(log.id_column)})
        for log, df in logs
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


@dataclass(frozen=True)
class LogFiles:
    """The source files of a set of events: the file ``listing`` and each log's raw ``rows``.

    The events cover the full contents of these files or, in a replay, everything logged before
    ``until``.
    """

    listing: DataFrame
    rows: Sequence[DataFrame]
    until: dt.datetime | None = None


@dataclass(frozen=True)
class PlantEvents:
    """The rows of the three logs, with ``line_id``, ``event_time`` and ``event_date``.

    Requests and scans always have an event time. For readings it is null if malformed; see
    ``Log.dated``. When ``files`` is set, an incremental run can identify new files without reading
    the rest. The optional ``locate`` builds a filter that prunes a log to the files relevant to the
    given date ranges.
    """

    requests: DataFrame
    scans: DataFrame
    readings: DataFrame
    files: LogFiles | None = None
    locate: Callable[[Log, Periods], Column] | None = None

    @classmethod
    def from_logs(
        cls, requests: DataFrame, scans: DataFrame, readings: DataFrame
    ) -> PlantEvents:
        """Build events from raw log DataFrames, regardless of their source."""
        return cls(
            REQUESTS.events(requests), SCANS.events(scans), READINGS.dated(readings)
        )

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, *, with_files: bool = False
    ) -> PlantEvents:
        """Read events from the Parquet logs in ``data_dir``."""
        # List files before reading, so a file that lands in between is not marked as processed.
        listings = [log.list_files(spark, data_dir) for log in ALL_LOGS if with_files]
        readers = (partial(log.read, spark, data_dir, "event_date") for log in ALL_LOGS)
        raw_dfs = run_concurrently(spark, *readers)
        files = (
            LogFiles(reduce(DataFrame.union, listings), raw_dfs) if with_files else None
        )
        return replace(cls.from_logs(*raw_dfs), files=files)

    @classmethod
    def from_stacked(cls, df: DataFrame) -> PlantEvents:
        """Split events combined by ``union_logs`` back into one DataFrame per log."""

        def select_log(log: Log) -> DataFrame:
            log_columns = {*log.schema.names, "event_time", "event_date"}
            return df.where(col("source_table") == log.name).select(
                col("source_id").alias(log.id_column),
                *(name for name in df.columns if name in log_columns - {log.id_column}),
            )

        return cls(*map(select_log, ALL_LOGS))

    def logs(self) -> Sequence[DataFrame]:
        """Return each log's events, in ``ALL_LOGS`` order."""
        return self.requests, self.scans, self.readings

    def raw_logs(self) -> Sequence[DataFrame]:
        """Like ``logs``, but include rows without a valid time when ``files`` is set."""
        return self.files.rows if self.files else self.logs()

    def stacked(self) -> DataFrame:
        """Union all log rows that have a valid time; see ``union_logs``."""
        return union_logs(
            (log, log.events(df)) for log, df in zip(ALL_LOGS, self.logs())
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> PlantEvents:
        """Apply the same transformation to all three logs."""
        return PlantEvents(*map(func, self.logs()))

    def where(self, condition: Column) -> PlantEvents:
        """Apply the same filter to all three logs."""
        return replace(
            self.transform(lambda df: df.where(condition)), locate=self.locate
        )

    def within(self, periods: Periods) -> PlantEvents:
        """Filter events to the given date ranges, pruning files when ``locate`` is set."""
        events = self.where(in_date_ranges("event_date", periods))
        if self.locate is None:
            return events
        logs = zip(ALL_LOGS, events.logs())
        return PlantEvents(*(df.where(self.locate(log, periods)) for log, df in logs))

    def requests_within(self, periods: Periods) -> DataFrame:
        """Return the requests in the given date ranges."""
        return self.within(periods).requests

    def known_before(self, cutoff: dt.datetime | None) -> PlantEvents:
        """Return the rows logged before ``cutoff``, or all rows if it is None."""
        if cutoff is None:
            return self
        before_cutoff, files = (
            col("logged_at") < timestamp_ntz_literal(cutoff),
            self.files,
        )
        if files:
            filtered_dfs = [df.where(before_cutoff) for df in files.rows]
            files = LogFiles(
                files.listing, filtered_dfs, min(cutoff, files.until or cutoff)
            )
        return replace(self.where(before_cutoff), files=files)

    def logged_since(self, cutoff: dt.datetime) -> PlantEvents:
        """Return the rows logged at or after ``cutoff``."""
        return self.where(col("logged_at") >= timestamp_ntz_literal(cutoff))
