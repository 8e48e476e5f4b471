"""Streaming job state: archive all ingested events and find the results each batch invalidates.

Windows have no maximum length and late rows must never be dropped, so no watermark could evict
Spark's built-in streaming state. Events are stored in a table organized by hour instead. Each batch
recomputes only the lines and hours it can affect, reading only the events they require.

All results ignore duplicate rows, so archiving a batch twice after a restart is safe.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    isnotnull,
    last,
    lit,
    sequence,
    when,
)

from taktline.functions.clock import (
    DAY_HOURS,
    HOUR,
    date_of_hour,
    to_hour_number,
    plus_seconds,
)
from taktline.functions.columns import alias_columns
from taktline.operators.lookup import Lookup
from taktline.plans.correlation import LINE_KEYS, windows_with_scans
from taktline.rules import Rules
from taktline.sinks.hours import filter_dates_in_spans
from taktline.sinks.table import Table, TableSpec, by_date, by_hash
from taktline.sinks.warehouse import Warehouse
from taktline.sources.logs import REQUESTS, PlantEvents
from taktline.workspace import materialize_with_metrics, run_concurrently

LINE_HOUR_KEY = ["line_id", "hour"]

EVENTS = TableSpec(
    "events",
    """source_table string, source_id bigint, line_id bigint, event_date date,
    event_time timestamp_ntz, product_code string, operator_id string, work_order string,
    status_field double""",
    key=("source_table", "line_id", "event_time", "source_id"),
    partitioning=by_date("event_date"),
    time="event_time",
)

# First and last request times, per line and hour and per line.
HOUR_EXTENTS = TableSpec(
    "hour_extents",
    "line_id bigint, hour int, first_request timestamp_ntz, last_request timestamp_ntz",
    key=tuple(LINE_HOUR_KEY),
    partitioning=by_date("process_date", of="first_request"),
)
LINE_EXTENTS = TableSpec(
    "line_extents",
    "line_id bigint, first_request timestamp_ntz, last_request timestamp_ntz",
    key=tuple(LINE_KEYS),
    partitioning=by_hash("line_id", buckets=1),
)


@dataclass(frozen=True)
class RecomputeScope:
    """The lines and hours affected by a batch, and the events needed to recompute their results."""

    line_hours: Lookup
    hours: set[int]
    events: PlantEvents
    rules: Rules

    @property
    def dates(self) -> set[dt.date]:
        """The dates of the affected hours."""
        return set(map(date_of_hour, self.hours))

    def restrict(self, df: DataFrame, time_column: str) -> DataFrame:
        """Add an ``hour`` column from ``time_column`` and filter to the affected lines and hours.

        The events extend beyond these hours, but are only complete for them.
        """
        return self.line_hours.join(
            df.withColumn("hour", to_hour_number(time_column)), "semi"
        )

    def windows(self) -> DataFrame:
        """Return the affected windows with their current scan matches."""
        windows = windows_with_scans(
            self.events.requests, self.events.scans, self.rules
        )
        return self.restrict(windows, "timestamp_conveyor")

    def matched_windows(self) -> DataFrame:
        """Return the affected windows that have a matching scan."""
        return self.windows().where(isnotnull("code_timestamp"))

    def read(self, table: Table) -> DataFrame:
        """Read the rows of ``table`` for the affected lines and hours."""
        return self.restrict(
            table.read_hours([(hour, hour) for hour in self.hours]), table.spec.time
        )

    def apply(self, table: Table, df: DataFrame) -> None:
        """Overwrite the affected lines and hours of ``table`` with ``df``."""
        table.replace_hours(df, self.hours, self.line_hours)


class EventArchive:
    """Persistent store of the events ingested by one streaming job."""

    def __init__(self, state: Warehouse) -> None:
        self.state = state
        self.events = state.open(EVENTS)

    def revise_hours(self, batch_df: DataFrame, reach_hours: int = 0) -> RecomputeScope:
        """Archive a batch and return the recompute scope for hour-based results.

        A result may cover at most ``reach_hours`` beyond its own hour.
        """
        batch_extents, hours = _summarize_batch(batch_df)
        self._store(batch_df, hours)
        lookback = explode(sequence(lit(0), lit(reach_hours))).alias("back")
        shifted_time = plus_seconds("first_new", -col("back") * HOUR)
        last_needed = to_hour_number(plus_seconds(shifted_time, reach_hours * HOUR))
        affected = batch_extents.select("line_id", "first_new", lookback)
        affected = affected.groupBy(
            "line_id", to_hour_number(shifted_time).alias("hour")
        )
        return self._revision(
            _build_hour_lookup(affected.agg(F.max(last_needed).alias("last_needed")))
        )

    def revise_windows(self, batch_df: DataFrame) -> RecomputeScope:
        """Archive a batch and return the recompute scope for results based on request windows."""
        batch_extents, hours = _summarize_batch(batch_df)
        tasks = (
            lambda: self._outdate(batch_extents, hours),
            lambda: self._store(batch_df, hours),
        )
        return self._revision(run_concurrently(self.state.spark, *tasks)[0])

    @cached_property
    def _extents(self) -> list[Table]:
        return [self.state.open(spec) for spec in (HOUR_EXTENTS, LINE_EXTENTS)]

    def _store(self, batch_df: DataFrame, hours: Sequence[int]) -> None:
        aligned_df = self.events.read([]).unionByName(
            batch_df, allowMissingColumns=True
        )
        self.events.append(aligned_df, hours)

    def _outdate(self, batch_extents: DataFrame, hours: Sequence[int]) -> Lookup:
        """Find the affected hours from the requests near the batch, and upsert the request extents.

        Start by reading only the adjacent dates, plus each line's first and last request. If a
        resulting span crosses unread dates, read those too, since their requests may split it.
        """
        hour_table, line_table = self._extents
        request_time = explode(array("first_request", "last_request")).alias(
            "first_request"
        )
        line_bounds = (
            line_table.read()
            .select("line_id", request_time)
            .withColumns(
                {
                    "hour": to_hour_number("first_request"),
                    "last_request": col("first_request"),
                }
            )
        )
        stored_dates = hour_table.dates()
        dates = set(
            filter_dates_in_spans(
                stored_dates, [(hour - DAY_HOURS, hour + DAY_HOURS) for hour in hours]
            )
        )
        while True:
            requests = hour_table.read(dates).unionByName(line_bounds)
            affected = _build_hour_lookup(
                _find_affected_hours(requests, batch_extents, self.state.rules)
            )
            spanned_dates = set(
                filter_dates_in_spans(stored_dates, affected.measured["spans"])
            )
            if spanned_dates <= dates:
                break
            dates |= spanned_dates

        def upsert_extents(table: Table) -> None:
            new_df = batch_extents.select(table.columns).dropna()
            key = list(table.spec.key)
            stored_df = table.read(dates if table is hour_table else None).join(
                new_df, key, "semi"
            )
            table.upsert(
                new_df.unionByName(stored_df)
                .groupBy(key)
                .agg(*_extent_aggregates("request"))
            )

        run_concurrently(
            self.state.spark,
            lambda: upsert_extents(hour_table),
            lambda: upsert_extents(line_table),
        )
        return affected

    def _revision(self, line_hours: Lookup) -> RecomputeScope:
        spans = line_hours.measured["spans"]
        hour_bounds = alias_columns(_first=F.min("hour"), _last=F.max("last_needed"))
        line_ranges = Lookup(
            line_hours.table.groupBy(LINE_KEYS).agg(*hour_bounds), LINE_KEYS
        )
        is_in_range = to_hour_number("event_time").between(col("_first"), col("_last"))
        events = PlantEvents.from_stacked(
            line_ranges.join(self.events.read_hours(spans)).where(is_in_range)
        )
        return RecomputeScope(
            line_hours, {start for start, _ in spans}, events, self.state.rules
        )


def _summarize_batch(batch_df: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return the batch's event and request time ranges per line and hour, and its distinct hours."""
    event_time = col("event_time")
    request_time = when(col("source_table") == REQUESTS.name, event_time)
    batch_extents = batch_df.groupBy(
        "line_id", to_hour_number(event_time).alias("hour")
    ).agg(
        *alias_columns(first_new=F.min(event_time), last_new=F.max(event_time)),
        *alias_columns(
            first_request=F.min(request_time), last_request=F.max(request_time)
        ),
    )
    batch_extents, metrics = materialize_with_metrics(
        batch_extents, hours=collect_set("hour")
    )
    return batch_extents, metrics["hours"]


def _find_affected_hours(
    requests: DataFrame, batch_extents: DataFrame, rules: Rules
) -> DataFrame:
    """Return the lines and hours whose windows contain a new event, with the last hour they cover.

    The windows of a line and hour span from its first request to the first request of a later hour.
    Both bounds are inclusive, since a new request at the end of a span has just truncated that span.
    """
    descending = Window.partitionBy(LINE_KEYS).orderBy(desc("hour"))

    def next_non_null(column: str) -> Column:
        return last(column, True).over(
            descending.rowsBetween(Window.unboundedPreceding, -1)
        )

    open_window_end = plus_seconds("last_request", rules.open_window_seconds)
    same_hour_new = when(col("last_new") >= col("first_request"), col("first_new"))
    lookahead_columns = {
        "span_end": coalesce(next_non_null("first_request"), open_window_end),
        "next_new": coalesce(same_hour_new, next_non_null("first_new")),
    }
    return (
        requests.unionByName(batch_extents, allowMissingColumns=True)
        .groupBy(LINE_HOUR_KEY)
        .agg(*_extent_aggregates("request"), *_extent_aggregates("new"))
        .withColumns(lookahead_columns)
        .where(isnotnull("first_request") & (col("next_new") <= col("span_end")))
        .select(*LINE_HOUR_KEY, to_hour_number("span_end").alias("last_needed"))
    )


def _extent_aggregates(suffix: str) -> list[Column]:
    return [
        F.min(f"first_{suffix}").alias(f"first_{suffix}"),
        F.max(f"last_{suffix}").alias(f"last_{suffix}"),
    ]


def _build_hour_lookup(line_hours: DataFrame) -> Lookup:
    return Lookup(
        line_hours, LINE_HOUR_KEY, spans=collect_set(array("hour", "last_needed"))
    )
