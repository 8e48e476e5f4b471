"""Correlate requests, scans and readings by event time.

The three logs share no correlation id. Each conveyor request opens a *window* on its line that ends
at the next request (start exclusive, end inclusive). The window's earliest scan identifies the
product and operator, and each second in the window with an equipment reading becomes a *fact*.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
)

from taktline.functions.clock import (
    DAY,
    Periods,
    to_clamped_date,
    floor_time,
    plus_days,
    plus_seconds,
    in_date_ranges,
)
from taktline.functions.columns import alias_columns
from taktline.functions.status import (
    current_label,
    current_state,
    history_text,
    status_word,
)
from taktline.operators.timeline import KeepMode, DedupPolicy, interval_join, look_ahead
from taktline.plans.catalog import ProductCatalog
from taktline.plans.nearest import find_next_requests
from taktline.rules import DEFAULT_RULES, Rules
from taktline.sources.logs import READINGS, REQUESTS, SCANS, PlantEvents
from taktline.workspace import materialize_with_metrics, run_concurrently

LINE_KEYS = ["line_id"]
SCAN_FIELDS = ("scan_id", "product_code", "operator_id", "work_order")


def build_windows(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one window per line and request time, with ``next_conveyor`` and ``window_end``."""
    request_times = requests.select("line_id", "event_time").distinct()
    with_next_request = look_ahead(
        request_times, LINE_KEYS, "event_time", next_conveyor=col("event_time")
    )
    windows = with_next_request.withColumnRenamed("event_time", "timestamp_conveyor")
    return _with_window_end(windows, rules)


def windows_with_scans(
    requests: DataFrame,
    scans: DataFrame,
    rules: Rules = DEFAULT_RULES,
    scan_fields: Sequence[str] = SCAN_FIELDS,
) -> DataFrame:
    """Return all windows with the matched scan's ``code_timestamp`` and fields, null if unmatched.

    A window matches the first scan after its request, provided that scan falls within the window.
    Ties within a second are broken by the lowest id, which must be first in ``scan_fields``. The
    scan and the next request are found in a single pass.
    """
    request_time = col("event_time").alias("timestamp_conveyor")
    scan = struct(col("event_time").alias("code_timestamp"), *scan_fields).alias("scan")
    events_by_second = (
        requests.select("line_id", "event_time", request_time)
        .unionByName(
            scans.select("line_id", "event_time", scan), allowMissingColumns=True
        )
        .groupBy("line_id", "event_time")
        .agg(
            *alias_columns(
                scan=F.min("scan"), timestamp_conveyor=F.min("timestamp_conveyor")
            )
        )
    )
    with_next_events = look_ahead(
        events_by_second,
        LINE_KEYS,
        "event_time",
        next_conveyor=col("timestamp_conveyor"),
        scan=col("scan"),
    )
    windows = _with_window_end(
        with_next_events.where(isnotnull("timestamp_conveyor")), rules
    )
    matched_scan = when(col("scan.code_timestamp") <= col("window_end"), col("scan"))
    return windows.withColumn("scan", matched_scan).select(
        "line_id", "timestamp_conveyor", "next_conveyor", "window_end", "scan.*"
    )


def match_scans(requests: DataFrame, scans: DataFrame, **options: Any) -> DataFrame:
    """Filter ``windows_with_scans`` to the windows that have a matched scan."""
    return windows_with_scans(requests, scans, **options).where(
        isnotnull("code_timestamp")
    )


def _with_window_end(windows: DataFrame, rules: Rules) -> DataFrame:
    default_end = plus_seconds("timestamp_conveyor", rules.open_window_seconds)
    return windows.withColumn("window_end", coalesce("next_conveyor", default_end))


def assign_to_windows(
    windows: DataFrame,
    events: DataFrame,
    *,
    raw: DedupPolicy | None = None,
    keep: KeepMode = "matches",
) -> DataFrame:
    """Join each event to the window that contains it. See ``interval_join`` for the options."""
    time_columns = {
        "start": "timestamp_conveyor",
        "end": "window_end",
        "time": "event_time",
    }
    return interval_join(windows, events, LINE_KEYS, **time_columns, raw=raw, keep=keep)


def build_facts(
    windows: DataFrame, readings: DataFrame, keep: KeepMode = "matches"
) -> DataFrame:
    """Join readings to windows with scans, producing one decoded fact per second with a reading.

    Readings in the same second are deduplicated to the lowest ``record_id``. With
    ``keep="intervals"``, every window also emits rows without a reading, preserving empty windows.
    """
    windowed_readings = assign_to_windows(
        windows, readings, raw=READINGS.raw_rows(), keep=keep
    )
    return windowed_readings.select(
        "line_id",
        "timestamp_conveyor",
        "next_conveyor",
        "code_timestamp",
        "product_code",
        *alias_columns(
            operator_code=col("operator_id"),
            order_id=col("work_order"),
            timestamp_equipment=col("event_time"),
            field_24=status_word("status_field"),
            state=current_state("status_field"),
            v24_description=current_label("status_field"),
            is_completed=history_text("status_field"),
        ),
    )


def add_product_descriptions(facts: DataFrame, catalog: ProductCatalog) -> DataFrame:
    """Add product descriptions to facts, using an empty string if the catalog has none."""
    return catalog.describe(facts, missing="")


@dataclass(frozen=True)
class WindowSelection:
    """A materialized set of windows with scans, along with their request ``dates``.

    ``spans`` holds the start and end dates of the windows that need readings, by default only
    those with a matched scan.
    """

    windows: DataFrame
    dates: list[dt.date]
    spans: list[tuple[dt.date, dt.date]]

    @classmethod
    def of(cls, windows: DataFrame, *, scanned_only: bool = True) -> WindowSelection:
        """Materialize the windows, collecting only their distinct dates and spans to the driver."""
        request_date = to_date("timestamp_conveyor")
        span = array(request_date, to_clamped_date("window_end"))
        span = when(isnotnull("code_timestamp"), span) if scanned_only else span
        metric_columns = {
            "dates": collect_set(request_date),
            "spans": collect_set(span),
        }
        windows, metrics = materialize_with_metrics(windows, **metric_columns)
        return cls(
            windows, metrics["dates"], [tuple(span) for span in metrics["spans"]]
        )

    def matched(self) -> DataFrame:
        """Return the windows that have a matched scan."""
        return self.windows.where(isnotnull("code_timestamp"))

    def near(self, readings: DataFrame) -> DataFrame:
        """Filter readings to the dates in ``spans``, pruning other dates from the file scan."""
        return readings.where(in_date_ranges("event_date", self.spans))

    def facts(self, readings: DataFrame) -> DataFrame:
        """Build the facts for the matched windows."""
        return build_facts(self.matched(), self.near(readings))


@dataclass(frozen=True)
class CycleFilter:
    """Filters cycles by request date (inclusive ``periods``) and optional operator or product."""

    periods: Sequence[tuple[dt.date, dt.date]]
    operator: str | None = None
    product: str | None = None

    @classmethod
    def of(cls, scope: CycleFilter | Collection[dt.date]) -> CycleFilter:
        """Build a filter from a collection of dates, or return an existing filter unchanged."""
        return (
            scope if isinstance(scope, cls) else cls([(date, date) for date in scope])
        )

    def pick(
        self, rows: DataFrame, operator_column: str = "operator_code"
    ) -> DataFrame:
        """Apply the filter to windows or cycles, which must have a ``process_date`` column."""
        for column, code in (
            (operator_column, self.operator),
            ("product_code", self.product),
        ):
            if code is not None:
                rows = rows.where(col(column) == code)
        return rows.where(in_date_ranges("process_date", self.periods))


Dates = Collection[dt.date] | None
CycleScope = CycleFilter | Dates


def correlate(
    events: PlantEvents, scope: CycleScope = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build facts for all requests, or only those matching the given dates or ``CycleFilter``."""
    if scope is None:
        return build_facts(
            match_scans(events.requests, events.scans, rules=rules), events.readings
        )
    windows, readings = select_windows_and_readings(
        events, CycleFilter.of(scope), rules
    )
    return WindowSelection.of(windows).facts(readings)


def select_windows_and_readings(
    events: PlantEvents, cycle_filter: CycleFilter, rules: Rules = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Return filtered ``windows_with_scans`` with ``process_date``, and the readings they need."""
    requests, scans, readings = _read_required_logs(
        cycle_filter, lambda periods: events.within(periods).logs(), rules
    )
    windows = windows_with_scans(requests, scans, rules)
    return cycle_filter.pick(_with_process_date(windows), "operator_id"), readings


def build_windows_for_dates(
    dates: Dates,
    window_builder: Callable[..., DataFrame],
    requests: DataFrame,
    *other_logs: DataFrame,
) -> DataFrame:
    """Build windows with ``window_builder`` for requests on ``dates``, or all requests if None."""
    if dates is None:
        return window_builder(requests, *other_logs)

    def read_logs(periods: Periods) -> list[DataFrame]:
        return [
            log.where(in_date_ranges("event_date", periods))
            for log in (requests, *other_logs)
        ]

    cycle_filter = CycleFilter.of(dates)
    windows = window_builder(
        *_read_required_logs(cycle_filter, read_logs, DEFAULT_RULES)
    )
    return cycle_filter.pick(_with_process_date(windows)).drop("process_date")


def assign_readings_to_windows(
    windows: DataFrame, readings: DataFrame, dates: Dates, **options: Any
) -> DataFrame:
    """Apply ``assign_to_windows`` to the output of ``build_windows_for_dates``.

    When ``dates`` is given, readings are pruned to the days that the windows span.
    """
    if dates is not None:
        selection = WindowSelection.of(windows, scanned_only=False)
        windows = selection.windows
        readings = selection.near(readings)
    return assign_to_windows(windows, readings, **options)


def _with_process_date(windows: DataFrame) -> DataFrame:
    return windows.withColumn("process_date", to_date("timestamp_conveyor"))


def _read_required_logs(
    cycle_filter: CycleFilter,
    read_logs: Callable[[Periods], Sequence[DataFrame]],
    rules: Rules,
) -> Sequence[DataFrame]:
    """Read the log rows needed by the selected windows. ``read_logs`` must return requests first.

    A line's last window in a period ends at its next request, which may be arbitrarily far ahead.
    The search is incremental, so later dates are read only for lines whose window is still open.
    """
    search = find_next_requests(
        lambda periods: read_logs(periods)[0], cycle_filter.periods
    )
    open_window_days = math.ceil(rules.open_window_seconds / DAY)
    window_spans = [
        (origin, next_date or plus_days(origin, open_window_days))
        for origin, next_date in search.dates
    ]
    extra_periods = [
        (plus_days(origin, 2), end)
        for origin, end in window_spans
        if (end - origin).days > 1
    ]
    if not extra_periods:
        return read_logs(search.near)
    is_required = search.went_on & ~in_date_ranges("event_date", search.near)
    log_pairs = zip(read_logs(search.near), read_logs(extra_periods))
    return [
        base_rows.union(extra_rows.where(is_required))
        for base_rows, extra_rows in log_pairs
    ]


def correlate_single_line(
    requests: DataFrame, scans: DataFrame, readings: DataFrame
) -> DataFrame:
    """Correlate logs that have no line key, only an ``event_id`` and a timestamp ``ts``.

    Each fact references its source events. The single timeline is still partitioned by day.
    """

    def normalize_log(rows: DataFrame, id_column: str) -> DataFrame:
        return rows.where(isnotnull("ts")).select(
            col("event_id").alias(id_column),
            *alias_columns(line_id=lit(0), event_time=floor_time("ts")),
        )

    windows = match_scans(
        normalize_log(requests, "request_event_id"),
        normalize_log(scans, "scan_event_id"),
        scan_fields=["scan_event_id"],
    )
    readings = normalize_log(readings, "reading_event_id")
    return assign_to_windows(
        windows, readings, raw=DedupPolicy("reading_event_id")
    ).select(
        col("event_time").alias("timestamp_equipment"),
        "timestamp_conveyor",
        "code_timestamp",
        "scan_event_id",
        "reading_event_id",
    )


def read_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[PlantEvents, ProductCatalog]:
    """Read the logs and the catalog from ``data_dir`` concurrently."""
    read_events = partial(PlantEvents.read, spark, data_dir, with_files=True)
    return tuple(
        run_concurrently(
            spark, read_events, partial(ProductCatalog.read, spark, data_dir)
        )
    )


def read_facts(
    spark: SparkSession,
    data_dir: str,
    scope: CycleScope = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Read the logs from ``data_dir`` and correlate them into facts."""
    return correlate(PlantEvents.read(spark, data_dir), scope, rules)


def request_windows(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """Split each line's timeline into windows, one per conveyor request.

    All other jobs use these windows to attribute scans and readings to a unit. Requests in the same
    second are deduplicated. The latest window is still open and defaults to ten minutes.
    """
    return build_windows_for_dates(
        dates, build_windows, REQUESTS.read_events(spark, data_dir)
    )


def asof_first_scan(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """Return each window's earliest scan, which identifies its product and operator.

    Windows without a scan are dropped. All fields come from the same scan, including nulls.
    """
    requests = REQUESTS.read_events(spark, data_dir)
    scans = SCANS.read_events(spark, data_dir)
    matched_windows = build_windows_for_dates(dates, match_scans, requests, scans)
    return matched_windows.select(
        "line_id", "timestamp_conveyor", "code_timestamp", *SCAN_FIELDS
    )


def interval_join_equipment(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """Join each distinct reading to its window, whether or not the window has a matched scan.

    Unlike the facts, this keeps all readings within a second, which helps trace individual records.
    """
    windows = request_windows(spark, data_dir, dates)
    readings = READINGS.read_dated(spark, data_dir)
    return assign_readings_to_windows(
        windows, readings, dates, raw=READINGS.raw_rows(every_id=True)
    ).select(
        "record_id",
        "line_id",
        col("event_time").alias("timestamp_equipment"),
        "timestamp_conveyor",
        "window_end",
        status_word("status_field").alias("status_word"),
    )
