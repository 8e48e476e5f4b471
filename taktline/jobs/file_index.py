"""Index from event dates to log files, built from the journal of scheduled runs.

Spark cannot skip Parquet row groups on a ``timestamp_ntz`` column, so a date filter alone would
read the full history of requests and scans. With this index, a job on a few dates opens only the
files for those dates, plus any that no run has processed yet.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column

from taktline.functions.clock import DAY, Periods
from taktline.jobs.passes import Schedule
from taktline.sinks.journal import Journal
from taktline.sources.arrivals import Arrivals, in_files
from taktline.sources.logs import Log, PlantEvents

_DAY_MILLIS = 1000 * DAY


def with_file_index(
    schedule: Schedule, events: PlantEvents, arrivals: Arrivals | None = None
) -> PlantEvents:
    """Return ``events`` with date-based file pruning, if the schedule has run at least once."""
    if not (last_run := schedule.journal.last()) or events.files is None:
        return events
    arrivals, file_ranges = arrivals or Arrivals(events, last_run["logs"]), _delivered(
        schedule
    )

    def build_file_filter(log: Log, periods: Periods) -> Column:
        def is_in_periods(date: str) -> bool:
            return any(
                start <= dt.date.fromisoformat(date) <= end for start, end in periods
            )

        matching_ranges = [
            bounds
            for name, date, *bounds in file_ranges
            if name == log.name and is_in_periods(date)
        ]
        return in_files(matching_ranges) | arrivals.in_unfinished_file

    return replace(events, locate=build_file_filter)


def _delivered(schedule: Schedule) -> list[list]:
    """Update the index and return the file time range per log, event date and arrival day."""
    index = Journal(schedule.warehouse.spark, schedule.state.root, "log_files")
    snapshot = index.last() or {"notes": 0, "spans": []}
    entry_count = schedule.journal.length()
    if snapshot["notes"] == entry_count:
        return snapshot["spans"]
    new_ranges = (
        schedule.journal.read(n)["delivered"]
        for n in range(snapshot["notes"] + 1, entry_count + 1)
    )
    merged = {}
    for file_ranges in (snapshot["spans"], *new_ranges):
        for log_name, date, start_ms, end_ms in file_ranges:
            key = log_name, date, start_ms // _DAY_MILLIS, end_ms // _DAY_MILLIS
            *_, earliest_ms, latest_ms = merged.get(key, (start_ms, end_ms))
            merged[key] = [
                log_name,
                date,
                min(start_ms, earliest_ms),
                max(end_ms, latest_ms),
            ]
    index.add({"notes": entry_count, "spans": list(merged.values())})
    return list(merged.values())
