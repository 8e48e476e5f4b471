"""Hour-range subpartitions, which let a stream rewrite one hour instead of the whole day.

Each range is a folder inside its date partition, named after its last hour, and starts where the
previous range ends. A date loaded all at once is a single range, which keeps the file count low for
a backlog. A date ingested in real time gets one range per hour.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from taktline.functions.clock import DAY_HOURS, date_of_hour, date_to_hour_number

UNTIL_HOUR = "until_hour"

# The latest hours of a backlog will soon be rewritten, so each gets its own range.
RECENT_HOURS = 2

HourSpans = Collection[tuple[int, int]]

_LAST_HOUR = DAY_HOURS - 1


class HourRanges:
    """Hour ranges per date, parsed from folder names. A date without subpartitions is one range.

    Hours are numbered as in ``clock.to_hour_number``, and spans are inclusive at both ends.
    """

    def __init__(self, folders: Iterable[str]) -> None:
        self._folders: dict[dt.date, dict[int, str]] = defaultdict(dict)
        for folder in folders:
            date, *hour = (level.partition("=")[2] for level in folder.split("/"))
            self._folders[dt.date.fromisoformat(date)][
                int(*hour) if hour else _LAST_HOUR
            ] = folder

    def holding(self, spans: HourSpans) -> list[str]:
        """Return the folders whose hour range overlaps any of ``spans``."""
        matching_folders = []
        for date, folders in self._folders.items():
            start = midnight = date_to_hour_number(date)
            for end_hour in sorted(folders):
                if _overlaps(start, midnight + end_hour, spans):
                    matching_folders.append(folders[end_hour])
                start = midnight + end_hour + 1
        return matching_folders

    def place(self, hour: Column, incoming_hours: Iterable[int] = ()) -> Column:
        """Return an expression that maps ``hour`` to its ``until_hour`` partition value.

        ``incoming_hours`` later than the last existing range create new ranges.
        """
        bounds = {date: set(folders) for date, folders in self._folders.items()}
        latest_hour_by_date = {
            date_of_hour(h): h % DAY_HOURS for h in sorted(incoming_hours)
        }
        for date, latest in latest_hour_by_date.items():
            if date == dt.date.max or date + dt.timedelta(1) not in latest_hour_by_date:
                last_bound = max(bounds.setdefault(date, set()), default=-1)
                bounds[date].update(
                    range(max(latest - RECENT_HOURS, last_bound + 1), latest + 1)
                )

        def format_entry(date: dt.date) -> str:
            end_hours = (
                min(end for end in (*bounds[date], _LAST_HOUR) if end >= h)
                for h in range(DAY_HOURS)
            )
            return (
                f"{date_to_hour_number(date)}, array({', '.join(map(str, end_hours))})"
            )

        if entries := ", ".join(
            format_entry(date) for date in bounds if bounds[date] != {_LAST_HOUR}
        ):
            hour_of_day = hour % DAY_HOURS
            return coalesce(
                expr(f"map({entries})")[hour - hour_of_day][hour_of_day],
                lit(_LAST_HOUR),
            )
        return lit(_LAST_HOUR)


def filter_dates_in_spans(dates: Iterable[dt.date], spans: HourSpans) -> list[dt.date]:
    """Return the dates that overlap any of the hour spans."""
    starts = {date: date_to_hour_number(date) for date in dates}
    return [
        date
        for date, start in starts.items()
        if _overlaps(start, start + _LAST_HOUR, spans)
    ]


def _overlaps(start: int, end: int, spans: HourSpans) -> bool:
    return any(
        span_start <= end and start <= span_end for span_start, span_end in spans
    )
