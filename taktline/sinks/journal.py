"""Append-only journals that record job progress and the changed dates of each table.

They let a job find what changed since its last run without listing or reading any table.
"""

from __future__ import annotations

import datetime as dt
import json
from bisect import bisect_left
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from taktline.workspace import has_path, read_text, write_text_atomically

JournalEntry = dict[str, Any]


class Journal:
    """Immutable JSON entries under ``root``, numbered from 1 and written atomically."""

    def __init__(self, spark: SparkSession, root: str, name: str) -> None:
        self._spark = spark
        self._folder = f"{root.rstrip('/')}/_journals/{name}"

    def length(self) -> int:
        """Count entries by exponential search, since listing slows down as the journal grows."""

        def is_absent(number: int) -> bool:
            return not has_path(self._spark, self._folder, f"{number}.json")

        upper_bound = 1
        while not is_absent(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_absent
            )
            - 1
        )

    def read(self, number: int) -> JournalEntry:
        """Return the entry with the given sequence number. Entry 0 is empty."""
        return (
            json.loads(read_text(self._spark, f"{self._folder}/{number}.json"))
            if number
            else {}
        )

    def last(self) -> JournalEntry:
        """Return the latest entry, or an empty one if the journal is empty."""
        return self.read(self.length())

    def add(self, entry: JournalEntry) -> None:
        """Append an entry. Dates and times are serialized as strings."""
        path = f"{self._folder}/{self.length() + 1}.json"
        write_text_atomically(self._spark, path, json.dumps(entry, default=str))


class ChangeLog:
    """Write-ahead log of the dates affected by each write to a table. None means any date.

    Dates are logged before the write starts, so a partial write is never missed.
    """

    def __init__(self, spark: SparkSession, root: str, table_name: str) -> None:
        self._place = (spark, root)
        self._table = table_name
        self._journal = Journal(spark, root, table_name)
        self._job: str | None = None

    @contextmanager
    def signed(self, job: str) -> Iterator[None]:
        """Attribute the writes made within this context to ``job``."""
        self._job = job
        try:
            yield
        finally:
            self._job = None

    def announce(self, dates: Collection[dt.date] | None) -> None:
        """Record that ``dates`` are about to change."""
        self._journal.add(
            {"job": self._job, "dates": None if dates is None else sorted(dates)}
        )

    def narrow(self, dates: Collection[dt.date]) -> None:
        """Record that the last logged write has finished and changed only ``dates``."""
        self._journal.add({"job": self._job, "dates": sorted(dates), "narrows": True})

    def position(self) -> int:
        """Return the current end position of the log."""
        return self._journal.length()

    def since(self, position: int, ignoring: str = "") -> set[dt.date] | None:
        """Return the dates changed after ``position``, excluding writes by the job ``ignoring``."""
        entries: list[JournalEntry] = []
        for number in range(position + 1, self.position() + 1):
            entry = self._journal.read(number)
            if entry.get("narrows"):
                del entries[-1:]
            entries.append(entry)
        date_lists = [entry["dates"] for entry in entries if entry["job"] != ignoring]
        if None in date_lists:
            return None
        return {dt.date.fromisoformat(date) for dates in date_lists for date in dates}

    def reader(self, name: str, *, ignoring: str = "") -> ChangeReader:
        """Return a reader for the changes that the consumer ``name`` has not yet processed."""
        return ChangeReader(
            self, Journal(*self._place, f"{self._table}.{name}"), ignoring
        )


class ChangeReader:
    """A change log consumer that checkpoints its position.

    ``dates`` holds the dates changed since the last call to ``done``, or None if any date may have
    changed. ``saved`` is the checkpoint written by that call.
    """

    def __init__(self, log: ChangeLog, checkpoints: Journal, ignoring: str) -> None:
        self._bookmarks = checkpoints
        self._position = log.position()
        self.saved = checkpoints.last()
        self.dates = log.since(self.saved["position"], ignoring) if self.saved else None
        if self.dates is not None:
            self.dates |= set(map(dt.date.fromisoformat, self.saved["postponed"]))

    def done(self, postponed: Collection[dt.date] = (), **metadata: Any) -> None:
        """Commit the reader's position, leaving the ``postponed`` dates pending.

        A reader that stops before committing sees the same changes again.
        """
        entry = {
            "position": self._position,
            "postponed": sorted(map(str, postponed)),
            **metadata,
        }
        if entry != self.saved:
            self._bookmarks.add(entry)
            self.saved = entry
