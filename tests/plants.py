"""Small input tables for the tests. All rows, including the malformed ones, are synthetic."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from collections.abc import Callable
from itertools import accumulate, count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from taktline.sources.files import (
    CATALOG,
    CATALOG_UPDATES,
    CURSOR_WRITES,
    PRODUCT_STANDARDS,
    REPORT_PERIODS,
    SHIFT_CALENDAR,
    Source,
)
from taktline.sources.logs import ALL_LOGS, READINGS, REQUESTS, SCANS

OTHER_TABLES = (
    CATALOG,
    CATALOG_UPDATES,
    CURSOR_WRITES,
    REPORT_PERIODS,
    SHIFT_CALENDAR,
    PRODUCT_STANDARDS,
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
AUTOMATIC_WORDS = (1, 3, 7, 15, 31, 63)
MANUAL_WORDS = (1, 3, 11, 27, 59)
MONDAY, TUESDAY, WEDNESDAY = (dt.date(2024, 1, day) for day in (1, 2, 3))

# A cycle's first reading comes 20 seconds after its request. The default cycle takes 135 seconds.
UNFINISHED_PHASES = (60, 10, 60)


def make_phase_durations(total_seconds: int) -> tuple[int, ...]:
    """Return the phase durations of a completed cycle lasting ``total_seconds``."""
    return total_seconds - 3, 1, 1, 1


def at(text: str) -> dt.datetime:
    """Parse a full timestamp or a time on 2024-01-01. Each leading ``+`` adds one day."""
    time = text.lstrip("+")
    timestamp = dt.datetime.fromisoformat(time if "-" in time else f"2024-01-01 {time}")
    return timestamp + dt.timedelta(days=len(text) - len(time))


def seconds(value: float) -> dt.timedelta:
    return dt.timedelta(seconds=value)


class Plant:
    """Collects rows for the input tables and writes them as Parquet."""

    def __init__(self) -> None:
        self.rows: dict[Source, list[tuple]] = defaultdict(list)
        self._ids, self._deliveries = count(1), count()
        self._delivered: dict[Source, int] = defaultdict(int)

    def add(self, source: Source, *values: object, row_id: int | None = None) -> None:
        self.rows[source].append(
            (next(self._ids) if row_id is None else row_id, *values)
        )

    def request(self, time, line=1, logged=None, row_id=None) -> None:
        self.add(REQUESTS, line, time, logged or time, row_id=row_id)

    def scan(
        self, time, labels=("P1", "OP1", "WO1"), line=1, logged=None, row_id=None
    ) -> None:
        self.add(SCANS, line, time, *labels, logged or time, row_id=row_id)

    def reading(self, time, status, line=1, logged=None, row_id=None) -> None:
        date_and_time = (time.date(), time.time().isoformat())
        self.add(READINGS, line, status, *date_and_time, logged or time, row_id=row_id)

    def cycle(
        self, request_time, gaps=(60, 10, 60, 5), labels=("P1", "OP1", "WO1"), line=1
    ) -> None:
        """Add a request, scan and manual-flip readings for phases lasting ``gaps`` seconds."""
        self.unit(
            request_time,
            dict(zip(accumulate(gaps, initial=20), MANUAL_WORDS)),
            labels,
            line,
        )

    def unit(self, request_time, statuses, labels=("P1", "OP1", "WO1"), line=1) -> None:
        """Add a request, scan and readings. ``statuses`` is keyed by seconds since the request."""
        self.request(request_time, line)
        self.scan(request_time + seconds(10), labels, line)
        for offset, status in statuses.items():
            self.reading(request_time + seconds(offset), status, line)

    def describe(self, **descriptions: str | None) -> None:
        self.rows[CATALOG].extend(descriptions.items())

    def write(self, folder: Path) -> str:
        """Write each table as one file."""
        for source in (*ALL_LOGS, *OTHER_TABLES):
            _write(source, self.rows[source], folder / f"{source.name}.parquet")
        return str(folder)

    def deliver(
        self, folder: Path, name: str, predicate: Callable[[tuple], bool] = bool
    ) -> str:
        """Add a file of rows matching ``predicate`` to each log and overwrite the other tables."""
        for source in OTHER_TABLES:
            _write(source, self.rows[source], folder / f"{source.name}.parquet")
        for log in ALL_LOGS:
            rows = list(filter(predicate, self.rows[log]))
            _write(log, rows, folder / f"{log.name}.parquet" / f"{name}.parquet")
        return str(folder)

    def deliver_new(self, folder: Path) -> str:
        """Write the log rows added since the last call as a batch with one later arrival time."""
        batch_id = next(self._deliveries)
        logged = at("2025-01-01 00:00") + seconds(batch_id)
        for log in ALL_LOGS:
            rows, offset = self.rows[log], self._delivered[log]
            rows[offset:] = [(*row[:-1], logged) for row in rows[offset:]]
            self._delivered[log] = len(rows)
        return self.deliver(folder, f"{batch_id:04}", lambda row: row[-1] == logged)


def _write(source: Source, rows: list[tuple], path: Path) -> None:
    fields = [column.split() for column in source.columns.split(",")]
    schema = pa.schema((name, ARROW_TYPES[data_type]) for name, data_type in fields)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


# A hand-computed example of one day on one line: each request with its scans and readings.
EXAMPLE_DAY = (
    # An automatic flip, a second scan that is ignored, and a reading on the window's upper bound.
    (
        "08:00:00",
        ["08:00:30 P1 OP1 WO1", "08:01:10 P2 OP2 WO9"],
        "08:01:00=1 08:03:00=3 08:03:10=7 08:03:30=15 08:06:00=31 08:06:30=63 08:10:00=0",
    ),
    # A manual flip, and a reading before the scan.
    (
        "08:10:00",
        ["08:11:00 P1 OP1 WO1"],
        "08:10:30=1 08:12:30=3 08:13:30=11 08:15:30=27 08:16:20=59",
    ),
    # No scan.
    ("08:20:00", [], "08:21:00=1"),
    # Both sides done, but no end bit.
    (
        "08:30:00",
        ["08:30:20 P2 OP2 WO2"],
        "08:31:00=1 08:32:00=3 08:33:00=11 08:35:00=27 08:36:00=27",
    ),
    # A scan on the window's upper bound, and no readings.
    ("08:40:00", ["08:50:00 P2 OP2 WO2"], ""),
    # An overlong cycle in a window of more than ten minutes.
    ("08:50:00", ["08:50:30 P1 OP2 WO3"], "08:51:00=1 09:22:00=63"),
    # A product missing from the catalog, and an automatic flip whose start was not recorded.
    ("09:40:00", ["09:40:30 P9 OP1 WO4"], "09:41:00=1 09:42:00=13"),
    # Crosses midnight; the last reading falls one second outside the open window.
    ("23:58:00", ["23:59:00 P2 OP1 WO5"], "+00:01:00=1 +00:08:00=3 +00:08:01=63"),
)


def build_example_day() -> Plant:
    plant = Plant()
    plant.describe(P1="Alpha", P2="Beta")
    for request_time, scans, readings in EXAMPLE_DAY:
        plant.request(at(request_time))
        for time, *labels in map(str.split, scans):
            plant.scan(at(time), labels)
        for time, status in (reading.split("=") for reading in readings.split()):
            plant.reading(at(time), int(status))
    return plant


PRODUCTS = ("P1", "P1", "P1", "P2", "P2", "P3", "p1", "P1 ", "", "NOREAD", None)
OPERATORS = (
    "OP1",
    "OP1",
    "OP001004",
    "TEMP",
    "TEMP",
    "op1",
    "ÓP1 ",
    " OP1",
    "Straße",
    "",
    None,
)
EDGE_CASE_STATUSES = (
    None,
    0,
    2.7,
    -1,
    -2.5,
    13,
    64,
    65,
    127,
    1e300,
    2.0**63,
    -(2.0**63),
    float("nan"),
)
EDGE_CASE_TIMES = (
    None,
    "",
    "24:00:00",
    "7:05:09",
    " 09:15:22",
    "09:15:22\n",
    "09:15:22.1234567",
)
EDGE_CASE_CURSORS = (
    "",
    "2024-02-30 10:00:00",
    "2024-02-20T10:00:00",
    "2024-02-20",
    "2031-01-01 00:00:00",
)

# Bursts of activity start near midnights, replay cutoffs, a leap day and a DST transition.
BURSTS = (
    "2024-02-18 23:40",
    "2024-02-19 11:30",
    "2024-02-28 23:45",
    "2024-02-29 23:30",
    "2024-03-03 23:50",
    "2024-03-04 11:35",
    "2024-03-10 01:50",
    "2024-03-12 08:00",
)


def build_edge_case_plant(seed: int) -> Plant:
    """Generate random production lines with many ties, duplicates, gaps, late and invalid rows."""
    rng = random.Random(seed)
    plant = Plant()
    ids = iter(rng.sample(range(-5_000, 50_000), 20_000))

    def make_metadata(time: dt.datetime, line: int) -> dict:
        delay = rng.choices((1, 3, 900, 4 * 86_400), (12, 6, 2, 1))[0]
        return {"line": line, "logged": time + seconds(delay), "row_id": next(ids)}

    def add_jitter(time: dt.datetime) -> dt.datetime:
        return time + seconds(rng.choice((0, 0, 0.5, 0.999999)))

    def simulate_cycle(line: int, time: dt.datetime, labels: tuple) -> dt.datetime:
        for _ in range(0 if line == 5 else rng.choices((0, 1, 2), (1, 8, 1))[0]):
            plant.request(add_jitter(time), **make_metadata(time, line))
        for scan_index in range(
            0 if line == 6 else rng.choices((0, 1, 2), (1, 7, 2))[0]
        ):
            scan_time = time + seconds(rng.choice((0, 10, 10, 10, 10, 60)))
            scan_labels = (
                (rng.choice(PRODUCTS), labels[1], "WO-stray") if scan_index else labels
            )
            plant.scan(
                add_jitter(scan_time), scan_labels, **make_metadata(scan_time, line)
            )
        status_words = (*rng.choice((AUTOMATIC_WORDS, MANUAL_WORDS)), 0)
        for status_word in status_words[: rng.choice((0, 3, 7, 7, 7))]:
            time += seconds(rng.choices((0, 10, 30, 60, 1800), (3, 12, 12, 12, 1))[0])
            status = (
                rng.choice(EDGE_CASE_STATUSES) if rng.random() < 0.12 else status_word
            )
            device_time = time - seconds(40 if line == 2 else 0)
            plant.reading(add_jitter(device_time), status, **make_metadata(time, line))
        return time + seconds(rng.choice((0, 20, 60, 700)))

    for line in range(1, 7):
        for burst in rng.sample(BURSTS, len(BURSTS) - line + 1):
            time, product = at(burst), rng.choice(PRODUCTS)
            for _ in range(rng.randint(3, 14)):
                product = rng.choice((product, rng.choice(PRODUCTS)))
                order = rng.choice(
                    (f"WO-00100000{6 + line // 2}", f"WO{line}-{burst}", "", None)
                )
                time = simulate_cycle(
                    line, time, (product, rng.choice(OPERATORS), order)
                )
            plant.reading(time + dt.timedelta(days=2), 63, **make_metadata(time, line))
        plant.request(None, **make_metadata(time, line))
        plant.scan(None, ("P404", "OP1", "WO1"), **make_metadata(time, line))
        for date, text in [
            (None, "10:00:00"),
            *((time.date(), text) for text in EDGE_CASE_TIMES),
        ]:
            plant.add(READINGS, line, 63, date, text, time, row_id=next(ids))
        plant.reading(at("1969-12-31 23:59:58.5"), 1, **make_metadata(time, line))

    _add_other_tables(plant, rng)
    for source, rows in plant.rows.items():
        if source is not CATALOG:
            rows.extend(rng.sample(rows, len(rows) // 10))
        rng.shuffle(rows)
    _add_shifts_and_standards(plant, rng)
    return plant


def _add_shifts_and_standards(plant: Plant, rng: random.Random) -> None:
    """Add standard cycle times and short, overlapping shifts that start or end mid-cycle."""
    plant.rows[PRODUCT_STANDARDS] += [
        ("P1", 100),
        ("P2", 90_000),
        ("P3", 0),
        ("", None),
    ]
    for _ in range(250):
        start = at(rng.choice(BURSTS)) + seconds(
            rng.randrange(12) * 300 + rng.choice((0, 0.5))
        )
        end = start + seconds(rng.choice((-60, 0, 40, 300, 1200, 7 * 86_400)))
        break_time = rng.choice((None, -5, 0, 30, 300))
        plant.add(
            SHIFT_CALENDAR,
            rng.randint(1, 7),
            rng.choice((*[start] * 9, None)),
            end,
            break_time,
        )


def _add_other_tables(plant: Plant, rng: random.Random) -> None:
    plant.describe(P1=' Ünit "one"\n', P2=None, P3="", P4="x" * 5_000)
    for _ in range(20):
        update = (rng.choice((*PRODUCTS, "P5")), rng.choice(("new", "", None)))
        plant.add(CATALOG_UPDATES, *update, at(rng.choice(BURSTS[:2])))
    for _ in range(14):
        _, line, request_time, _ = rng.choice(plant.rows[REQUESTS])
        text = rng.choice(
            (str(request_time), str(request_time), rng.choice(EDGE_CASE_CURSORS))
        )
        plant.add(CURSOR_WRITES, line, text, at(rng.choice(BURSTS[:2])))
    plant.add(CURSOR_WRITES, 99, "2024-02-20 10:00:00.5", at(BURSTS[0]))
    dates = [None, dt.date(2023, 1, 31), *(at(burst).date() for burst in BURSTS)]
    for _ in range(150):
        subject, codes = rng.choice((("operator", OPERATORS), ("product", PRODUCTS)))
        subject = rng.choices((subject, subject.upper(), None), (8, 1, 1))[0]
        plant.add(
            REPORT_PERIODS,
            subject,
            rng.choice((*codes, "idle")),
            *rng.choices(dates, k=2),
        )
