"""Test that streams are up to date after each micro-batch despite late data and restarts."""

import logging
import threading

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from taktline.registry import available_queries
from taktline.sinks.table import Table
from taktline.sinks.warehouse import Warehouse
from taktline.streaming.alerts import UnmatchedRequestsStream
from taktline.streaming.boards import LineStatusStream, ScanThroughputStream
from taktline.streaming.sessions import stream_operator_sessions
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    rows_of,
    run_reference_query,
)
from tests.plants import Plant, at, build_edge_case_plant, seconds

STREAMS = {
    name: job
    for name, job in available_queries().items()
    if "streaming" in job.__module__
}

# Assign each row to one of three input batches, either pseudo-randomly by ID or by log time.
ARRIVAL_ORDERS = {
    "shuffled": lambda row: row[0] % 3,
    "as_logged": lambda row: (row[-1] > at("2024-02-29"))
    + (row[-1] > at("2024-03-04 12:00")),
}


def test_alert_is_raised_once_and_cleared_by_matching_scan(spark, tmp_path):
    plant = Plant()
    for time in ("08:00", "08:10"):
        plant.request(at(time))
    job = UnmatchedRequestsStream(spark, plant.deliver(tmp_path, "requests"))
    assert job.run().count() == 2
    created_at = job.table.scan().first().created_at

    plant.scan(at("08:10"))
    plant.deliver(tmp_path, "everything_again")
    job.run()
    assert rows_of(job.table.scan().select("timestamp_conveyor", "created_at")) == [
        (at("08:10"), created_at)
    ]


def test_late_scan_merges_multi_day_sessions(spark, tmp_path):
    plant, output = Plant(), Warehouse(spark).root
    times = [at("00:00") + seconds(1800 * step) for step in range(300)]
    for step, time in enumerate([*times, times[-1] + seconds(1801)]):
        plant.scan(time, line=step % 3)
    late_scan_time = times[200]
    data_dir = plant.deliver(tmp_path, "early", lambda row: row[-1] != late_scan_time)
    assert stream_operator_sessions(spark, data_dir, output).count() == 3

    plant.deliver(tmp_path, "late", lambda row: row[-1] == late_scan_time)
    sessions = (
        stream_operator_sessions(spark, data_dir, output)
        .orderBy("session_start")
        .collect()
    )
    assert len(sessions) == 2 and tuple(sessions[0]) == (
        "OP1",
        times[0],
        times[-1],
        300,
        3,
    )


def test_batch_replay_after_failure_is_idempotent(spark, tmp_path, monkeypatch):
    class FailAfterWriteStream(ScanThroughputStream):
        def update(self, batch):
            super().update(batch)
            raise OSError("made to fail")

    plant = build_edge_case_plant(seed=3)
    output = Warehouse(spark).root
    for part in range(2):
        data_dir = plant.deliver(tmp_path, str(part), lambda row: row[0] % 2 == part)
    with pytest.raises(StreamingQueryException, match="made to fail"):
        FailAfterWriteStream(spark, data_dir, output).run(files_per_batch=1)

    monkeypatch.setattr("taktline.streaming.job.COMPACT_EVERY", 2)
    job = ScanThroughputStream(spark, data_dir, output)
    assert_same_rows(
        job.run(files_per_batch=1),
        run_reference_query("stream_scan_throughput", data_dir),
    )
    archived_files = list_data_files(job.archive.events.path)
    assert len(archived_files) == len({path.parent for path in archived_files})


def test_live_stream_finishes_current_batch_before_stopping(spark, data):
    batch_started = threading.Event()

    class InstrumentedStream(LineStatusStream):
        def update(self, batch):
            batch_started.set()
            super().update(batch)

    job = InstrumentedStream(spark, data["worked"])
    query = job.start(live=True)
    assert batch_started.wait(120)
    job.stop(query)
    assert_same_rows(
        job.table.read(), run_reference_query("stream_line_status", data["worked"])
    )

    batch_started.clear()
    job.run()
    assert not batch_started.is_set()
