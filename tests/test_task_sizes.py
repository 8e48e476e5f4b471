"""Stages that keep state per log row scale by adding tasks, so task size stays bounded."""

import datetime as dt

import pytest

from taktline.jobs.ingest import count_duplicates, profile_logs
from taktline.operators import spread
from taktline.reports import audits
from taktline.reports.clocks import approx_arrival_lag
from taktline.sources.logs import ALL_LOGS
from tests.helpers import assert_same_rows, measured, rows_of, run_reference_query
from tests.plants import Plant, at

ROWS_PER_TASK = 400


@pytest.fixture
def logs(tmp_path, monkeypatch):
    """Write 6,000 skewed readings (1,000 in the same second) and lower the rows-per-task target."""
    monkeypatch.setattr(spread, "ROWS_PER_TASK", ROWS_PER_TASK)
    plant = Plant()
    for day in range(10):
        plant.unit(at("08:00") + dt.timedelta(day), dict.fromkeys(range(20, 520), 1))
    for _ in range(1000):
        plant.reading(at("08:05"), 3)
    return plant.write(tmp_path / "logs")


def test_equipment_row_accounting_limits_rows_per_task(spark, logs, monkeypatch):
    monkeypatch.setattr(audits, "_LOT_ROWS", 50)
    with measured(spark) as metrics:
        actual = audits.equipment_row_accounting(spark, logs).toArrow()
    assert_same_rows(actual, run_reference_query("equipment_row_accounting", logs))
    assert metrics["per_task"] <= ROWS_PER_TASK


def test_count_duplicates_limits_rows_per_task(spark, logs):
    with measured(spark) as metrics:
        log_counts = [
            (log, count_duplicates(log, log.read(spark, logs))) for log in ALL_LOGS
        ]
        actual = profile_logs(log_counts).toArrow()
    assert_same_rows(actual, run_reference_query("ingest_source_logs", logs))
    assert metrics["per_task"] <= ROWS_PER_TASK


def test_approx_arrival_lag_limits_rows_per_task(spark, logs):
    with measured(spark) as metrics:
        actual = rows_of(approx_arrival_lag(spark, logs))
    columns = ["source_table", "line_id", "accepted_rows"]
    expected = run_reference_query("ingest_source_logs", logs).select(columns)
    assert_same_rows((row[:3] for row in actual), expected)
    assert metrics["per_task"] <= ROWS_PER_TASK
