"""Test scheduled runs: cost, cycle counts and cycles that move between date partitions."""

import datetime as dt
import logging
import os

import pytest
from taktline.jobs.full_run import full_processing_run
from taktline.jobs.statistics import refresh_one_day
from taktline.sinks.journal import ChangeLog, Journal
from taktline.sinks.table import Table
from taktline.sinks.warehouse import Warehouse
from tests.helpers import (
    list_data_files,
    measured,
    rows_of,
    table,
)
from tests.plants import MONDAY, TUESDAY, UNFINISHED_PHASES, WEDNESDAY, Plant, at


def count_cycles_by_date(warehouse):
    """Return the cycle count per date, asserting that all tables agree."""
    counts = [
        warehouse.processes.read().groupBy("process_date").count(),
        warehouse.cycles.read().groupBy("process_date").count(),
        warehouse.days.read()
        .where("total_processes > 0")
        .select("date", "total_processes"),
        warehouse.operators.read().groupBy("start_date").sum("total_processes"),
        warehouse.products.read().groupBy("start_date").sum("total_processes"),
    ]
    first, *others = map(rows_of, counts)
    assert all(other == first for other in others)
    return dict(first)


def setup_scan_after_midnight(spark, tmp_path, scan_day="+"):
    """Store Monday's last cycle, then deliver a late Tuesday request that reassigns its scan."""
    plant, warehouse = Plant(), Warehouse(spark)
    plant.cycle(at("08:00"), UNFINISHED_PHASES, line=2)
    plant.request(at("23:59"))
    plant.scan(at(f"{scan_day}00:01"))
    plant.reading(at(f"{scan_day}00:02"), 1)
    plant.request(at(f"{scan_day}01:00"))
    full_processing_run(spark, plant.deliver_new(tmp_path), warehouse.root)
    plant.request(at("+00:00:30"))
    plant.reading(at(f"{scan_day}00:03"), 3)
    return plant, warehouse, plant.deliver_new(tmp_path)


@pytest.mark.parametrize("scan_day", ["+", "++"])
def test_late_request_across_midnight_does_not_duplicate_cycle(
    spark, tmp_path, scan_day
):
    plant, warehouse, data_dir = setup_scan_after_midnight(spark, tmp_path, scan_day)
    full_processing_run(spark, data_dir, warehouse.root)
    assert count_cycles_by_date(warehouse) == {MONDAY: 1, TUESDAY: 1}

    # Monday's stale facts are still stored and must be ignored when only Monday is refreshed.
    plant.reading(at("08:05"), 59, line=2)
    full_processing_run(spark, plant.deliver_new(tmp_path), warehouse.root)
    assert count_cycles_by_date(warehouse) == {MONDAY: 1, TUESDAY: 1}


def test_previous_date_of_moved_cycle_is_reprocessed_after_failure(
    spark, tmp_path, failing_write
):
    _, warehouse, data_dir = setup_scan_after_midnight(spark, tmp_path)
    with failing_write("daily_statistics", warehouse):
        full_processing_run(spark, data_dir, warehouse.root)
    full_processing_run(spark, data_dir, warehouse.root)
    assert count_cycles_by_date(warehouse) == {MONDAY: 1, TUESDAY: 1}


def test_refresh_one_day_warns_about_previous_date_of_moved_cycle(
    spark, tmp_path, caplog
):
    _, warehouse, data_dir = setup_scan_after_midnight(spark, tmp_path)

    def snapshot_monday():
        files = {
            path
            for path in list_data_files(warehouse.root)
            if f"date={MONDAY}" in str(path)
        }
        return files, warehouse.days.scan().where(f"date = '{MONDAY}'").collect()

    before = snapshot_monday()
    with caplog.at_level(logging.WARNING, "taktline"):
        refresh_one_day(spark, data_dir, warehouse.root, TUESDAY)
    assert (
        snapshot_monday() == before and f"{MONDAY} still holds a cycle" in caplog.text
    )

    refresh_one_day(spark, data_dir, warehouse.root, TUESDAY, cascade=True)
    assert count_cycles_by_date(warehouse) == {MONDAY: 1, TUESDAY: 1}


def test_journal_finds_last_entry_at_any_length(spark):
    journal = Journal(spark, Warehouse(spark).root, "notes")
    for length in range(10):
        assert journal.length() == length == journal.last().get("number", 0)
        journal.add({"number": length + 1})


def test_change_log_reader_returns_changes_until_acknowledged(spark):
    log = ChangeLog(spark, Warehouse(spark).root, "rows")
    assert log.reader("one").dates is None
    log.reader("one").done()
    log.announce([MONDAY, TUESDAY])
    assert log.reader("one").dates == {MONDAY, TUESDAY}
    log.narrow([TUESDAY])
    with log.signed("other"):
        log.announce([WEDNESDAY])
    assert log.reader("one", ignoring="other").dates == {TUESDAY}
    log.reader("one").done(postponed=[WEDNESDAY])
    assert log.reader("one").dates == {WEDNESDAY}
    log.announce(None)
    assert log.reader("one").dates is None
