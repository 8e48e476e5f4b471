"""End-to-end tests for one day on one production line, with hand-calculated expected results."""

import datetime as dt

import pytest

from taktline.jobs.full_run import full_processing_run
from taktline.reports.audits import cycle_completion_audit, unmatched_requests
from taktline.sinks.warehouse import Warehouse
from tests.helpers import rows_of
from tests.plants import at

DAY = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def warehouse(spark, data):
    warehouse = Warehouse(spark)
    full_processing_run(spark, data["worked"], warehouse.root)
    return warehouse


def test_facts_and_cursor(warehouse):
    facts_df = warehouse.facts.read()
    assert facts_df.count() == 23
    assert rows_of(facts_df.select("product_code", "code_description").distinct()) == [
        ("P1", "Alpha"),
        ("P2", "Beta"),
        ("P9", ""),
    ]
    assert warehouse.cursors.read().first().last_processed_time == at("23:58:00")


def test_process_rows(warehouse):
    df = (
        warehouse.processes.read()
        .drop("pre_production_time_minutes")
        .orderBy("code_timestamp")
    )
    metric_columns = df.columns[df.columns.index("equipment_records_count") :]
    assert [tuple(row) for row in df.select(metric_columns).collect()] == [
        (7, 5.5, 5, 0, 0.5, 1, 0.5, 2, 0.5, 0, 2.5, 0.5, 3.5, 0, 0),
        (5, 5.83, 5, 3.5, 1, 0.5, 0, 2, 0, 1, 2, 0.83, 0, 0, 0),
        (5, 5, 4, 13.67, 0.33, 1, 0.67, 1, 0, 1, 2, 0, 1, 1, 0),
        (2, 31, 31, 0, 0.5, 1, 0.5, 31, 0, 0, 0, 0, 0, 0, 1),
        (2, 1, 1, 18, 0.5, 1, 0.5, 0, None, 0, 0, 0, 0, 1, 0),
        (2, 7, 7, 0, 1, 3, 2, 7, 0, 0, 0, 0, 0, 1, 0),
    ]
    *_, unknown_product_row, overnight_row = df.collect()
    assert unknown_product_row.code_description == "NO DESCRIPTION"
    assert (overnight_row.process_date, overnight_row.timestamp_mark) == (
        DAY,
        at("00:01:00"),
    )


def test_daily_row(warehouse):
    assert rows_of(warehouse.days.read()) == [
        (DAY, 6, 9.67, 31, 1, 9.84, 3, 3, 50, 75, 180, 30)
    ]


def test_operator_rows(warehouse):
    assert rows_of(warehouse.operators.read()) == [
        ("OP1", DAY, DAY, 4, 5.5, 9, 1, 2.96, 50, 4, 3, 4),
        ("OP2", DAY, DAY, 2, 18, 31, 5, 13, 50, 2, 2, 2),
    ]


def test_product_rows(warehouse):
    assert rows_of(warehouse.products.read()) == [
        ("P1", DAY, DAY, "Alpha", 3, 14.11, 13.67, 31, 5.5, 11.94, 66.67, 4.25),
        ("P2", DAY, DAY, "Beta", 2, 6, 5.5, 7, 5, 1, 50, 10),
        ("P9", DAY, DAY, "NO DESCRIPTION", 1, 1, 1, 1, 1, 0, 0, 60),
    ]


def test_request_without_scan_is_reported_as_unmatched(spark, data):
    actual = rows_of(unmatched_requests(spark, data["worked"]))
    assert actual == [(1, at("08:20:00"), at("08:30:00"), 1)]


def test_audit_covers_every_request_with_a_successor(spark, data):
    audit = (
        cycle_completion_audit(spark, data["worked"])
        .orderBy("timestamp_conveyor")
        .collect()
    )
    assert [row.is_complete for row in audit] == [
        True,
        True,
        False,
        True,
        False,
        True,
        False,
    ]
