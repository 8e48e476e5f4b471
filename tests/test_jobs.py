"""Tests for the data that batch jobs persist, including on reruns and failures."""

import datetime as dt
import logging

import pyarrow.parquet as pq
import pytest
from taktline.jobs.facts import advance_cursor, correlate_events, recover_cursor
from taktline.jobs.full_run import full_processing_run
from taktline.jobs.ingest import QUARANTINE, clean_table, ingest_source_logs
from taktline.jobs.statistics import (
    refresh_one_day,
)
from taktline.sinks.warehouse import Warehouse
from taktline.sources.files import SchemaMismatch
from taktline.sources.logs import ALL_LOGS, READINGS
from tests.helpers import assert_same_rows, list_data_files, rows_of
from tests.plants import EDGE_CASE_TIMES, Plant, at, build_example_day


def test_idle_day_stores_only_a_row_of_zeros(spark, data):
    warehouse = Warehouse(spark)
    idle_date = dt.date(2024, 2, 25)
    assert refresh_one_day(spark, data["awkward"], warehouse.root, idle_date).isEmpty()
    assert rows_of(warehouse.days.read()) == [(idle_date, *[0] * 11)]
    assert warehouse.operators.is_empty() and warehouse.products.is_empty()


def test_late_request_does_not_duplicate_correlated_readings(spark, tmp_path):
    plant, output_dir = Plant(), Warehouse(spark).root
    plant.request(at("23:59"))
    plant.scan(at("+00:01"))
    plant.reading(at("+00:02"), 1)
    correlate_events(spark, plant.write(tmp_path), output_dir)
    plant.request(at("+00:00:30"))
    plant.reading(at("+00:03"), 3)
    facts_df = correlate_events(spark, plant.write(tmp_path), output_dir)
    assert_same_rows(
        facts_df.select("timestamp_conveyor", "timestamp_equipment"),
        [(at("23:59"), at("+00:02")), (at("+00:00:30"), at("+00:03"))],
    )


@pytest.mark.parametrize("first_job", [correlate_events, advance_cursor])
def test_correlation_includes_requests_older_than_stored_cursor(
    spark, tmp_path, first_job
):
    plant, output_dir = Plant(), Warehouse(spark).root
    plant.cycle(at("09:00"))
    first_job(spark, plant.write(tmp_path), output_dir)
    plant.cycle(at("08:00"))
    assert correlate_events(spark, plant.write(tmp_path), output_dir).count() == 10


def test_outlier_years_fill_calendar_without_a_partition_per_month(spark, tmp_path):
    plant, warehouse = Plant(), Warehouse(spark)
    for time in ("1970-01-01 08:00", "08:00", "9999-12-30 08:00"):
        plant.cycle(at(time))
    full_processing_run(spark, plant.write(tmp_path), warehouse.root)
    num_days = (dt.date(9999, 12, 30) - dt.date(1970, 1, 1)).days + 1
    counts_df = warehouse.days.read().selectExpr(
        "count(*)", "count(DISTINCT date)", "sum(total_processes)"
    )
    assert rows_of(counts_df) == [(num_days, num_days, 3)]
    assert len({path.parent for path in list_data_files(warehouse.days.path)}) == 81


def test_cursor_recovery_from_stored_facts_is_idempotent(spark, data):
    warehouse = Warehouse(spark)
    correlate_events(spark, data["awkward"], warehouse.root)
    recovered_df = recover_cursor(spark, data["awkward"], warehouse.root)
    cursor_cols = ["line_id", "last_processed_time"]
    assert_same_rows(
        warehouse.cursors.read().select(cursor_cols), recovered_df.select(cursor_cols)
    )

    rerun_df = recover_cursor(spark, data["awkward"], warehouse.root)
    assert_same_rows(rerun_df.select(cursor_cols), recovered_df.select(cursor_cols))
    assert {row.outcome for row in rerun_df.collect()} == {"unchanged", "no_facts"}


def test_ingestion_stores_each_row_once_or_quarantines_it(spark, data):
    warehouse = Warehouse(spark)
    for _ in range(2):
        report = ingest_source_logs(spark, data["awkward"], warehouse.root).toPandas()

    for log in ALL_LOGS:
        accepted_count = report[report.source_table == log.name].accepted_rows.sum()
        assert warehouse.open(clean_table(log)).read().count() == accepted_count
    rejected_rows = warehouse.open(QUARANTINE).read().collect()
    assert len(rejected_rows) == report.rejected_rows.sum()
    readings = [row for row in rejected_rows if row.source_table == READINGS.name]
    assert {(row.time_field, row.reason) for row in readings} == {
        ("10:00:00", "missing_date"),
        *(
            (text, "missing_time" if text is None else "malformed_time")
            for text in EDGE_CASE_TIMES
        ),
    }


def test_ingestion_raises_on_schema_mismatch(spark, tmp_path):
    input_dir = build_example_day().write(tmp_path)
    path = tmp_path / "product_scans.parquet"
    scans = pq.read_table(path).drop_columns("work_order")
    pq.write_table(
        scans.set_column(1, "line_id", scans["line_id"].cast("string")), path
    )
    with pytest.raises(
        SchemaMismatch, match="line_id .* is string; work_order .* is missing"
    ):
        ingest_source_logs(spark, input_dir)
