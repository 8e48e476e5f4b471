"""Tests that backfills and refreshes capture all late rows and read only data they may affect."""

import datetime as dt

import pytest

from taktline.jobs.backfill import BackfillCandidates, restate_statistics
from taktline.jobs.full_run import full_processing_run
from taktline.plans.correlation import read_inputs
from taktline.sinks.warehouse import Warehouse
from tests.helpers import (
    list_data_files,
    measured,
    rows_of,
    corrupt_files,
)
from tests.plants import TUESDAY, UNFINISHED_PHASES, WEDNESDAY, Plant, at


def write_daily_files(plant, folder, days, lines=(1, 2)):
    for day in days:
        for line in lines:
            plant.cycle(at("08:00") + dt.timedelta(day), UNFINISHED_PHASES, line=line)
        input_dir = plant.deliver_new(folder)
    return input_dir


def find_late_row_candidates(warehouse, input_dir):
    candidates = BackfillCandidates(
        warehouse, *read_inputs(warehouse.spark, input_dir), "backfills"
    ).line_days
    return candidates and rows_of(candidates.table)


def test_restatement_reads_only_affected_date_partitions(spark, tmp_path):
    plant, warehouse = Plant(), Warehouse(spark)
    full_processing_run(
        spark, write_daily_files(plant, tmp_path, range(4)), warehouse.root
    )
    corrupt_files(
        path
        for path in list_data_files(warehouse.root)
        if f"date={WEDNESDAY}" in str(path)
    )
    plant.reading(at("+08:05"), 59)
    changes_df = restate_statistics(spark, plant.deliver_new(tmp_path), warehouse.root)
    assert [row[1:5] for row in rows_of(changes_df)] == [(TUESDAY, 0, 0, 1)] * 4
