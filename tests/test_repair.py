"""Test cycle repair by omitting known events from the logs and checking what is recovered."""

from dataclasses import replace

import pandas as pd
import pytest

from taktline.models.repair import repair_broken_cycles
from tests.plants import MANUAL_WORDS, Plant, at, seconds


@pytest.fixture(scope="module")
def units(spark, tmp_path_factory):
    """Return the repaired units by line. Each line has two valid cycles followed by one fault."""
    plant = Plant()

    def add_readings(line, start, status_words, offsets=(20, 80, 90, 150, 155)):
        for offset, status_word in zip(offsets, status_words):
            plant.reading(at(start) + seconds(offset), status_word, line)

    for line in range(1, 7):
        plant.cycle(at("23:40"), line=line)
        plant.cycle(at("23:50"), line=line)
        plant.cycle(at("+01:00"), labels=("P2", "OP2", "WO2"), line=line)
        if line != 1:
            plant.request(at("+00:00"), line)
        if line not in (2, 6):
            plant.scan(at("+00:00:10"), ("P7", "OP7", "WO7"), line)
    add_readings(1, "+00:00", MANUAL_WORDS)
    add_readings(2, "+00:00", MANUAL_WORDS)
    add_readings(3, "+00:00", (1, 1, 9, 25))
    add_readings(4, "+00:00", (1, 3))
    add_readings(
        5, "+00:00", (*MANUAL_WORDS, 1, 59), offsets=(20, 80, 90, 150, 155, 160, 165)
    )
    add_readings(6, "+00:00", (0, 0))
    repaired = repair_broken_cycles(
        spark, plant.write(tmp_path_factory.mktemp("faults"))
    )
    rows = repaired.orderBy("timestamp_conveyor").collect()
    return {line: [row for row in rows if row.line_id == line] for line in range(1, 7)}


def test_window_merged_by_missing_request_is_split(units):
    assert [unit.request_inferred for unit in units[1]] == [False, False, True, False]
    recovered = units[1][2]
    assert (recovered.product_code, recovered.label_source) == ("P7", "scan")
    assert recovered.total_seconds == 135


def test_unscanned_unit_labels_are_imputed_from_nearest_neighbour(units):
    unit = units[2][2]
    assert (unit.product_code, unit.operator_code, unit.code_timestamp) == (
        "P1",
        "OP1",
        None,
    )
    assert unit.label_source == "nearest_neighbour"


def test_missing_milestones_are_imputed_from_typical_line_phase_durations(units):
    unit = units[3][2]
    assert unit.inferred_milestones == "side_a_end process_end"
    assert (unit.side_a_end, unit.process_end) == (at("+00:01:20"), at("+00:02:35"))


def test_abandoned_unit_remains_incomplete(units):
    assert (units[4][2].process_end, units[4][2].inferred_milestones) == (None, "")


def test_stale_or_idle_readings_do_not_create_units(units):
    assert len(units[5]) == 4 and len(units[6]) == 3
