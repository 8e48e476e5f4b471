"""Edge-case tests for extracts and audits of raw logs, with hand-calculated expected results."""

import math

from taktline.jobs.facts import processing_statistics
from taktline.plans.correlation import asof_first_scan, request_windows
from taktline.plans.cursors import normalize_timestamps
from taktline.reports.audits import (
    completion_definitions_compared,
    cycle_completion_audit,
    equipment_row_accounting,
    request_funnel,
    unknown_product_codes,
    unmatched_requests,
)
from taktline.reports.equipment import decode_equipment_status, status_transitions
from taktline.rules import Rules
from taktline.sources.files import CURSOR_WRITES
from taktline.sources.logs import READINGS
from tests.helpers import assert_same_rows
from tests.plants import MONDAY, TUESDAY, UNFINISHED_PHASES, Plant, at, seconds


def test_request_window_excludes_start_second_and_includes_end_second(spark, tmp_path):
    plant = Plant()
    for time in (at("08:00:00.200"), at("08:00:00.900"), None, at("+08:00")):
        plant.request(time, logged=at("+09:00"))
    plant.request(at("08:00"), line=2)
    plant.scan(at("08:00:00.950"), row_id=20)
    plant.scan(at("+08:00:00.900"), (None, "OP2", ""), row_id=21)
    plant.scan(at("+08:00:00.100"), row_id=22)
    plant.scan(at("+08:10"), row_id=23)
    plant.scan(at("08:10:01"), line=2, row_id=24)
    logs = plant.write(tmp_path)
    assert_same_rows(
        request_windows(spark, logs),
        [
            (1, at("08:00"), at("+08:00"), at("+08:00")),
            (1, at("+08:00"), None, at("+08:10")),
            (2, at("08:00"), None, at("08:10")),
        ],
    )
    assert_same_rows(
        asof_first_scan(spark, logs),
        [
            (1, at("08:00"), at("+08:00"), 21, None, "OP2", ""),
            (1, at("+08:00"), at("+08:10"), 23, "P1", "OP1", "WO1"),
        ],
    )


def test_unmatched_requests_date_filter_keeps_readings_from_later_weeks(
    spark, tmp_path
):
    plant, end = Plant(), at("2024-01-22 08:00")
    for time in (at("08:00"), end):
        plant.request(time)
    for time in (
        at("08:00"),
        at("08:01"),
        at("2024-01-10 12:00"),
        end,
        end + seconds(1),
    ):
        plant.reading(time, 1)
    actual = unmatched_requests(spark, plant.write(tmp_path), [MONDAY])
    assert_same_rows(actual, [(1, at("08:00"), end, 3)])


def test_status_decoding_handles_edge_cases_without_dropping_rows(spark, tmp_path):
    plant, time = Plant(), at("08:00")
    for status in (2.7, 64, -1, None, math.nan, 2.0**63):
        plant.reading(time + seconds(0.9), status)
    plant.add(READINGS, 1, 1, MONDAY, "8:00:00", time)
    all_phases = " ".join(f"start_phase_{phase}" for phase in range(1, 7))
    assert_same_rows(
        decode_equipment_status(spark, plant.write(tmp_path)),
        [
            (1, 1, time, 2, "start_phase_2", "start_phase_2"),
            (2, 1, time, 64, "no_status", "no_states"),
            (3, 1, time, -1, "start_phase_6", all_phases),
            (4, 1, time, None, "no_status", "no_states"),
            (5, 1, time, None, "invalid_value", "invalid_value"),
            (6, 1, time, None, "invalid_value", "invalid_value"),
            (7, 1, None, 1, "start_phase_1", "start_phase_1"),
        ],
    )


def test_timestamps_require_exact_format_and_valid_datetime(spark, tmp_path):
    plant = Plant()
    invalid_timestamps = [
        "2023-02-29 08:00:00",
        "0000-01-01 08:00:00",
        "2024-01-01T08:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 08:00:00\n",
        "2024-01-01 08:00:00.1234567",
    ]
    for raw_timestamp in ("2024-02-29 08:00:00.5", *invalid_timestamps):
        plant.add(CURSOR_WRITES, 1, raw_timestamp, at("09:00"))
    assert_same_rows(
        normalize_timestamps(spark, plant.write(tmp_path)),
        [
            (1, 1, True, at("2024-02-29 08:00:00.500"), at("2024-02-29 08:00")),
            *((write_id, 1, False, None, None) for write_id in range(2, 8)),
        ],
    )


def test_equipment_rows_are_classified_by_first_matching_reason(spark, tmp_path):
    plant = Plant()
    plant.cycle(at("08:00"))
    plant.request(at("09:00"))
    for _ in range(2):
        plant.reading(at("08:00:20"), 3, row_id=100)
        plant.add(READINGS, 1, 1, None, "08:00:30", at("08:01"), row_id=101)
    for time in ("08:00", "09:00", "09:10", "09:10", "09:10:01"):
        plant.reading(at(time), 0)
    logs = plant.write(tmp_path)
    assert_same_rows(equipment_row_accounting(spark, logs), [(1, 14, 2, 1, 2, 2, 1, 6)])
    assert_same_rows(
        processing_statistics(spark, logs), [(6, 6, at("08:00"), at("08:00"), 1, 1)]
    )


def test_unknown_product_codes_use_exact_match_and_deduplicate_scans(spark, tmp_path):
    plant = Plant()
    plant.describe(P1=None)
    for _ in range(2):
        plant.scan(at("08:00:00.700"), ("p1", None, None), row_id=50)
    plant.scan(at("+09:00"), ("p1", None, None), line=2)
    for code in ("P1", "", None):
        plant.scan(None, (code, None, None), logged=at("10:00"))
    logs = plant.write(tmp_path)
    assert_same_rows(
        unknown_product_codes(spark, logs),
        [("p1", 2, 2, at("08:00"), at("+09:00")), ("", 1, 1, None, None)],
    )
    assert_same_rows(
        unknown_product_codes(spark, logs, [TUESDAY]),
        [("p1", 1, 1, at("+09:00"), at("+09:00"))],
    )


def test_funnel_step_requires_all_previous_steps(spark, tmp_path):
    plant = Plant()
    plant.request(at("08:00"))
    # The 10:00 unit reports cycle completion but never reports the end of side A.
    for time, statuses in {"09:00": {}, "10:00": {20: 48}, "11:00": {20: 3}}.items():
        plant.unit(at(time), statuses)
    plant.cycle(at("12:00"), UNFINISHED_PHASES)
    plant.cycle(at("23:59"))
    assert_same_rows(
        request_funnel(spark, plant.write(tmp_path)), [(1, MONDAY, 6, 5, 4, 3, 2, 1)]
    )


def test_all_four_completion_definitions_can_differ(spark, tmp_path):
    plant = Plant()
    plant.cycle(at("08:00"))
    plant.cycle(at("09:00"), UNFINISHED_PHASES)
    for time, status in {"10:00": 32, "11:00": 63, "12:00": 1}.items():
        plant.unit(at(time), {20: status})
    assert_same_rows(
        completion_definitions_compared(spark, plant.write(tmp_path)),
        [
            (1, True, True, True, True, 1, 0.2),
            (1, False, False, True, True, 1, 0.2),
            (1, False, True, False, True, 1, 0.2),
            (1, True, True, False, True, 1, 0.2),
            (1, False, False, False, False, 1, 0.2),
        ],
    )


def test_completion_audit_uses_configured_audit_bits(spark, tmp_path):
    plant = Plant()
    plant.cycle(at("08:00"), UNFINISHED_PHASES)
    plant.request(at("09:00"))
    logs = plant.write(tmp_path)
    window = (1, at("08:00"), at("09:00"), 4)
    assert_same_rows(cycle_completion_audit(spark, logs), [(*window, True)])
    strict_audit_df = cycle_completion_audit(spark, logs, rules=Rules(audit_bits=(32,)))
    assert_same_rows(strict_audit_df, [(*window, False)])


def test_status_spans_midnight_and_latest_status_has_no_transition(spark, tmp_path):
    plant = Plant()
    for offset, status in {0: 1, 10: 1, 11: 3, 15: 1, 35: 2, 41: 1, 50: 0}.items():
        plant.reading(at("23:59:50") + seconds(offset), status)
    assert_same_rows(
        status_transitions(spark, plant.write(tmp_path)),
        [
            (1, "start_phase_1", "start_phase_2", 2, 2 / 3, 15.5),
            (1, "start_phase_1", "no_status", 1, 1 / 3, 9.0),
            (1, "start_phase_2", "start_phase_1", 2, 1.0, 5.0),
        ],
    )
