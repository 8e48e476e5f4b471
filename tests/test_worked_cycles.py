"""Tests for phase, period, work order and operator metrics against hand-calculated results."""

import datetime as dt
from taktline.models.pace import cycle_time_drift
from taktline.plans.cycles import cycle_phase_durations
from taktline.reports.audits import completion_definitions_compared
from taktline.reports.equipment import cycle_variants
from taktline.reports.lines import (
    line_period_rollup,
    phase_bottlenecks,
    rolling_line_trends,
)
from taktline.reports.orders import work_order_statistics
from taktline.reports.products import discarded_product_days, flip_mode_comparison
from taktline.reports.workers import operator_statistics_normalized
from taktline.rules import Rules
from taktline.streaming.alerts import stream_cycle_alerts
from taktline.streaming.boards import stream_work_order_progress
from tests.helpers import assert_same_rows
from tests.plants import (
    MONDAY,
    UNFINISHED_PHASES,
    WEDNESDAY,
    Plant,
    at,
    make_phase_durations,
)


def day(month, day_of_month):
    return dt.date(2024, month, day_of_month)


def test_phase_duration_is_zero_if_reversed_or_open_and_null_for_automatic_flip(
    spark, tmp_path
):
    plant, scan_time = Plant(), at("08:00:10")
    plant.cycle(at("08:00"), line=1)
    plant.reading(at("08:03:05"), 0, line=1)
    plant.unit(at("08:00"), {20: 1, 50: 13, 110: 29, 140: 29}, line=2)
    plant.unit(at("08:00"), {20: 8, 50: 15, 80: 63}, line=3)
    assert_same_rows(
        cycle_phase_durations(spark, plant.write(tmp_path)),
        [
            (1, scan_time, 1.0, 0.0, 0.17, 1.0, 0.08, 0.5),
            (2, scan_time, 0.0, None, 0.0, 1.0, 0.0, 0.5),
            (3, scan_time, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0),
        ],
    )


def test_cycle_of_exactly_thirty_minutes_is_not_discarded(spark, tmp_path):
    plant = Plant()
    for line, durations in enumerate(
        (make_phase_durations(1_800), make_phase_durations(1_801), (2_000,))
    ):
        plant.cycle(at("23:50"), durations, (None, "OP1", "WO1"), line)
        plant.request(at("+09:00"), line)
    actual = discarded_product_days(spark, plant.write(tmp_path))
    assert_same_rows(actual, [(None, MONDAY, 2, 2_000)])


def test_cycle_variants_skip_idle_readings_and_collapse_consecutive_duplicates(
    spark, tmp_path
):
    plant = Plant()
    plant.cycle(at("08:00"))
    plant.cycle(at("08:00"), make_phase_durations(65), line=2)
    plant.unit(at("09:00"), {20: 1, 30: 0, 40: 1, 50: 3, 60: 1})
    plant.unit(at("10:00"), {20: 64, 25: None})
    assert_same_rows(
        cycle_variants(spark, plant.write(tmp_path)),
        [
            ("1>2>4>5>6", 2, 2, 0.5, 100.0, True),
            ("1>2>1", 1, 1, 0.25, 40.0, False),
            ("", 1, 1, 0.25, 5.0, False),
        ],
    )


def test_normalization_ignores_case_accents_and_trailing_but_not_leading_spaces(
    spark, tmp_path
):
    plant = Plant()
    default_durations = make_phase_durations(135)
    durations_by_operator = {
        "José": default_durations,
        "JOSE ": make_phase_durations(119),
        "josé": UNFINISHED_PHASES,
    }
    durations_by_operator |= dict.fromkeys([" jose", "straße", None], default_durations)
    for line, (operator_id, durations) in enumerate(durations_by_operator.items()):
        plant.cycle(at("08:00"), durations, ("P1", operator_id, "WO1"), line)
    assert_same_rows(
        operator_statistics_normalized(spark, plant.write(tmp_path)),
        [
            ("JOSE", MONDAY, 3, 3, 1.67, 66.67),
            (" JOSE", MONDAY, 1, 1, 2.0, 100.0),
            ("STRASSE", MONDAY, 1, 1, 2.0, 100.0),
        ],
    )


def test_weekly_rollup_starts_on_monday_and_can_span_two_months(spark, tmp_path):
    plant = Plant()
    plant.cycle(at("2024-01-31 23:59"))
    plant.cycle(at("2024-02-04 08:00"), (2_000,), ("P1", None, None))
    plant.cycle(at("2024-02-05 08:00"), make_phase_durations(100), ("P2", "OP1", None))
    assert_same_rows(
        line_period_rollup(spark, plant.write(tmp_path)),
        [
            (1, "day", day(1, 31), 1, 1, 0, 135.0, 1, 1),
            (1, "day", day(2, 4), 1, 0, 1, 2_000.0, 1, 0),
            (1, "day", day(2, 5), 1, 1, 0, 100.0, 1, 1),
            (1, "week", day(1, 29), 2, 1, 1, 1_067.5, 1, 1),
            (1, "week", day(2, 5), 1, 1, 0, 100.0, 1, 1),
            (1, "month", day(1, 1), 1, 1, 0, 135.0, 1, 1),
            (1, "month", day(2, 1), 2, 1, 1, 1_050.0, 2, 1),
        ],
    )


def test_rolling_window_covers_seven_calendar_days(spark, tmp_path):
    plant = Plant()
    for day_of_month, durations in {
        1: make_phase_durations(135),
        7: UNFINISHED_PHASES,
        8: make_phase_durations(100),
        15: make_phase_durations(200),
    }.items():
        plant.cycle(at(f"2024-01-{day_of_month:02} 08:00"), durations)
    assert_same_rows(
        rolling_line_trends(spark, plant.write(tmp_path)),
        [
            (1, day(1, 1), 1, 1, 1.0, 135.0, 0, None),
            (1, day(1, 7), 1, 2, 0.5, 132.5, 0, None),
            (1, day(1, 8), 1, 2, 0.5, 115.0, 1, 2.0),
            (1, day(1, 15), 1, 1, 1.0, 200.0, 2, 0.5),
        ],
    )


def test_phase_ranking_breaks_duration_ties_by_name(spark, tmp_path):
    plant = Plant()
    plant.cycle(at("08:00"))
    plant.cycle(at("09:00"), UNFINISHED_PHASES)
    plant.cycle(at("08:00"), (20, 30, 20, 15), line=2)
    assert_same_rows(
        phase_bottlenecks(spark, plant.write(tmp_path)),
        [
            (1, "side_a", 1, 60.0, 60 / 155, 1.5, 1),
            (1, "side_b", 1, 60.0, 60 / 155, 1.5, 2),
            (1, "lead_in", 1, 20.0, 20 / 155, 1.0, 3),
            (1, "flip", 1, 10.0, 10 / 155, 0.5, 4),
            (1, "final", 1, 5.0, 5 / 155, 0.5, 5),
            (2, "flip", 1, 30.0, 30 / 105, 1.5, 1),
            (2, "lead_in", 1, 20.0, 20 / 105, 1.0, 2),
            (2, "side_a", 1, 20.0, 20 / 105, 0.5, 3),
            (2, "side_b", 1, 20.0, 20 / 105, 0.5, 4),
            (2, "final", 1, 15.0, 15 / 105, 1.5, 5),
        ],
    )


def test_work_order_on_two_lines_has_more_machine_time_than_lead_time(spark, tmp_path):
    plant = Plant()
    for line, work_order in enumerate(("WO1", "wo1", "", None)):
        plant.cycle(at("08:00"), labels=("P1", "OP1", work_order), line=line)
    plant.reading(at("08:09"), 0, line=0)
    plant.cycle(at("08:00:30"), UNFINISHED_PHASES, (None, "OP2", "WO1"), line=4)
    assert_same_rows(
        work_order_statistics(spark, plant.write(tmp_path)),
        [
            ("WO1", 2, 1, 2, 2, 1, at("08:00"), at("08:03"), 180, 265),
            ("wo1", 1, 1, 1, 1, 1, at("08:00"), at("08:02:35"), 155, 135),
        ],
    )


def test_flip_ratio_is_null_when_automatic_flip_duration_is_zero(spark, tmp_path):
    plant, p2_labels = Plant(), ("P2", "OP1", "WO1")
    plant.cycle(at("08:00"))
    plant.cycle(at("09:00"), (60, 30))
    plant.unit(at("10:00"), {20: 1, 60: 3, 62: 7, 65: 15})
    plant.cycle(at("11:00"), (60, 1_741))
    plant.cycle(at("12:00"), labels=p2_labels)
    plant.unit(at("13:00"), {20: 12, 30: 15}, p2_labels)
    assert_same_rows(
        flip_mode_comparison(spark, plant.write(tmp_path)),
        [("P1", 1, 2, 5.0, 20.0, 2 / 3, 4.0), ("P2", 1, 1, 0.0, 10.0, 0.5, None)],
    )


def test_reports_apply_custom_rules(spark, tmp_path):
    plant = Plant()
    rules = Rules(overlong_seconds=134, completed_words=(63,), audit_bits=(4,))
    plant.cycle(at("08:00"))
    logs = plant.write(tmp_path)
    assert phase_bottlenecks(spark, logs, rules=rules).isEmpty()
    assert flip_mode_comparison(spark, logs, rules=rules).isEmpty()
    assert line_period_rollup(spark, logs, rules=rules).first().discarded_cycles == 1
    comparison_df = completion_definitions_compared(spark, logs, rules=rules)
    assert_same_rows(comparison_df, [(1, False, True, True, False, 1, 1.0)])


def test_drift_uses_linear_fit_and_requires_two_dates(spark, tmp_path):
    plant = Plant()
    for time, cycle_seconds in {"08:00": 80, "+08:00": 130, "++08:00": 90}.items():
        plant.cycle(at(time), make_phase_durations(cycle_seconds))
    plant.cycle(at("08:00"), make_phase_durations(100), line=2)
    plant.cycle(at("+08:00"), UNFINISHED_PHASES, line=2)
    actual = cycle_time_drift(spark, plant.write(tmp_path))
    assert_same_rows(actual, [(1, 3, MONDAY, WEDNESDAY, 1.0, 0.95, 1.05)])


def test_cycle_can_raise_both_alerts_and_latest_is_not_flagged_interrupted(
    spark, tmp_path
):
    plant = Plant()
    cycles = {
        "08:00": make_phase_durations(1_800),
        "09:00": (1_801,),
        "10:00": UNFINISHED_PHASES,
        "11:00": (60,),
    }
    for time, durations in cycles.items():
        plant.cycle(at(time), durations)
    assert_same_rows(
        stream_cycle_alerts(spark, plant.write(tmp_path)),
        [
            (1, at("09:00"), alert, "P1", "OP1", 1_801)
            for alert in ("overlong", "interrupted")
        ],
    )


def test_work_order_progress_counts_only_first_scan_per_request(spark, tmp_path):
    plant = Plant()
    plant.describe(P1="bolt")
    plant.unit(at("08:00"), {})
    plant.scan(at("08:00:11"), ("P1", "OP1", "WO2"))
    plant.unit(at("09:00"), {}, line=2)
    plant.unit(at("10:00"), {}, ("P2", "OP1", ""))
    plant.unit(at("11:00"), {}, (None, "OP1", "WO1"))
    assert_same_rows(
        stream_work_order_progress(spark, plant.write(tmp_path)),
        [
            ("WO1", "P1", "bolt", 2, at("08:00:10"), at("09:00:10")),
            ("", "P2", "", 1, at("10:00:10"), at("10:00:10")),
        ],
    )
