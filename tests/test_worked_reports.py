"""Edge-case tests for reports on small sets of cycles, with hand-calculated expected results."""

import datetime as dt

import pytest
from taktline.models.pace import detect_pace_changes
from taktline.reports.clocks import estimate_clock_offsets
from taktline.reports.effectiveness import shift_effectiveness
from taktline.reports.lines import cycle_timeline, line_stoppages
from taktline.reports.production import production_report, rule_change_impact
from taktline.reports.products import (
    active_products,
    cycle_time_outliers,
    product_period_statistics,
)
from taktline.reports.upkeep import line_reliability, sensor_miss_rates
from taktline.reports.workers import (
    active_operators,
    operator_double_bookings,
    operator_period_statistics,
    operator_weekly_ranking,
)
from taktline.sources.files import (
    PRODUCT_STANDARDS,
    REPORT_PERIODS,
    SHIFT_CALENDAR,
)
from tests.helpers import assert_same_rows
from tests.plants import (
    MONDAY,
    TUESDAY,
    UNFINISHED_PHASES,
    WEDNESDAY,
    Plant,
    at,
    make_phase_durations,
    seconds,
)


def test_effectiveness_is_measured_against_planned_shift_time(spark, tmp_path):
    plant = Plant()
    early_shift = (at("06:00"), at("14:00"))
    late_shift = (at("14:00"), at("22:00"))
    plant.rows[PRODUCT_STANDARDS] += [("P1", 108), ("P2", 9_000)]
    for line in (1, 2, 3, 4):
        plant.add(SHIFT_CALENDAR, line, *early_shift, 1_800)
    plant.add(SHIFT_CALENDAR, 4, *late_shift, None)
    plant.add(SHIFT_CALENDAR, 5, *late_shift, 28_800)
    plant.cycle(at("08:00"), line=1)
    plant.cycle(at("08:00"), UNFINISHED_PHASES, line=2)
    # The best cycle time is 100s. The overlong cycle fails, and the slow one spans the
    # 14:00 shift change.
    for time, durations in (
        ("08:00", make_phase_durations(100)),
        ("09:00", (2_000,)),
        ("13:58", make_phase_durations(400)),
    ):
        plant.cycle(at(time), durations, ("P2", "OP1", "WO1"), line=4)
    assert_same_rows(
        shift_effectiveness(spark, plant.write(tmp_path)),
        [
            (1, *early_shift, 27_000, 1, 135, 0.005, 0.8, 1.0, 0.004),
            (2, *early_shift, 27_000, 1, 130, 130 / 27_000, 108 / 130, 0.0, 0.0),
            (3, *early_shift, 27_000, 0, 0, 0.0, 0.0, 0.0, 0.0),
            (
                4,
                *early_shift,
                27_000,
                2,
                2_200,
                2_200 / 27_000,
                225 / 2_200,
                0.5,
                225 / 54_000,
            ),
            (4, *late_shift, 28_800, 1, 300, 300 / 28_800, 0.25, 1.0, 75 / 28_800),
        ],
    )


def test_mean_between_failures_is_null_for_line_without_failures(spark, tmp_path):
    plant = Plant()
    for line, outcomes in {1: "+", 2: "+--++-", 3: "-"}.items():
        for index, outcome in enumerate(outcomes):
            plant.cycle(
                at(f"08:{index}0"),
                make_phase_durations(99) if outcome == "+" else UNFINISHED_PHASES,
                line=line,
            )
    assert_same_rows(
        line_reliability(spark, plant.write(tmp_path)),
        [(1, 1, 0, 0, None, None), (2, 6, 2, 2, 1.5, 1_200.0), (3, 1, 1, 1, 0.0, None)],
    )


def test_sensor_miss_rates_count_only_milestones_the_unit_passed(spark, tmp_path):
    plant = Plant()
    for line in (1, 2):
        plant.cycle(at("08:00"), gaps=(), line=line)
        plant.reading(at("08:02"), 9 if line == 1 else 11, line)
    assert_same_rows(
        sensor_miss_rates(spark, plant.write(tmp_path)),
        [
            (1, "side_a_start", 1, 0, 0.0, 0.0, None),
            (2, "side_a_start", 1, 0, 0.0, 0.0, None),
            (1, "side_a_end", 1, 1, 1.0, 0.5, 1.0),
            (2, "side_a_end", 1, 0, 0.0, 0.5, -1.0),
        ],
    )


def test_gap_of_exactly_ten_minutes_is_not_a_stoppage(spark, tmp_path):
    plant = Plant()
    plant.cycle(at("08:00:00"), make_phase_durations(100))
    plant.cycle(at("08:12:00"), (100,))
    plant.request(at("08:20:00"))
    plant.cycle(at("08:24:01"), labels=(None, "OP1", "WO1"))
    expected = [(1, at("08:14:00"), at("08:24:01"), 601, False, True, 1)]
    assert_same_rows(line_stoppages(spark, plant.write(tmp_path)), expected)


def test_cycle_exactly_five_deviations_from_median_is_not_an_outlier(spark, tmp_path):
    plant = Plant()
    for hour, cycle_seconds in enumerate((49, 90, 100, 100, 100, 110, 150)):
        plant.cycle(at(f"0{hour}:00"), make_phase_durations(cycle_seconds))
    expected = [(1, at("00:00"), "P1", 49, 100.0, 10.0, -5.1, False)]
    assert_same_rows(cycle_time_outliers(spark, plant.write(tmp_path)), expected)


def test_back_to_back_cycles_are_not_a_double_booking(spark, tmp_path):
    plant = Plant()
    cycle_starts = [
        ("touching", "08:00:00"),
        ("touching", "08:01:40"),
        ("two", "23:59:00"),
        ("two", "23:59:30"),
    ]
    for line, (operator_id, time) in enumerate(cycle_starts):
        plant.cycle(
            at(time), make_phase_durations(100), ("P1", operator_id, "WO1"), line
        )
    expected = [("two", 70, 130, 2, at("23:59:50"))]
    assert_same_rows(operator_double_bookings(spark, plant.write(tmp_path)), expected)


def test_change_point_detection_breaks_ties_by_earliest_split(spark, tmp_path):
    plant = Plant()
    for time, cycle_seconds in (("08:00", 100), ("+08:00", 200), ("++08:00", 300)):
        plant.cycle(at(time), make_phase_durations(cycle_seconds))
    actual = detect_pace_changes(spark, plant.write(tmp_path))
    assert_same_rows(actual, [(1, TUESDAY, 1, 2, 0.5, 1.25)])


def test_previous_rank_is_null_after_skipped_week(spark, tmp_path):
    plant = Plant()
    for line, (operator_id, day) in enumerate(zip("AABBCCA", (1, 7, 1, 1, 1, 8, 15))):
        plant.cycle(
            at(f"2024-01-{day:02} 08:00"), labels=("P1", operator_id, "WO1"), line=line
        )
    assert_same_rows(
        operator_weekly_ranking(spark, plant.write(tmp_path)),
        [
            (MONDAY, "A", 2, 2, 2, 1.0, 1, None),
            (MONDAY, "B", 2, 2, 1, 2.0, 1, None),
            (MONDAY, "C", 1, 1, 1, 1.0, 3, None),
            (dt.date(2024, 1, 8), "C", 1, 1, 1, 1.0, 1, 3),
            (dt.date(2024, 1, 15), "A", 1, 1, 1, 1.0, 1, None),
        ],
    )


def test_cycle_timeline_is_sorted_chronologically(spark, tmp_path):
    plant = Plant()
    for line, time in (
        (1, "+07:00"),
        (2, "23:59"),
        (2, "08:00"),
        (1, "08:00"),
        (3, "06:00"),
    ):
        plant.cycle(at(time), line=line)
    assert [
        row[:4] for row in cycle_timeline(spark, plant.write(tmp_path)).collect()
    ] == [
        (MONDAY, 1, 3, 1),
        (MONDAY, 2, 1, 1),
        (MONDAY, 3, 2, 1),
        (MONDAY, 4, 2, 2),
        (TUESDAY, 1, 1, 1),
    ]


def test_controller_clock_lag_misassigns_readings_just_before_a_request(
    spark, tmp_path
):
    plant = Plant()
    for time in ("08:00", "08:05"):
        plant.request(at(time))
    for time, delay in (
        ("08:00:00", 30),
        ("08:04:30", 30),
        ("08:04:31", 10),
        ("08:06:00", 10),
    ):
        plant.reading(at(time), 1, logged=at(time) + seconds(delay))
    assert_same_rows(
        estimate_clock_offsets(spark, plant.write(tmp_path)), [(1, -30, None, 4, 2)]
    )


@pytest.fixture(scope="module")
def three_days(tmp_path_factory):
    plant = Plant()
    plant.describe(P1="Alpha")
    for time, cycle_seconds in (
        ("08:00", 60),
        ("23:59", 60),
        ("+08:00", 240),
        ("++08:00", 500),
    ):
        plant.cycle(at(time), make_phase_durations(cycle_seconds))
    plant.cycle(at("+08:00"), UNFINISHED_PHASES, (None, "", None), line=2)
    for entity_type, code in (("operator", "OP1"), ("product", "P1")):
        duplicate_periods = [(code, MONDAY, TUESDAY)] * 2
        for period in (
            *duplicate_periods,
            (code, TUESDAY, MONDAY),
            ("idle", MONDAY, MONDAY),
        ):
            plant.add(REPORT_PERIODS, entity_type, *period)
    return plant.write(tmp_path_factory.mktemp("three_days"))


def test_operator_period_statistics_aggregate_over_cycles_not_days(spark, three_days):
    busy = ("OP1", MONDAY, TUESDAY, 3, 2.0, 4.0, 1.0, 1.41, 100.0, 3, 1, 0.12)
    idle = ("idle", MONDAY, MONDAY, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0, 0, 0.0)
    assert_same_rows(operator_period_statistics(spark, three_days), [busy, idle])
    assert_same_rows(
        operator_period_statistics(spark, three_days, "OP1", MONDAY, TUESDAY), [busy]
    )
    assert_same_rows(
        operator_period_statistics(spark, three_days, "idle", MONDAY), [idle]
    )


def test_product_period_statistics_aggregate_over_cycles_not_days(spark, three_days):
    expected = [
        ("P1", MONDAY, TUESDAY, "Alpha", 3, 2.0, 1.98, 4.0, 1.0, 1.41, 100.0, 30.0)
    ]
    assert_same_rows(product_period_statistics(spark, three_days), expected)
    assert_same_rows(
        product_period_statistics(spark, three_days, "P1", MONDAY, TUESDAY), expected
    )


def test_active_operators_and_products_are_filtered_by_date(spark, three_days):
    assert_same_rows(
        active_operators(spark, three_days, [TUESDAY]),
        [(TUESDAY, "OP1"), (TUESDAY, "")],
    )
    assert_same_rows(active_products(spark, three_days, [TUESDAY]), [(TUESDAY, "P1")])


def test_production_report_filter_applies_to_every_aggregation_level(spark, three_days):
    metrics = (1, 0, 0, 130, at("+08:00"), at("+08:00"))
    assert_same_rows(
        production_report(spark, three_days, MONDAY, WEDNESDAY, operator=""),
        [
            ("detail", 2, "", None, *metrics),
            ("line", 2, None, None, *metrics),
            ("operator", None, "", None, *metrics),
            ("product", None, None, None, *metrics),
            ("plant", None, None, None, *metrics),
        ],
    )


def test_rule_change_impact_compares_current_and_proposed_counts(spark, data):
    assert_same_rows(
        rule_change_impact(spark, data["worked"]),
        [
            ("current", 1, MONDAY, 8, 23, 6, 3, 1, 3),
            ("proposed", 1, MONDAY, 8, 24, 6, 4, 1, 4),
        ],
    )
