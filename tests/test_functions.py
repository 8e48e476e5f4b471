import datetime as dt
import random
from fractions import Fraction
from math import floor, isqrt

import pytest
from pyspark.sql.functions import col

from taktline.functions import clock, exact, status
from taktline.functions.text import normalize_text
from tests.helpers import table
from tests.plants import at


def evaluate(spark, dtype, values, *expressions):
    """Evaluate the expressions on a column ``x`` of ``values``, preserving input order."""
    rows = (
        table(spark, [(value,) for value in values], f"x {dtype}")
        .select(*expressions)
        .collect()
    )
    return [tuple(row) if len(row) > 1 else row[0] for row in rows]


@pytest.mark.parametrize(
    "ranges", [[], [(3, 3)], [(9, 12), (2, 6), (3, 4), (7, 7), (12, 13)]]
)
def test_in_date_ranges_handles_overlapping_adjacent_and_disjoint_ranges(spark, ranges):
    days = {day: dt.date(2024, 1, day) for day in range(1, 16)}
    predicate = clock.in_date_ranges(
        "x", [(days[first], days[last]) for first, last in ranges]
    )
    expected = [any(first <= day <= last for first, last in ranges) for day in days]
    assert evaluate(spark, "date", days.values(), predicate) == expected


def test_status_bitmask_is_decoded_into_phases(spark):
    phases = {
        1: "1",
        2: "2",
        3: "12",
        4: "3",
        7: "123",
        15: "1234",
        31: "12345",
        63: "123456",
    }
    phases |= {59: "12456", 65: "1", -1: "123456", 2.7: "2", -2.5: "23456"}
    actual = evaluate(
        spark, "double", phases, status.current_label("x"), status.history_text("x")
    )
    labels = [
        [f"start_phase_{digit}" for digit in digits] for digits in phases.values()
    ]
    assert actual == [(history[-1], " ".join(history)) for history in labels]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([None, 0, 0.5, 64, -(2.0**63)], ("no_status", "no_states")),
        (
            [float("nan"), float("inf"), -1e300, 2.0**63],
            ("invalid_value", "invalid_value"),
        ),
    ],
)
def test_statuses_without_a_phase(spark, values, expected):
    actual = evaluate(
        spark, "double", values, status.current_label("x"), status.history_text("x")
    )
    assert set(actual) == {expected}


def test_current_phase_is_highest_set_bit_of_low_six_bits(spark):
    status_words = range(-70, 200)
    expected = [(word & 63).bit_length() for word in status_words]
    assert (
        evaluate(spark, "bigint", status_words, status.current_phase("x")) == expected
    )


def test_timestamp_strings_are_parsed_strictly(spark):
    valid = [
        "2024-02-29 23:59:59",
        "0001-01-01 00:00:00.5",
        "9999-12-31 23:59:59.999999",
    ]
    # Intentionally malformed.
    invalid = [
        *("", None, "2024-02-20", "2024-02-20T10:00:00", "2024-2-20 10:00:00"),
        *("2023-02-29 10:00:00", "0000-01-01 00:00:00", "2024-02-20 24:00:00"),
        *(" 2024-02-20 10:00:00", "2024-02-20 10:00:00\n", "2024-02-20 10:00:00."),
        *(
            "2024-02-20 10:00:00.1234567",
            "2024-02-20 10:00:00Z",
            "２024-02-20 10:00:00",
        ),
    ]
    actual = evaluate(
        spark, "string", valid + invalid, clock.parse_timestamp("x").cast("string")
    )
    assert actual == valid + [None] * len(invalid)


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    dst_gap_time = at("2024-03-10 02:30:15.75")
    second = clock.floor_time("x")
    midnight = clock.timestamp_ntz_literal(dt.date(2024, 3, 10))
    actual = evaluate(
        session,
        "timestamp_ntz",
        [dst_gap_time],
        clock.format_time_of_day(second),
        clock.floor_time("x", clock.HOUR),
        clock.seconds_between(midnight, clock.plus_seconds("x", 3600)),
    )
    assert actual == [("02:30:15", at("2024-03-10 02:00"), 12_615)]


def test_floor_time_rounds_down_before_epoch(spark):
    actual = evaluate(
        spark, "timestamp_ntz", [at("1969-12-31 23:59:58.5")], clock.floor_time("x")
    )
    assert actual == [at("1969-12-31 23:59:58")]


def test_shift_name_changes_at_shift_boundaries(spark):
    times = map(at, ("05:59:59", "06:00", "13:59:59", "14:00", "22:00"))
    actual = evaluate(spark, "timestamp_ntz", times, clock.shift_name("x"))
    assert actual == ["night", "early", "early", "late", "night"]


def test_minutes_are_clamped_and_rounded(spark):
    durations = [-5, None, *range(130), 10**9 + 1]
    start = clock.timestamp_ntz_literal(at("00:00"))
    minutes = clock.elapsed_minutes(start, clock.plus_seconds(start, col("x")))
    expected = [round(max(duration or 0, 0) / 60, 2) for duration in durations]
    assert evaluate(spark, "bigint", durations, minutes) == expected


def test_ratio_and_stddev_are_exact_on_and_near_rounding_ties(spark):
    rng = random.Random(3)
    samples = [[0, 33], [100, 101], [7], [0, 10**11 + 1]]
    samples += [rng.choices(range(400), k=rng.choice((2, 2, 4, 8))) for _ in range(500)]
    sums = [(len(v), sum(v), sum(x * x for x in v)) for v in samples]
    result_df = table(
        spark, sums, "n bigint, total bigint, squares decimal(38, 0)"
    ).select(
        exact.rounded_ratio("total", 100 * col("n")),
        exact.rounded_stddev("n", "total", "squares", per_unit=100),
    )
    expected = [
        (
            floor(Fraction(total, n) + Fraction(1, 2)) / 100,
            (isqrt(4 * (n * sum_squares - total**2)) + n) // (2 * n) / 100,
        )
        for n, total, sum_squares in sums
    ]
    assert expected[:2] == [(0.17, 0.17), (1.01, 0.01)]
    assert [tuple(row) for row in result_df.collect()] == expected


def test_normalize_text_uppercases_and_strips_accents_and_trailing_spaces(spark):
    cases = {"óp1  ": "OP1", " op1": " OP1", "Straße": "STRASSE", "a\t": "A\t", " ": ""}
    cases |= {
        None: None,
        "ｘ²": "Ｘ²",
        "e\u0301\u20dd": "E",
        "한": "\u1112\u1161\u11ab",
    }
    assert evaluate(spark, "string", cases, normalize_text("x")) == list(cases.values())
