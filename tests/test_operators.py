"""Test the generic operators against brute-force results on random data with key skew."""

import datetime as dt
import random
import statistics
from itertools import combinations_with_replacement, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    greatest,
    lit,
    nullif,
    repeat,
    spark_partition_id,
    when,
)

from taktline.operators import lookup
from taktline.operators.components import connected_components
from taktline.operators.least_squares import conjugate_gradient
from taktline.operators.periods import join_periods
from taktline.operators.ranking import compute_medians, number_rows, rank_by_count
from taktline.operators.timeline import (
    DedupPolicy,
    collapse_runs,
    interval_join,
    look_ahead,
    look_back,
    split_spans,
)
from tests.helpers import assert_same_rows, rows_of, table
from tests.plants import at, seconds

TIMELINE_SCHEMA = "key int, time timestamp_ntz, value int"
BOUNDS = {"start": "opens", "end": "closes", "time": "time"}


def random_timestamps(rng, count):
    """Return distinct sorted timestamps on a three-hour grid to cover midnights and empty days."""
    return [
        at("00:00") + seconds(10_800 * step)
        for step in sorted(rng.sample(range(160), count))
    ]


def random_timeline(seed, values):
    rng = random.Random(seed)
    sizes = {1: 110, 2: 12, 3: 1}
    return [
        (key, ts, rng.choice(values))
        for key in sizes
        for ts in random_timestamps(rng, sizes[key])
    ]


@pytest.fixture(params=["broadcast", "salted"])
def join_strategy(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
        monkeypatch.setattr(lookup, "ROWS_PER_SALT", 5)
    return request.param


@pytest.mark.parametrize("direction", [look_back, look_ahead])
def test_non_null_values_propagate_across_days(spark, direction):
    rows = random_timeline(1, [None] * 12 + [1, 2, 3])
    expected = []
    for _, group in groupby(
        rows if direction is look_back else rows[::-1], key=lambda row: row[0]
    ):
        last_value = None
        for row in group:
            expected.append((*row, last_value))
            last_value = row[2] or last_value
    result = direction(
        table(spark, rows, TIMELINE_SCHEMA), ["key"], "time", seen=col("value")
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("keep", ["matches", "events", "intervals"])
def test_interval_join(spark, keep):
    rng = random.Random(2)
    events = random_timeline(2, [1])
    intervals = [
        (key, start, end, rng.choice(("a", None)))
        for key in (1, 2, 4)
        for start, end in pairwise(random_timestamps(rng, 25))
        if rng.random() < 0.8
    ]
    result = interval_join(
        table(
            spark,
            intervals,
            "key int, opens timestamp_ntz, closes timestamp_ntz, tag string",
        ),
        table(spark, events, TIMELINE_SCHEMA),
        ["key"],
        **BOUNDS,
        keep=keep,
    ).collect()

    expected = []
    for key, time, value in events:
        matches = [
            rest for k, *rest in intervals if k == key and rest[0] < time <= rest[1]
        ]
        if matches or keep == "events":
            expected.append(
                (key, time, value, *(matches[0] if matches else [None] * 3))
            )
    assert_same_rows([row for row in result if row.time], expected)
    interval_markers = {
        (row.key, row.opens, row.closes, row.tag) for row in result if not row.time
    }
    assert interval_markers == (set(intervals) if keep == "intervals" else set())


def test_long_interval_is_replicated_only_to_days_with_events(spark):
    long_interval = [(1, at("1970-01-01 00:00"), at("9999-01-01 00:00"))]
    intervals = table(
        spark, long_interval, "key int, opens timestamp_ntz, closes timestamp_ntz"
    )
    events = table(spark, [(1, at("08:00"), 5)], TIMELINE_SCHEMA)
    joined = interval_join(intervals, events, ["key"], **BOUNDS, keep="intervals")
    assert rows_of(joined.select("value")) == [(5,), (None,), (None,)]


def test_deduplicating_skewed_day_keeps_first_row_per_timestamp(spark, join_strategy):
    noon = lit("2024-01-01 12:00:00").cast("timestamp_ntz")
    events = spark.range(100_000).select(
        (col("id") < 99_990).cast("int").alias("key"),
        (noon + (col("id") % 2).cast("interval second")).alias("time"),
        (-col("id")).alias("rank"),
        nullif("id", lit(99_989)).alias("value"),
    )
    whole_day = [(key, at("00:00"), at("+00:00")) for key in (0, 1)]
    intervals = table(
        spark, whole_day, "key int, opens timestamp_ntz, closes timestamp_ntz"
    )
    joined = interval_join(
        intervals, events, ["key"], **BOUNDS, raw=DedupPolicy("rank")
    )
    expected = [(0, 99_998), (0, 99_999), (1, 99_988), (1, None)]
    assert_same_rows(joined.select("key", "value"), expected)


def test_skewed_timestamp_is_split_without_dropping_or_duplicating_ids(
    spark, join_strategy
):
    events = spark.range(300_000).select(
        lit(1).alias("key"),
        lit("2024-01-01 12:00:00").cast("timestamp_ntz").alias("time"),
        greatest("id", lit(100_000)).alias("id"),
    )
    interval_rows = [
        (1, at("2023-12-30 00:00"), at("12:00")),
        (1, at("12:00"), at("+00:00")),
    ]
    intervals = table(
        spark, interval_rows, "key int, opens timestamp_ntz, closes timestamp_ntz"
    )
    joined = interval_join(
        intervals, events, ["key"], **BOUNDS, raw=DedupPolicy("id", every_id=True)
    )
    partition_counts = joined.groupBy(spark_partition_id(), "closes").count().collect()
    assert {row.closes for row in partition_counts} == {at("12:00")}
    assert (
        sum(row["count"] for row in partition_counts) == 200_000
        and len(partition_counts) > 1
    )


@pytest.mark.parametrize("values", [[1, 2], [1] * 15 + [2], [1]])
def test_runs_are_merged_across_days(spark, values):
    rows = random_timeline(3, values)
    expected = []
    for key, group in groupby(rows, key=lambda row: row[0]):
        runs = [
            (value, [r[1] for r in run])
            for value, run in groupby(group, lambda r: r[2])
        ]
        for (value, times), (next_value, next_ts) in pairwise([*runs, (None, [None])]):
            expected.append(
                (key, value, times[0], times[-1], len(times), next_ts[0], next_value)
            )
    result = collapse_runs(
        table(spark, rows, TIMELINE_SCHEMA), ["key"], time="time", value=col("value")
    )
    assert_same_rows(result, expected)


def test_span_ending_on_boundary_is_excluded_from_next_bucket(spark):
    spans = table(
        spark,
        [(at("23:50"), at("+01:00"))],
        "opens timestamp_ntz, closes timestamp_ntz",
    )
    assert_same_rows(
        split_spans(spans, "opens", "closes", 3600, "hour"),
        [
            (at("23:50"), at("+00:00"), at("23:00")),
            (at("+00:00"), at("+01:00"), at("+00:00")),
        ],
    )


@pytest.mark.parametrize("dates", [[], ["2024-01-31", "2024-02-01", "2024-04-15"]])
def test_periods_are_split_only_into_months_with_data(spark, dates):
    bounds = [
        "1900-01-01",
        "2024-01-31",
        "2024-02-01",
        "2024-03-10",
        "2025-01-01",
        "9999-12-31",
    ]
    days = [(dt.date.fromisoformat(date),) for date in dates]
    periods = list(combinations_with_replacement(map(dt.date.fromisoformat, bounds), 2))
    periods_df = table(spark, periods, "start_date date, end_date date")
    joined = join_periods(periods_df, table(spark, days, "day date"), [], "day", "left")

    expected = [
        (start, end, sum(start <= day <= end for (day,) in days))
        for start, end in periods
    ]
    assert_same_rows(joined.groupBy(periods_df.columns).agg(F.count("day")), expected)
    assert joined.count() <= 4 * len(periods)


def test_lookup_join_matches_native_join(spark, join_strategy):
    df = table(
        spark, [(n, (1, 1, 1, 2, 3, None)[n % 6]) for n in range(300)], "n int, key int"
    )
    names = table(spark, [(1, "one"), (2, None), (4, "four")], "key int, name string")
    name_lookup = lookup.Lookup(names, ["key"])
    assert name_lookup.is_small == (join_strategy == "broadcast")
    for how in ("inner", "left", "semi", "anti"):
        assert_same_rows(name_lookup.join(df, how), df.join(names, "key", how))


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_spreads_duplicate_rows_across_partitions(
    spark, monkeypatch, hot_key
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 1_000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    key = when(col("id") % 100 == 0, col("id")).otherwise(hot_key).alias("key")
    df = session.range(0, 32_000, numPartitions=32).select(key)
    names = session.range(200).select(
        col("id").alias("key"), lit("listed").alias("name")
    )

    joined = lookup.Lookup(names, ["key"]).join(df, "left")
    assert_same_rows(joined, df.join(names, "key", "left"))
    partitions = (
        joined.groupBy(spark_partition_id())
        .agg(F.count("*"), F.count("name"))
        .collect()
    )
    assert max(size for _, size, _ in partitions) < 32_000 / 3


def test_salted_join_spreads_hot_key_from_single_input_partition(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 500)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(0, 32_000, numPartitions=1).selectExpr(
        "id", "0L AS key", "map() AS extra"
    )
    joined = lookup.Lookup(session.range(1).toDF("key"), ["key"]).join(df)
    sizes = [size for _, size in joined.groupBy(spark_partition_id()).count().collect()]
    assert sum(sizes) == 32_000 and max(sizes) < 32_000 / 3


def test_lookup_size_includes_strings_and_nested_values(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 10_000)
    for large_col in (repeat(lit("é"), 6_000), array_repeat(lit(0.123456), 2_000)):
        assert not lookup.Lookup(
            spark.range(1).withColumn("large", large_col), ["id"]
        ).is_small


def test_rows_are_numbered_across_partitions(spark, join_strategy):
    df = spark.range(150_000).select((col("id") % 50 > 0).alias("key"), "id")
    prior_cold_rows = ceil(col("id") / 50)
    expected = (
        when(col("key"), col("id") - prior_cold_rows).otherwise(prior_cold_rows) + 1
    )
    numbered = number_rows(df, ["key"], ["id"], "place")
    assert numbered.where(col("place") == expected).count() == 150_000


def test_tied_counts_share_a_rank(spark):
    df = table(
        spark, [(1, 0, 9), (1, 1, 9), (1, 2, 4), (1, 3, 0)], "k int, n int, c int"
    )
    ranked = rank_by_count(df, ["k"], "c", "place")
    assert rows_of(ranked.select("n", "place")) == [(0, 1), (1, 1), (2, 3), (3, 4)]


def test_medians(spark):
    rng = random.Random(4)
    groups = {size: rng.choices(range(-4, 9), k=size) for size in range(1, 30)}
    rows = [(key, value) for key, values in groups.items() for value in values]
    assert_same_rows(
        compute_medians(table(spark, rows, "key int, value int"), ["key"], "value"),
        [
            (k, k, statistics.median_low(v), float(statistics.median(v)))
            for k, v in groups.items()
        ],
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(100, 160), 60)
    star = [(50, leaf) for leaf in range(30, 40)]
    edges = [*pairwise(chain), *star, (1, 2), (2, 3), (3, 1), (7, 7)]
    expected = [(node, 100) for node in range(101, 160)]
    expected += [(node, 30) for node in (*range(31, 40), 50)] + [(2, 1), (3, 1)]
    assert_same_rows(
        connected_components(table(spark, edges, "a int, b int")), expected
    )


def test_long_chain_forms_single_component(spark):
    roots = connected_components(
        spark.range(10_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert rows_of(roots.groupBy("root").count()) == [(0, 10_000)]


def test_conjugate_gradient_solves_linear_system(spark):
    matrix = np.array([[5.0, 2, 0, 1], [2, 7, 3, 0], [0, 3, 4, 0], [1, 0, 0, 9]])
    target = [1.0, -2.0, 0.5, 4.0]
    unknowns = [(i, matrix[i, i], target[i]) for i in range(4)]
    off_diagonal = [
        (j, (i,), matrix[i, j]) for i, j in np.argwhere(matrix).tolist() if i != j
    ]
    result = conjugate_gradient(
        table(spark, unknowns, "id int, diagonal double, target double"),
        table(spark, off_diagonal, "id int, row struct<id: int>, weight double"),
        ["id"],
    )
    expected = enumerate(np.linalg.solve(matrix, target).tolist())
    assert_same_rows(result.select("id", "solution"), expected)
