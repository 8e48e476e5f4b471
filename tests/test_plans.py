"""Test the physical plan properties that the core queries rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from taktline import defaults
from taktline.functions.clock import timestamp_ntz_literal, plus_seconds
from taktline.models.limits import cycle_time_control_limits
from taktline.plans.correlation import (
    CycleFilter,
    select_windows_and_readings,
    correlate,
    correlate_single_line,
    read_facts,
)
from taktline.plans.cursors import ResumePositions
from taktline.plans.cycles import cycle_milestones
from taktline.reports.equipment import equipment_time_range
from taktline.reports.lines import cycle_timeline
from taktline.reports.orders import linked_line_groups
from taktline.reports.products import slowest_cycles_per_product
from taktline.sources.logs import PlantEvents
from tests.helpers import assert_same_rows, rows_of, table
from tests.plants import Plant, at


def executed_plan(df, capsys):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_cycle_plan_avoids_joins_python_udfs_and_single_partition(spark, data, capsys):
    plan = executed_plan(cycle_milestones(spark, data["small"]), capsys)
    assert not re.search("Join|Cartesian|Python|SinglePartition", plan)
    assert plan.count("FileScan") == 3 and "logged_at" not in plan


def test_date_filters_are_pushed_down_to_readings_scan(spark, data, capsys):
    one_day_facts = read_facts(spark, data["small"], [defaults.TARGET_DATE])
    for df in (one_day_facts, equipment_time_range(spark, data["small"])):
        plan = executed_plan(df, capsys)
        assert (
            "GreaterThanOrEqual(date_field" in plan
            and "LessThanOrEqual(date_field" in plan
        )


def test_date_filter_bounds_requests_and_scans_by_longest_window(
    spark, tmp_path, capsys
):
    plant, date = Plant(), at("08:00").date()
    plant.request(at("08:00"))
    plant.scan(at("2024-01-15 08:00"))
    plant.reading(at("2024-01-22 08:00"), 63)
    for time in ("2023-12-01 08:00", "2024-01-22 08:00", "2024-06-01 08:00"):
        plant.cycle(at(time))
    events = PlantEvents.read(spark, plant.write(tmp_path))

    plan = executed_plan(
        select_windows_and_readings(events, CycleFilter.of([date]))[0], capsys
    )
    for column in ("code_timestamp", "scanner_timestamp"):
        assert f"GreaterThanOrEqual({column},2024-01-01" in plan
        assert f"LessThan({column},2024-01-23" in plan
    assert [fact.field_24 for fact in correlate(events, [date]).collect()] == [63]


def test_incremental_run_resumes_each_line_from_its_cursor(spark, tmp_path, capsys):
    plant = Plant()
    times = [at(f"2024-0{month}-01 08:00") for month in (1, 2, 3)]
    for line in (1, 2, 3):
        for time in times:
            plant.cycle(time, line=line)
    cursor_rows = [(1, times[2]), (2, times[1])]
    cursors = table(
        spark, cursor_rows, "line_id bigint, last_processed_time timestamp_ntz"
    )
    events = PlantEvents.read(spark, plant.write(tmp_path))
    pending = ResumePositions(cursors).pending(events)
    assert rows_of(correlate(pending).groupBy("line_id").count()) == [
        (1, 5),
        (2, 10),
        (3, 15),
    ]

    pending = ResumePositions(cursors, times[2].date()).pending(events)
    for df, column in zip(pending.logs(), ("code_timestamp", "scanner_timestamp")):
        assert f"GreaterThanOrEqual({column},2024-02-01" in executed_plan(df, capsys)


def test_top_n_limit_is_applied_before_shuffle(spark, data, capsys):
    plan = executed_plan(slowest_cycles_per_product(spark, data["small"]), capsys)
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_single_line_history_is_spread_across_partitions(spark):
    def generate_events(step, offset):
        ids = spark.range(offset, 30 * 86_400, step).toDF("event_id")
        return ids.withColumn(
            "ts", plus_seconds(timestamp_ntz_literal(at("00:00")), col("event_id"))
        )

    facts = correlate_single_line(
        generate_events(600, 0), generate_events(600, 5), generate_events(10, 1)
    )
    sizes = [row[1] for row in facts.groupBy(spark_partition_id()).count().collect()]
    assert sum(sizes) == 3 * 86_400 and max(sizes) < sum(sizes) / 3


def test_logs_without_line_id_are_correlated_by_timestamp_only(spark):
    def make_log(*rows):
        parsed_rows = [(event_id, time and at(time)) for event_id, time in rows]
        return table(spark, parsed_rows, "event_id bigint, ts timestamp_ntz")

    facts = correlate_single_line(
        make_log((1, "23:00:00.7"), (2, None), (3, "++08:00")),
        make_log((5, "+10:00:00.1"), (4, "+10:00:00.9"), (6, "23:00:00.9")),
        make_log(
            (8, "++08:00:00.2"),
            (7, "++08:00:00.4"),
            (7, "++08:00:00.4"),
            (9, "++08:01"),
        ),
    )
    assert rows_of(facts) == [(at("++08:00"), at("23:00"), at("+10:00"), 4, 7)]


@pytest.mark.parametrize(
    "query", [cycle_timeline, linked_line_groups, cycle_time_control_limits]
)
def test_checkpointed_queries_tolerate_executor_loss(spark, data, monkeypatch, query):
    """Simulate executor loss by dropping cached blocks and shuffle output after each checkpoint."""
    jsc = spark.sparkContext._jsc
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed = original_checkpoint(df)
        for rdd in jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        host = jsc.sc().env().blockManager().blockManagerId().host()
        jsc.sc().env().mapOutputTracker().removeOutputsOnHost(host)
        return checkpointed

    expected = query(spark, data["awkward"]).collect()
    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)
    assert_same_rows(query(spark, data["awkward"]), expected)
