"""Maintenance planning reports: line reliability and sensor miss rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from taktline.functions.clock import seconds_between
from taktline.functions.columns import alias_columns
from taktline.operators.lookup import Lookup
from taktline.operators.timeline import collapse_runs
from taktline.plans.correlation import LINE_KEYS, Dates
from taktline.plans.cycles import WORK_MILESTONES, is_finished, read_cycles
from taktline.workspace import materialize


def line_reliability(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """Measure how often each line fails and how long it takes to recover.

    A failure is a run of consecutive unfinished cycles. It lasts from its first request to the
    request of the next finished cycle, so an ongoing failure has no recovery time. The mean between
    failures is the line's finished cycles per failure, or null if it never failed.
    """
    cycles = read_cycles(spark, data_dir, dates)
    runs = collapse_runs(
        cycles, LINE_KEYS, time="timestamp_conveyor", value=is_finished()
    )
    is_failure = ~col("run_value")
    run_length = col("run_rows")
    finished_count = zeroifnull(F.sum(when(~is_failure, run_length)))
    run_seconds = seconds_between("run_start", "next_start")
    return runs.groupBy("line_id").agg(
        *alias_columns(
            cycles=F.sum(run_length),
            failures=count_if(is_failure),
            longest_failure_cycles=zeroifnull(F.max(when(is_failure, run_length))),
            mean_cycles_between_failures=try_divide(
                finished_count, count_if(is_failure)
            ),
            mean_recovery_seconds=avg(when(is_failure, run_seconds)),
        )
    )


def sensor_miss_rates(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """Compute how often each line's sensors fail to report an expected milestone.

    A milestone is expected in every cycle that reached a later one. ``excess_score`` is the z-score
    of the line's miss rate against the plant-wide rate.
    """
    checks = (
        struct(
            lit(milestone).alias("milestone"),
            coalesce(*WORK_MILESTONES[next_index:]).isNotNull().alias("due"),
            isnull(milestone).alias("missed"),
        )
        for next_index, milestone in enumerate(WORK_MILESTONES[:-1], start=1)
    )
    sensor_counts = materialize(
        read_cycles(spark, data_dir, dates)
        .select("line_id", inline(array(*checks)))
        .where("due")
        .groupBy("line_id", "milestone")
        .agg(*alias_columns(due_cycles=count("*"), missed_cycles=count_if("missed")))
    )
    due = col("due_cycles")
    missed = col("missed_cycles")
    plant_rate = col("plant_rate")
    plant_rates = sensor_counts.groupBy("milestone").agg(
        (F.sum(missed) / F.sum(due)).alias("plant_rate")
    )
    z_score = try_divide(
        missed - due * plant_rate, sqrt(due * plant_rate * (1 - plant_rate))
    )
    metrics = alias_columns(
        miss_rate=missed / due, plant_rate=plant_rate, excess_score=z_score
    )
    with_plant_rate = Lookup(plant_rates, ["milestone"]).join(sensor_counts)
    return with_plant_rate.select(*sensor_counts.columns, *metrics)
