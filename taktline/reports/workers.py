"""Operator (line worker) reports: period metrics, rankings, pace and overlapping cycles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lead,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from taktline.functions.clock import DAY, HOUR, floor_time, seconds_between, week_start
from taktline.functions.columns import all_not_null, alias_columns
from taktline.functions.exact import rounded_ratio
from taktline.functions.text import normalize_text
from taktline.operators.lookup import Lookup
from taktline.operators.ranking import compute_medians, rank_by_count
from taktline.operators.timeline import split_spans
from taktline.plans.correlation import Dates
from taktline.plans.cycles import has_plausible_duration, is_finished, read_cycles
from taktline.plans.statistics import compute_operator_period_metrics
from taktline.reports.asks import read_cycles_and_periods
from taktline.workspace import materialize


def _read_cycles_with_operator(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    return read_cycles(spark, data_dir, dates).where(isnotnull("operator_code"))


def active_operators(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """List the distinct operators who worked on each date."""
    cycles = _read_cycles_with_operator(spark, data_dir, dates)
    return cycles.select("process_date", "operator_code").distinct()


def operator_period_statistics(
    spark: SparkSession,
    data_dir: str,
    operator: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Compute the operator table's metrics for each queried operator and date range.

    Means are computed over the range's cycles, not its days. An idle or unknown operator gets
    zeros. If ``operator`` and ``start`` are given, only that query is evaluated.
    """
    return compute_operator_period_metrics(
        *read_cycles_and_periods(spark, data_dir, "operator", operator, start, end)
    )


def operator_statistics_normalized(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """Compute daily metrics per operator code, ignoring case, accents and trailing spaces.

    This matches the collation of many databases. A ``spellings`` value above 1 means the operator
    table lists the same operator under several codes.
    """
    totals = alias_columns(
        cycles=count("*"), minutes=F.sum("time_minutes"), done=F.sum("is_completed")
    )
    cycle_count = F.sum("cycles")
    return (
        _read_cycles_with_operator(spark, data_dir, dates)
        .groupBy("operator_code", "process_date")
        .agg(*totals)
        .groupBy(normalize_text("operator_code").alias("operator_key"), "process_date")
        .agg(
            *alias_columns(
                spellings=count("*"),
                total_processes=cycle_count,
                average_time_minutes=rounded_ratio(F.sum("minutes"), cycle_count),
                average_efficiency=rounded_ratio(100 * F.sum("done"), cycle_count),
            )
        )
    )


def operator_weekly_ranking(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """Rank operators by finished units for each week.

    The hourly rate counts only the hours in which the operator had a request, so part-time
    operators are compared fairly.
    """
    weekly = materialize(
        _read_cycles_with_operator(spark, data_dir, dates)
        .groupBy(week_start("process_date").alias("week_start"), "operator_code")
        .agg(
            *alias_columns(
                cycles=count("*"),
                finished_cycles=count_if(is_finished()),
                active_hours=count_distinct(floor_time("timestamp_conveyor", HOUR)),
            )
        )
        .withColumn("finished_per_hour", col("finished_cycles") / col("active_hours"))
    )
    ranked = rank_by_count(weekly, ["week_start"], "finished_cycles", "week_rank")
    operator_window = Window.partitionBy("operator_code").orderBy(
        unix_date("week_start")
    )
    previous_rank = F.max("week_rank").over(operator_window.rangeBetween(-7, -7))
    return ranked.select(
        *weekly.columns, "week_rank", previous_rank.alias("previous_rank")
    )


def operator_pace_index(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """Compute each operator's pace relative to product median cycle times; above 1 is faster.

    A plain mean would favour operators who are assigned easier products.
    """
    code_columns = ["operator_code", "product_code"]
    cycles = materialize(
        read_cycles(spark, data_dir, dates)
        .where(is_finished() & has_plausible_duration() & all_not_null(*code_columns))
        .select(*code_columns, "total_seconds")
    )
    medians = Lookup(
        compute_medians(cycles, ["product_code"], "total_seconds"), ["product_code"]
    )
    actual_seconds = F.sum("total_seconds")
    standard_seconds = F.sum("median")
    return (
        medians.join(cycles)
        .groupBy("operator_code")
        .agg(
            *alias_columns(
                cycles=count("*"),
                product_count=count_distinct("product_code"),
                actual_seconds=actual_seconds,
                standard_seconds=standard_seconds,
                pace_index=standard_seconds / actual_seconds,
            )
        )
    )


def measure_overlaps(cycles: DataFrame) -> DataFrame:
    """Compute each operator's busy time, overlap time and peak number of concurrent cycles.

    Uses a sweep line over cycles split at midnight, with starts and ends netted per second. This
    limits each window partition to one row per second of one day, even for a badge used plant-wide.
    """
    intervals = cycles.select("operator_code", "first_equipment", "closed_at")
    boundary_events = array(
        struct(*alias_columns(moment=col("first_equipment"), change=lit(1))),
        struct(*alias_columns(moment=col("closed_at"), change=lit(-1))),
    )
    sweep_window = Window.partitionBy("operator_code", "day").orderBy("moment")
    concurrency = (
        split_spans(intervals, "first_equipment", "closed_at", DAY, slot="day")
        .select("operator_code", "day", inline(boundary_events))
        .groupBy("operator_code", "day", "moment")
        .agg(F.sum("change").alias("change"))
        .select(
            "operator_code",
            "moment",
            F.sum("change").over(sweep_window).alias("busy"),
            seconds_between("moment", lead("moment").over(sweep_window)).alias(
                "seconds"
            ),
        )
    )
    active_count = col("busy")
    return concurrency.groupBy("operator_code").agg(
        *alias_columns(
            overlap_seconds=F.sum(when(active_count >= 2, col("seconds"))),
            busy_seconds=F.sum(when(active_count >= 1, col("seconds"))),
            peak_lines=F.max(active_count),
            first_peak=min_by("moment", struct(-active_count, "moment")),
        )
    )


def operator_double_bookings(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """List the operator badges that had two or more concurrent cycles.

    Such a badge is shared or was left logged in, so its metrics do not describe one person.
    """
    cycles = _read_cycles_with_operator(spark, data_dir, dates).where(
        has_plausible_duration()
    )
    return measure_overlaps(cycles).where(col("peak_lines") >= 2)
