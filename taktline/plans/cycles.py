"""Reconstruct production cycles from facts and compute their phase durations.

A *cycle* aggregates the facts in one request window. It is assigned to the request date, even if it
runs past midnight. A *milestone* is the timestamp of its earliest fact with a given status bit set.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lit,
    to_date,
    when,
)

from taktline.functions.clock import (
    MINUTE,
    combine_date_time,
    elapsed_minutes,
    seconds_between,
    format_time_of_day,
)
from taktline.functions.columns import alias_columns
from taktline.functions.exact import integer_divide
from taktline.functions.status import MILESTONE_BITS, has_milestone, phase_bits
from taktline.plans.catalog import ProductCatalog
from taktline.plans.correlation import (
    CycleFilter,
    Dates,
    CycleScope,
    WindowSelection,
    build_facts,
    select_windows_and_readings,
    read_facts,
    windows_with_scans,
)
from taktline.rules import DEFAULT_RULES, Rules
from taktline.sources.files import CYCLES
from taktline.sources.logs import READINGS, PlantEvents

SCAN_LABELS = ("product_code", "operator_code", "order_id")

# The milestones that every finished unit should reach, and the phases between them.
WORK_MILESTONES = (
    "side_a_start",
    "side_a_end",
    "side_b_start",
    "side_b_end",
    "process_end",
)
WORK_PHASES = dict(
    zip(("side_a", "flip", "side_b", "final"), pairwise(WORK_MILESTONES))
)


def build_cycles(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate facts into one row per window, with scan labels, milestones and summary metrics."""
    window_keys = ["line_id", "timestamp_conveyor", "code_timestamp", *SCAN_LABELS]
    return _with_durations(facts.groupBy(*window_keys).agg(*_fact_aggregates(rules)))


def build_stored_cycles(
    facts: DataFrame, rules: Rules = DEFAULT_RULES, begun: DataFrame | None = None
) -> DataFrame:
    """Build cycles like ``build_cycles``, but from an append-only fact table.

    Late-arriving rows can leave one scan stored under two requests or with two sets of labels. All
    facts for a scan and date still form one cycle, using the minimum request time and labels. If a
    scan appears under several dates, the latest is kept because its request is closest to the scan.

    ``begun`` holds partial cycles to merge in, so their facts do not need to be read again.
    """
    min_aggs = [
        F.min(name).alias(name) for name in ("timestamp_conveyor", *SCAN_LABELS)
    ]
    keys = ["line_id", "process_date", "code_timestamp"]
    cycles = facts.groupBy(keys).agg(*min_aggs, *_fact_aggregates(rules))
    if begun is not None:
        partials = cycles.union(begun.select(cycles.columns))
        cycles = (
            partials.groupBy(keys)
            .agg(*min_aggs, *_merge_fact_aggregates())
            .select(cycles.columns)
        )
    latest_date = F.max("process_date").over(
        Window.partitionBy("line_id", "code_timestamp")
    )
    cycles = cycles.withColumn("latest", latest_date)
    return _with_durations(cycles.where("process_date = latest").drop("latest"))


def build_request_ledger(
    events: PlantEvents, dates: Dates = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per window, scanned or not, with the cycle columns and ``next_conveyor``.

    ``is_cycle`` flags windows that have both a scan and a reading. When ``dates`` is given, only
    those windows are guaranteed to include all their readings.
    """
    if dates is None:
        windows = windows_with_scans(events.requests, events.scans, rules)
        return summarize_windows(windows, events.readings, rules)
    windows, readings = select_windows_and_readings(
        events, CycleFilter.of(dates), rules
    )
    selection = WindowSelection.of(windows)
    return summarize_windows(selection.windows, selection.near(readings), rules)


def summarize_windows(
    windows: DataFrame, readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``build_request_ledger`` rows for the given windows."""
    window_keys = [
        "line_id",
        "timestamp_conveyor",
        "next_conveyor",
        "code_timestamp",
        *SCAN_LABELS,
    ]
    facts = build_facts(windows, readings, keep="intervals")
    ledger = facts.groupBy(*window_keys).agg(*_fact_aggregates(rules))
    is_cycle = isnotnull("code_timestamp") & isnotnull("first_equipment")
    return _with_durations(ledger).withColumn("is_cycle", is_cycle)


def _fact_aggregates(rules: Rules) -> list[Column]:
    time = col("timestamp_equipment")
    status_word = col("field_24")
    return alias_columns(
        equipment_records_count=count(time),
        first_equipment=F.min(time),
        last_equipment=F.max(time),
        **{
            name: F.min(when(has_milestone(status_word, name), time))
            for name in MILESTONE_BITS
        },
        fresh_start=F.min(
            when(phase_bits(status_word) == MILESTONE_BITS["side_a_start"], time)
        ),
        is_completed=F.max(
            when(status_word.isin(list(rules.completed_words)), 1).otherwise(0)
        ),
    )


def _merge_fact_aggregates() -> list[Column]:
    """Return expressions that merge a cycle's partial ``_fact_aggregates`` results."""
    agg_fns = dict.fromkeys(("first_equipment", *MILESTONE_BITS, "fresh_start"), F.min)
    agg_fns |= {
        "equipment_records_count": F.sum,
        "last_equipment": F.max,
        "is_completed": F.max,
    }
    return [agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]


def _with_durations(cycles: DataFrame) -> DataFrame:
    closed_at = coalesce("process_end", "last_equipment")
    return cycles.withColumns(
        {
            "process_date": to_date("timestamp_conveyor"),
            "closed_at": closed_at,
            "total_seconds": seconds_between("first_equipment", closed_at),
            "time_minutes": integer_divide(
                seconds_between("first_equipment", "last_equipment"), MINUTE
            ),
            "wait_time_seconds": seconds_between("timestamp_conveyor", "fresh_start"),
        }
    )


def is_finished() -> Column:
    """Return whether a cycle reached the process end milestone."""
    return isnotnull("process_end")


def has_audit_bit(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a cycle had an audit bit set, usually side B end or process end."""
    audit_milestones = (
        name for name, bit in MILESTONE_BITS.items() if bit in rules.audit_bits
    )
    return coalesce(*audit_milestones, lit(None)).isNotNull()


def is_overlong(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a cycle's duration is strictly greater than ``rules.overlong_seconds``."""
    return col("total_seconds") > rules.overlong_seconds


def has_plausible_duration() -> Column:
    """Return whether a cycle's duration is positive and within the default overlong threshold."""
    return col("total_seconds").between(1, DEFAULT_RULES.overlong_seconds)


def calendar_keys() -> dict[str, Column]:
    """Return the first fact's time of day, and that time combined with the request date."""
    start_time = format_time_of_day("first_equipment")
    return {
        "start_time": start_time,
        "timestamp_mark": combine_date_time("process_date", start_time),
    }


def overall_minutes() -> dict[str, Column]:
    """Return total and production time, using the last fact when an end milestone is missing."""
    work_end = coalesce("side_b_end", "last_equipment")
    return {
        "total_time_minutes": elapsed_minutes("first_equipment", "closed_at"),
        "production_time_minutes": elapsed_minutes("side_a_start", work_end),
    }


def wait_minutes(previous_end: Column | None = None) -> dict[str, Column]:
    """Return idle time since the line's previous cycle that day, and the pre-production delays.

    If the input does not cover the line's whole day, pass that cycle's process end as
    ``previous_end``.
    """
    if previous_end is None:
        line_day_window = Window.partitionBy("line_id", "process_date")
        ordered_window = line_day_window.orderBy("timestamp_conveyor", "code_timestamp")
        previous_end = lag("process_end").over(ordered_window)
    equipment_delay = elapsed_minutes("timestamp_conveyor", "first_equipment")
    return {
        "wait_time_minutes": elapsed_minutes(previous_end, "timestamp_conveyor"),
        "conveyor_to_code_minutes": elapsed_minutes(
            "timestamp_conveyor", "code_timestamp"
        ),
        "conveyor_to_equipment_minutes": equipment_delay,
        "code_to_start_minutes": elapsed_minutes("code_timestamp", "first_equipment"),
        "pre_production_time_minutes": equipment_delay,
    }


def phase_minutes() -> dict[str, Column]:
    """Return each phase's duration, which is null for an automatic flip with no recorded start."""
    flip_minutes = elapsed_minutes("side_a_end", "side_b_start")
    is_manual = isnull("auto_flip")
    is_measurable = isnotnull("side_a_end") | isnull("side_b_start")
    work_end = coalesce("process_end", "side_b_end")
    return {
        "time_side_a_minutes": elapsed_minutes("side_a_start", "side_a_end"),
        "auto_flip_time_minutes": when(is_manual, 0.0).when(
            is_measurable, flip_minutes
        ),
        "manual_flip_time_minutes": when(is_manual, flip_minutes).otherwise(0.0),
        "time_side_b_minutes": elapsed_minutes("side_b_start", "side_b_end"),
        "final_time_minutes": elapsed_minutes("side_b_end", "process_end"),
        "post_production_time_minutes": elapsed_minutes(work_end, "last_equipment"),
    }


def quality_flags(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return flags for unfinished and overlong cycles, which still count toward all metrics."""
    return {
        "is_incomplete": (~is_finished()).cast("int"),
        "is_discarded": is_overlong(rules).cast("int"),
    }


def add_cycle_timings(
    cycles: DataFrame, rules: Rules = DEFAULT_RULES, previous_end: Column | None = None
) -> DataFrame:
    """Add calendar keys, overall, wait and phase durations, and quality flags to the cycles."""
    duration_columns = overall_minutes() | wait_minutes(previous_end) | phase_minutes()
    return cycles.withColumns(calendar_keys() | duration_columns | quality_flags(rules))


def build_process_rows(
    cycles: DataFrame, catalog: ProductCatalog, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the process table rows by enriching cycles with timings and product descriptions."""
    return catalog.describe(add_cycle_timings(cycles, rules))


def read_cycles(
    spark: SparkSession,
    data_dir: str,
    wanted: CycleScope = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Read cycles from ``data_dir``, optionally filtered by request dates or a ``CycleFilter``.

    Raw logs are correlated on read. The output directory of a full run or a stream already holds
    cycles, computed with that run's rules, so reports avoid scanning and shuffling the logs.
    """
    if READINGS.exists(spark, data_dir) or not CYCLES.exists(spark, data_dir):
        return build_cycles(read_facts(spark, data_dir, wanted, rules), rules)
    cycles = CYCLES.read(spark, data_dir)
    return cycles if wanted is None else CycleFilter.of(wanted).pick(cycles)


def cycle_milestones(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """Return each cycle's product, operator and order, and when each status bit was first set.

    Milestones are reported as observed, so they can be missing or out of order.
    """
    return read_cycles(spark, data_dir, dates).select(
        "line_id",
        "timestamp_conveyor",
        "code_timestamp",
        "process_date",
        *SCAN_LABELS,
        "equipment_records_count",
        "first_equipment",
        "last_equipment",
        *MILESTONE_BITS,
        "total_seconds",
    )


def cycle_summary(spark: SparkSession, data_dir: str, dates: Dates = None) -> DataFrame:
    """Return the three per-cycle metrics that feed the daily and operator tables.

    These are whole minutes from the first fact to the last, seconds from the request until only
    side A was running, and whether a completed status word was seen. Use this to drill down into a
    daily average.
    """
    return read_cycles(spark, data_dir, dates).select(
        "line_id",
        "code_timestamp",
        "process_date",
        "operator_code",
        "time_minutes",
        "wait_time_seconds",
        "is_completed",
    )


def cycle_phase_durations(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """Split each cycle's machine time into its phases, in minutes.

    The gap between sides A and B is classified as an automatic or a manual flip. A phase with a
    missing boundary counts as 0; see ``phase_minutes`` for the one exception.
    """
    phases = alias_columns(**phase_minutes())
    return read_cycles(spark, data_dir, dates).select(
        "line_id", "code_timestamp", *phases
    )


def cycle_waits(spark: SparkSession, data_dir: str, dates: Dates = None) -> DataFrame:
    """Return the idle time before each cycle and its pre-production delays, in minutes.

    The idle time is 0 for a line's first cycle of the day and after an unfinished cycle.
    """
    return read_cycles(spark, data_dir, dates).select(
        "line_id", "code_timestamp", "process_date", *alias_columns(**wait_minutes())
    )
