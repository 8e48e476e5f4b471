"""Equipment status reports: decoded readings, state dwell times and state paths."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    nullifzero,
    regexp_replace,
)

from taktline import defaults
from taktline.functions.clock import timestamp_ntz_literal, seconds_between
from taktline.functions.columns import alias_columns
from taktline.functions.status import (
    current_label,
    current_phase,
    current_state,
    history_text,
    state_label,
    status_word,
)
from taktline.operators.ranking import compute_medians
from taktline.operators.timeline import collapse_runs
from taktline.plans.correlation import LINE_KEYS, Dates, read_facts
from taktline.plans.paths import build_state_paths
from taktline.sources.logs import READINGS
from taktline.workspace import materialize_with_metrics

# Phase sequences of a regular cycle, with an automatic and a manual flip respectively.
STANDARD_PATHS = ("1>2>3>4>5>6", "1>2>4>5>6")


def decode_equipment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each equipment log row into its event time, furthest phase and phase history.

    All rows are kept, including duplicates and rows with an invalid timestamp or status.
    """
    return READINGS.read(spark, data_dir).select(
        "record_id",
        "line_id",
        *alias_columns(
            event_time=READINGS.event_time(),
            status_word=status_word("status_field"),
            current_label=current_label("status_field"),
            history_text=history_text("status_field"),
        ),
    )


def filter_events_between(
    events: DataFrame, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Filter events to ``(start, end]``, so adjacent ranges have no overlaps or gaps."""
    time = col("event_time")
    in_date_range = col("event_date").between(start.date(), end.date())
    return events.where(
        in_date_range
        & (time > timestamp_ntz_literal(start))
        & (time <= timestamp_ntz_literal(end))
    )


def equipment_time_range(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = defaults.EARLY_CUTOFF,
    end: dt.datetime = defaults.CUTOFF,
) -> DataFrame:
    """Return deduplicated readings from ``start`` (exclusive) to ``end`` (inclusive)."""
    status = status_word("status_field").alias("status_word")
    readings = filter_events_between(READINGS.read_events(spark, data_dir), start, end)
    return readings.select("record_id", "line_id", "event_time", status).distinct()


def build_state_runs(readings: DataFrame) -> DataFrame:
    """Group each line's readings into state runs with ``collapse_runs`` and add the dwell time."""
    state = current_state("status_field")
    runs = collapse_runs(
        readings, LINE_KEYS, time="event_time", value=state, raw=READINGS.raw_rows()
    )
    return runs.withColumn("dwell_seconds", seconds_between("run_start", "next_start"))


def status_dwell_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the intervals that each machine spent in one state, with their durations.

    An interval ends only when another state is reported, so a line's latest one has a null end.
    """
    return build_state_runs(READINGS.read_dated(spark, data_dir)).select(
        "line_id",
        *alias_columns(
            interval_start=col("run_start"),
            interval_end=col("next_start"),
            current_label=state_label("run_value"),
            readings=col("run_rows"),
        ),
        "dwell_seconds",
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and median dwell time of each state transition per line.

    A frequent transition that skips a phase or goes backward indicates a faulty sensor.
    """
    transitions = build_state_runs(READINGS.read_dated(spark, data_dir)).where(
        isnotnull("next_value")
    )
    outgoing_count = F.sum("value_count").over(
        Window.partitionBy("line_id", "run_value")
    )
    return compute_medians(
        transitions, ["line_id", "run_value", "next_value"], "dwell_seconds"
    ).select(
        "line_id",
        *alias_columns(
            from_label=state_label("run_value"),
            to_label=state_label("next_value"),
            transitions=col("value_count"),
            from_share=col("value_count") / outgoing_count,
            median_dwell_seconds=col("median"),
        ),
    )


def cycle_variants(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """Group cycles by their observed phase sequence, such as ``1>2>4>5>6``.

    The share of non-standard paths measures rework, aborts and missing readings.
    """
    paths = build_state_paths(
        read_facts(spark, data_dir, dates), nullifzero(current_phase("field_24"))
    )
    variants = paths.groupBy("path").agg(
        *alias_columns(
            cycles=count("*"),
            line_count=count_distinct("line_id"),
            mean_total_seconds=avg("total_seconds"),
        )
    )
    variants, totals = materialize_with_metrics(variants, cycles=F.sum("cycles"))
    state_path = regexp_replace("path", "(?<=.)(?=.)", ">")
    return variants.select(
        state_path.alias("state_path"),
        "cycles",
        "line_count",
        (col("cycles") / totals["cycles"]).alias("cycle_share"),
        "mean_total_seconds",
        state_path.isin(*STANDARD_PATHS).alias("is_standard"),
    )
