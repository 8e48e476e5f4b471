"""Recover the units that standard event correlation misses.

The logs have three kinds of gaps. A missing request merges two units into one window. A missed scan
drops a unit entirely. A faulty sensor or a missing reading leaves one of a unit's milestones null.
Each gap is imputed from the surrounding events, and the output flags which values were inferred.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from taktline.functions.clock import plus_seconds, seconds_between
from taktline.functions.columns import alias_columns
from taktline.functions.status import current_phase, status_word
from taktline.operators.lookup import Lookup
from taktline.operators.ranking import compute_medians
from taktline.operators.timeline import collapse_runs, look_ahead, look_back
from taktline.plans.correlation import LINE_KEYS, build_windows, assign_to_windows
from taktline.plans.cycles import (
    SCAN_LABELS,
    WORK_MILESTONES,
    WORK_PHASES,
    build_request_ledger,
    has_audit_bit,
)
from taktline.sources.logs import READINGS, PlantEvents
from taktline.workspace import materialize

# Phase numbers returned by ``current_phase``.
IDLE = 0
SIDE_A_RUNNING = 1
SIDE_B_DONE = 5
ENDED = 6

# How long before a unit's first event its inferred request is placed.
REQUEST_LEAD_SECONDS = 20


def infer_missing_requests(events: PlantEvents) -> DataFrame:
    """Infer the ``line_id`` and ``event_time`` of requests that are missing from the logs.

    A request is inferred when a window already contains a unit from its start to the end of side B,
    and the machine restarts and advances before the window closes. This excludes stale readings,
    which do not advance, and controllers with an early clock, which advance only in the next window.
    """
    status = status_word("status_field")
    phase = col("run_value")
    event_time = col("event_time")
    runs = collapse_runs(
        events.readings.where(status.isNotNull()),
        LINE_KEYS,
        time="event_time",
        value=current_phase(status),
        raw=READINGS.raw_rows(),
    )
    scans = events.scans.select("line_id", event_time, lit(True).alias("has_scan"))
    value_columns = ["run_value", "run_end", "next_start", "next_value", "has_scan"]
    timeline = (
        runs.withColumnRenamed("run_start", "event_time")
        .unionByName(scans, allowMissingColumns=True)
        .groupBy("line_id", event_time)
        .agg(*(F.max(name).alias(name) for name in value_columns))
    )
    history = look_back(
        materialize(assign_to_windows(build_windows(events.requests), timeline)),
        ["line_id", "timestamp_conveyor"],
        "event_time",
        last_phase=phase,
        last_start=when(phase == SIDE_A_RUNNING, event_time),
        last_done=when(phase >= SIDE_B_DONE, col("run_end")),
        last_scan=when(col("has_scan"), event_time),
    )
    last_done = col("last_done")
    last_scan = col("last_scan")
    is_restart = (phase == SIDE_A_RUNNING) & col("last_phase").isin(IDLE, ENDED)
    advances = col("next_value").between(SIDE_A_RUNNING + 1, SIDE_B_DONE - 1)
    in_window = col("next_start") <= col("window_end")
    first_event_time = when(last_scan > last_done, last_scan).otherwise(event_time)
    request_time = greatest(
        last_done, plus_seconds(first_event_time, -REQUEST_LEAD_SECONDS)
    )
    restarts = history.where(
        is_restart & advances & in_window & (last_done > col("last_start"))
    )
    return restarts.select("line_id", request_time.alias("event_time"))


def infer_labels(units: DataFrame) -> DataFrame:
    """Impute the product, operator and order of unscanned units from the nearest scanned unit.

    ``label_source`` is ``scan``, ``both_neighbours`` if the two neighbours have the same product,
    ``nearest_neighbour``, or ``none`` on a line without scans. ``units`` is read several times.
    """
    time_col = "timestamp_conveyor"
    is_scanned = isnotnull("code_timestamp")
    scan_labels = when(is_scanned, struct(time_col, *SCAN_LABELS))
    before, after = col("before"), col("after")
    after_is_nearer = seconds_between(time_col, after[time_col]) < seconds_between(
        before[time_col], time_col
    )
    labels = coalesce(scan_labels, when(after_is_nearer, after), before, after)
    source = (
        when(is_scanned, "scan")
        .when(before["product_code"] == after["product_code"], "both_neighbours")
        .when(labels.isNotNull(), "nearest_neighbour")
        .otherwise("none")
    )
    return (
        look_ahead(
            materialize(look_back(units, LINE_KEYS, time_col, before=scan_labels)),
            LINE_KEYS,
            time_col,
            after=scan_labels,
        )
        .withColumns(
            {"label_source": source, **{name: labels[name] for name in SCAN_LABELS}}
        )
        .drop("before", "after")
    )


def compute_phase_medians(units: DataFrame) -> DataFrame:
    """Compute the median seconds per line and phase, over units in which the phase was observed."""
    durations = {
        phase: seconds_between(*bounds) for phase, bounds in WORK_PHASES.items()
    }
    observed = units.unpivot(
        "line_id", alias_columns(**durations), "phase", "seconds"
    ).where("seconds > 0")
    by_line = compute_medians(observed, ["line_id", "phase"], "seconds").groupBy(
        "line_id"
    )
    return by_line.pivot("phase", list(WORK_PHASES)).max("lower_median")


def infer_milestones(units: DataFrame, phase_medians: DataFrame) -> DataFrame:
    """Impute missing milestones of completed units and list them in ``inferred_milestones``.

    Each estimate is the previous milestone plus the median phase duration, capped at the next
    observed milestone. Units that stopped before the end of side B were abandoned and are unchanged.
    """
    units = Lookup(phase_medians, LINE_KEYS).join(units, "left")
    units = units.withColumns(
        {"seen": struct(*WORK_MILESTONES), "done": has_audit_bit()}
    )
    first_milestone = WORK_MILESTONES[0]
    estimates = {first_milestone: col("first_equipment")} | {
        end: plus_seconds(start, col(phase))
        for phase, (start, end) in WORK_PHASES.items()
    }
    for index, (milestone, estimate) in enumerate(estimates.items()):
        capped = least(estimate, *WORK_MILESTONES[index + 1 :], "next_conveyor")
        inferred = when(col("done") & estimate.isNotNull(), capped)
        units = units.withColumn(milestone, coalesce(milestone, inferred))
    inferred_names = (
        when(isnull(f"seen.{name}") & isnotnull(name), name) for name in estimates
    )
    return units.withColumn("inferred_milestones", concat_ws(" ", *inferred_names))


def repair_cycles(events: PlantEvents) -> DataFrame:
    """Return one row per unit: every cycle, plus every unscanned window in which work was done."""
    inferred_requests = materialize(infer_missing_requests(events))
    requests = events.requests.select(inferred_requests.columns).union(
        inferred_requests
    )
    has_work = col("fresh_start") < greatest(*WORK_MILESTONES)
    units = materialize(
        build_request_ledger(replace(events, requests=requests)).where(
            col("is_cycle") | has_work
        )
    )
    join_keys = ["line_id", "timestamp_conveyor"]
    end_time = coalesce("process_end", "last_equipment")
    return (
        infer_milestones(infer_labels(units), compute_phase_medians(units))
        .join(
            inferred_requests.toDF(*join_keys).withColumn(
                "request_inferred", lit(True)
            ),
            join_keys,
            "left",
        )
        .select(
            *join_keys,
            isnotnull("request_inferred").alias("request_inferred"),
            "code_timestamp",
            *SCAN_LABELS,
            "label_source",
            *WORK_MILESTONES,
            "inferred_milestones",
            seconds_between("first_equipment", end_time).alias("total_seconds"),
        )
    )


def repair_broken_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all units, including those with missing requests, scans or milestones."""
    return repair_cycles(PlantEvents.read(spark, data_dir))
