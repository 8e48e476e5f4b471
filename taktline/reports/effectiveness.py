"""Overall equipment effectiveness (OEE): availability, performance and quality per shift."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    stack,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from taktline.functions.clock import floor_time, seconds_between
from taktline.functions.columns import alias_columns
from taktline.operators.lookup import Lookup
from taktline.operators.timeline import interval_join, look_ahead
from taktline.plans.correlation import LINE_KEYS
from taktline.plans.cycles import WORK_PHASES, is_finished, read_cycles
from taktline.sources.files import PRODUCT_STANDARDS, SHIFT_CALENDAR
from taktline.workspace import materialize

PRODUCT_KEYS = ["product_code"]


def build_planned_shifts(calendar: DataFrame) -> DataFrame:
    """Return non-overlapping shifts per line that have positive ``planned_seconds``.

    Shifts with the same start are deduplicated to the lowest id, and each shift is truncated at the
    start of the next. A missing or negative break is treated as zero.
    """
    start = col("shift_start")
    end = col("shift_end")
    shifts = (
        calendar.withColumns(
            {"shift_start": floor_time(start), "shift_end": floor_time(end)}
        )
        .where(start < end)
        .groupBy("line_id", start)
        .agg(F.min(struct("shift_id", end, "planned_break_seconds")).alias("first"))
        .select("line_id", start, "first.*")
    )
    clipped = look_ahead(shifts, LINE_KEYS, "shift_start", following=start)
    clipped = clipped.withColumn("shift_end", least(end, "following"))
    planned = seconds_between(start, end) - greatest("planned_break_seconds", lit(0))
    return clipped.where(planned > 0).select(
        "line_id", start, end, planned.alias("planned_seconds")
    )


def compute_ideal_cycle_times(cycles: DataFrame, standards: DataFrame) -> DataFrame:
    """Return each product's ``ideal`` cycle time in seconds.

    Uses the planned time unless it is missing, not positive or above the product's mean, and falls
    back to the fastest observed time. Observed times come only from cycles with a positive duration
    in every phase.
    """
    seconds = col("total_seconds")
    planned = col("ideal_cycle_seconds")
    observed = cycles.where("is_regular").groupBy(PRODUCT_KEYS)
    observed = observed.agg(*alias_columns(best=F.min(seconds), mean=avg(seconds)))
    is_plan_valid = planned.between(1, coalesce("mean", planned))
    ideal = when(is_plan_valid, planned).otherwise(col("best")).alias("ideal")
    return observed.join(standards, PRODUCT_KEYS, "full").select(*PRODUCT_KEYS, ideal)


def compute_shift_oee(
    shifts: DataFrame, cycles: DataFrame, standards: DataFrame
) -> DataFrame:
    """Add the ``shift_effectiveness`` metrics to the output of ``build_planned_shifts``."""
    phase_durations = (
        zeroifnull(seconds_between(*bounds)) for bounds in WORK_PHASES.values()
    )
    is_regular = least(*phase_durations) > 0
    cycle_columns = [
        "line_id",
        *PRODUCT_KEYS,
        "first_equipment",
        "closed_at",
        "total_seconds",
    ]
    cycles = materialize(
        cycles.select(
            *cycle_columns,
            *alias_columns(finished=is_finished(), is_regular=is_regular),
        )
    )
    pace = least(try_divide("ideal", "total_seconds"), lit(1.0))
    ideal_times = Lookup(compute_ideal_cycle_times(cycles, standards), PRODUCT_KEYS)
    with_pace = ideal_times.join(cycles, "left").withColumn("pace", pace)
    shifts = materialize(shifts)

    # Attribute each cycle's full duration to the shift it closes in, then adjust at the boundaries:
    # subtract the time a running cycle has elapsed at shift start and add the same at shift end.
    closed_in_shift = interval_join(
        shifts,
        with_pace,
        LINE_KEYS,
        start="shift_start",
        end="shift_end",
        time="closed_at",
    )
    signed_bounds = stack(lit(2), "shift_start", lit(-1), "shift_end", lit(1))
    boundaries = shifts.select("*", signed_bounds.alias("moment", "sign"))
    running_at_boundary = interval_join(
        with_pace,
        boundaries,
        LINE_KEYS,
        start="first_equipment",
        end="closed_at",
        time="moment",
    ).where(col("moment") < col("closed_at"))

    def select_busy_time(
        df: DataFrame, seconds: Column, *extra_columns: str
    ) -> DataFrame:
        return df.select(
            *shifts.columns, "pace", seconds.alias("seconds"), *extra_columns
        )

    boundary_adjustment = col("sign") * seconds_between("first_equipment", "moment")
    busy_seconds = zeroifnull(F.sum("seconds"))
    closed_count = count("finished")
    factors = {
        "availability": _capped_ratio(busy_seconds, col("planned_seconds")),
        "performance": _capped_ratio(F.sum(col("seconds") * col("pace")), busy_seconds),
        "quality": _capped_ratio(count_if("finished"), closed_count),
    }
    return (
        shifts.unionByName(
            select_busy_time(closed_in_shift, col("total_seconds"), "finished"), True
        )
        .unionByName(select_busy_time(running_at_boundary, boundary_adjustment), True)
        .groupBy(shifts.columns)
        .agg(*alias_columns(cycles=closed_count, busy_seconds=busy_seconds, **factors))
        .withColumn("effectiveness", math.prod(map(col, factors)))
    )


def _capped_ratio(numerator: Column, denominator: Column) -> Column:
    return least(zeroifnull(try_divide(numerator, denominator)), lit(1.0))


def shift_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OEE and its three factors for each planned shift.

    ``availability`` is the share of planned time, excluding breaks, spent running cycles; cycles
    are split at shift boundaries. ``performance`` is the ratio of ideal to actual run time; a cycle
    that is faster than its ideal time, or has none, scores 1. ``quality`` is the share of cycles
    closed in the shift that finished, regardless of duration. Each factor is between 0 and 1, and a
    shift with no run time or no finished cycles has an OEE of 0.
    """
    shifts = build_planned_shifts(SHIFT_CALENDAR.read(spark, data_dir))
    return compute_shift_oee(
        shifts, read_cycles(spark, data_dir), PRODUCT_STANDARDS.read(spark, data_dir)
    )
