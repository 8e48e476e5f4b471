"""Reports on log arrival lag and clock skew between devices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    percentile_approx,
    struct,
    when,
)

from taktline.functions.clock import MINUTE, floor_time, plus_seconds, seconds_between
from taktline.functions.columns import alias_columns
from taktline.operators.lookup import Lookup
from taktline.operators.ranking import compute_medians
from taktline.operators.spread import spread
from taktline.plans.correlation import LINE_KEYS, build_windows, assign_to_windows
from taktline.sources.logs import (
    ALL_LOGS,
    READINGS,
    REQUESTS,
    SCANS,
    Log,
    PlantEvents,
    union_logs,
)
from taktline.workspace import materialize

LATE_THRESHOLD_SECONDS = 5 * MINUTE
LAG_QUANTILES = {"p50_seconds": 0.5, "p99_seconds": 0.99, "p999_seconds": 0.999}

# Accuracy for percentile_approx: the relative rank error is at most 1 / LAG_ACCURACY.
LAG_ACCURACY = 10_000


def compute_arrival_lags(events: PlantEvents) -> DataFrame:
    """Return each distinct event with its ``lag`` from event time to arrival, in whole seconds."""
    lag = seconds_between("event_time", floor_time("logged_at")).alias("lag")

    def select_distinct_lags(log: Log, df: DataFrame) -> tuple[Log, DataFrame]:
        # Ordering by line first limits the lines per task, so each task holds few sketches.
        event_keys = ["line_id", log.id_column]
        lags = log.events(df).select(*event_keys, lag)
        return log, spread(lags, event_keys, df.count(), in_order=True).distinct()

    lags = union_logs(map(select_distinct_lags, ALL_LOGS, events.logs()))
    return lags.select("source_table", "source_id", "line_id", "lag")


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag quantiles per log and line.

    The tail quantiles indicate how much lookback a refresh needs. Counts are exact, while quantiles
    are approximated with a sketch.
    """
    quantiles = percentile_approx("lag", list(LAG_QUANTILES.values()), LAG_ACCURACY)
    return (
        compute_arrival_lags(PlantEvents.read(spark, data_dir))
        .groupBy("source_table", "line_id")
        .agg(
            count("*").alias("row_count"),
            count_if(col("lag") > LATE_THRESHOLD_SECONDS).alias("over_five_minutes"),
            *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
        )
    )


def compute_clock_offsets(events: PlantEvents) -> DataFrame:
    """Compute how many seconds each line's controller and scanner clocks run ahead of its conveyor.

    Most rows are logged almost immediately, so the median of event time minus arrival time
    estimates a device's clock offset and is robust to a few very late rows.
    """
    leads = compute_arrival_lags(events).withColumn("lead", -col("lag"))

    def get_log_stat(log: Log, column: str = "lower_median") -> Column:
        return F.max(when(col("source_table") == log.name, col(column)))

    return (
        compute_medians(leads, ["line_id", "source_table"], "lead")
        .groupBy("line_id")
        .agg(
            *alias_columns(
                controller_offset_seconds=get_log_stat(READINGS)
                - get_log_stat(REQUESTS),
                scanner_offset_seconds=get_log_stat(SCANS) - get_log_stat(REQUESTS),
                readings=get_log_stat(READINGS, "value_count"),
            )
        )
        .where(isnotnull("controller_offset_seconds"))
    )


def count_misplaced_readings(events: PlantEvents, offsets: DataFrame) -> DataFrame:
    """Count the readings per line that fall in the wrong window due to controller clock skew."""
    offset = col("controller_offset_seconds")
    offset_lookup = Lookup(
        offsets.where(offset != 0).select("line_id", offset), LINE_KEYS
    )
    requests = offset_lookup.join(events.requests, "semi")
    probe_times = array("reported", plus_seconds("reported", -offset))
    probes = (
        offset_lookup.join(events.readings)
        .groupBy("line_id", offset, col("event_time").alias("reported"))
        .agg(count_distinct("record_id").alias("records"))
        .select(
            "line_id", "reported", "records", explode(probe_times).alias("event_time")
        )
    )
    window_key = struct("timestamp_conveyor")
    return (
        assign_to_windows(build_windows(requests), probes, keep="events")
        .groupBy("line_id", "reported", "records")
        .agg((F.min(window_key) != F.max(window_key)).alias("moves"))
        .where("moves")
        .groupBy("line_id")
        .agg(F.sum("records").alias("misplaced_readings"))
    )


def estimate_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each line's controller and scanner clock offsets relative to its conveyor.

    A line's logs are joined only by timestamp, so ``misplaced_readings`` counts the readings that
    would be assigned to a different window if the clock were correct.
    """
    events = PlantEvents.read(spark, data_dir)
    offsets = materialize(compute_clock_offsets(events))
    misplaced = count_misplaced_readings(events, offsets)
    return offsets.join(misplaced, "line_id", "left").fillna(0, "misplaced_readings")
