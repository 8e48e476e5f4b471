"""Correlation audits that report which requests, scans and readings went unused, and why."""

from __future__ import annotations

from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from taktline.functions.clock import in_dates
from taktline.functions.columns import alias_columns
from taktline.operators.spread import spread
from taktline.operators.timeline import DedupPolicy
from taktline.plans.catalog import ProductCatalog
from taktline.plans.correlation import (
    Dates,
    assign_to_windows,
    assign_readings_to_windows,
    build_windows_for_dates,
    windows_with_scans,
)
from taktline.plans.cycles import (
    build_request_ledger,
    is_finished,
    has_audit_bit,
    read_cycles,
)
from taktline.rules import DEFAULT_RULES, Rules
from taktline.sources.logs import READINGS, REQUESTS, SCANS, PlantEvents

# Readings are pre-aggregated in hash buckets of about this size to avoid skew from a stuck clock.
_LOT_ROWS = 10_000


def unmatched_requests(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """List the windows without a scan, and how many seconds of readings each contains.

    A high ``lost_readings`` count means a unit was produced but is missing from all metrics.
    """
    events = PlantEvents.read(spark, data_dir)
    window_keys = ["line_id", "timestamp_conveyor", "window_end"]
    windows = build_windows_for_dates(
        dates, windows_with_scans, events.requests, events.scans
    )
    unmatched = windows.where(isnull("code_timestamp")).select(window_keys)
    return (
        assign_readings_to_windows(
            unmatched, events.readings, dates, raw=READINGS.raw_rows(), keep="intervals"
        )
        .groupBy(window_keys)
        .agg(F.count("event_time").alias("lost_readings"))
    )


def cycle_completion_audit(
    spark: SparkSession,
    data_dir: str,
    dates: Dates = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report whether each closed window's unit completed side B before the next request.

    A window without facts counts as incomplete. The audit does not affect any table.
    """
    ledger = build_request_ledger(PlantEvents.read(spark, data_dir), dates, rules)
    is_cycle = col("is_cycle")
    return ledger.where(isnotnull("next_conveyor")).select(
        "line_id",
        "timestamp_conveyor",
        "next_conveyor",
        when(is_cycle, col("equipment_records_count")).otherwise(0).alias("fact_count"),
        (is_cycle & has_audit_bit(rules)).alias("is_complete"),
    )


def request_funnel(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """Count the requests that reach each funnel stage up to a finished unit, per line and date.

    Each stage is a subset of the previous one, so the largest drop-off shows which device to check.
    """
    stages = {
        "requests": lit(True),
        "scanned": isnotnull("code_timestamp"),
        "with_readings": col("is_cycle"),
        "side_a_done": isnotnull("side_a_end"),
        "side_b_done": isnotnull("side_b_end"),
        "finished": is_finished(),
    }
    cumulative_conditions = zip(stages, accumulate(stages.values(), and_))
    return (
        build_request_ledger(PlantEvents.read(spark, data_dir), dates)
        .groupBy("line_id", "process_date")
        .agg(
            *(
                count_if(condition).alias(stage)
                for stage, condition in cumulative_conditions
            )
        )
    )


def completion_definitions_compared(
    spark: SparkSession,
    data_dir: str,
    dates: Dates = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count each line's cycles under the four definitions of "complete" used in the reports.

    Rows whose flags disagree explain why completion rates differ between tables.
    """
    has_both_sides = (col("side_a_end") > col("side_a_start")) & (
        col("side_b_end") > col("side_b_start")
    )
    completion_flags = alias_columns(
        by_status=col("is_completed") == 1,
        by_end_bit=is_finished(),
        by_both_sides=has_both_sides.eqNullSafe(True),
        by_audit=has_audit_bit(rules),
    )
    line_total = F.sum("cycles").over(Window.partitionBy("line_id"))
    return (
        read_cycles(spark, data_dir, dates, rules)
        .groupBy("line_id", *completion_flags)
        .agg(F.count("*").alias("cycles"))
        .withColumn("line_share", col("cycles") / line_total)
    )


def ignored_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every scan that matched no request, with the reason.

    Later scans in a window are compared with the first, since a different product or operator
    suggests that the cycle is mislabeled.
    """
    raw_scans = SCANS.read(spark, data_dir)
    fields = ["scan_id", "product_code", "operator_id"]
    scans = raw_scans.select("line_id", SCANS.event_time().alias("event_time"), *fields)
    windows = windows_with_scans(
        REQUESTS.read_events(spark, data_dir), SCANS.events(raw_scans)
    ).select(
        "line_id", "timestamp_conveyor", "window_end", struct(*fields).alias("matched")
    )
    in_window = isnotnull("timestamp_conveyor")
    differs = {name: ~col(name).eqNullSafe(col("matched")[name]) for name in fields}
    reason = when(isnull("event_time"), "no_time").when(in_window, "not_first")
    return (
        assign_to_windows(
            windows, scans, raw=DedupPolicy("scan_id", every_id=True), keep="events"
        )
        .where(differs["scan_id"])
        .select(
            "scan_id",
            "line_id",
            col("event_time").alias("scan_time"),
            reason.otherwise("no_window").alias("reason"),
            "timestamp_conveyor",
            col("matched.scan_id").alias("matched_scan_id"),
            when(in_window, differs["product_code"]).alias("product_differs"),
            when(in_window, differs["operator_id"]).alias("operator_differs"),
        )
    )


def equipment_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each line's equipment log, counting every row as a fact or by exclusion reason.

    Each row is assigned the first reason that applies, in column order, so the columns sum to
    ``rows_read``.
    """
    requests = REQUESTS.read_events(spark, data_dir)
    scans = SCANS.read_events(spark, data_dir)
    counts_per_second = _count_per_second(READINGS.read(spark, data_dir))
    has_time, in_window, has_scan = map(
        isnotnull, ("event_time", "window_end", "code_timestamp")
    )
    record_count = col("records")
    category_counts = {
        "rows_read": col("rows"),
        "repeated_rows": col("rows") - record_count,
        "untimed_rows": when(~has_time, record_count),
        "outside_rows": when(has_time & ~in_window, record_count),
        "unscanned_rows": when(in_window & ~has_scan, record_count),
        "same_second_rows": when(has_scan, record_count - 1),
        "fact_rows": when(has_scan, 1),
    }
    return (
        assign_to_windows(
            windows_with_scans(requests, scans), counts_per_second, keep="events"
        )
        .groupBy("line_id")
        .agg(
            *(
                F.sum(zeroifnull(count)).alias(name)
                for name, count in category_counts.items()
            )
        )
    )


def _count_per_second(readings: DataFrame) -> DataFrame:
    """Count ``rows`` and distinct ``records`` per line and ``event_time``, including null times."""
    row_count = readings.count()
    keys = ["line_id", "event_time"]
    bucket = pmod(xxhash64("record_id"), lit(row_count // _LOT_ROWS + 1))
    bucketed = readings.withColumns(
        {"event_time": READINGS.event_time(), "lot": bucket}
    )
    return (
        spread(bucketed, ["lot"], row_count)
        .groupBy(*keys, "lot")
        .agg(*alias_columns(rows=F.count("*"), records=count_distinct("record_id")))
        .transform(spread, keys, row_count)
        .groupBy(keys)
        .agg(*alias_columns(rows=F.sum("rows"), records=F.sum("records")))
    )


def unknown_product_codes(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """List the scanned codes that are not in the catalog, with how often and when they were seen.

    A code seen on many lines is probably a missing catalog entry; one seen on a single line is
    probably a misread. When ``dates`` is given, only scans from those dates are counted.
    """
    catalog = ProductCatalog.read(spark, data_dir)
    product_scans = SCANS.read(spark, data_dir).where(isnotnull("product_code"))
    if dates is not None:
        product_scans = SCANS.events(product_scans).where(in_dates("event_date", dates))
    time = SCANS.event_time()
    return (
        catalog.describe(product_scans)
        .where(~col("is_listed"))
        .groupBy("product_code", "line_id")
        .agg(
            *alias_columns(
                scans=count_distinct("scan_id"), first=F.min(time), last=F.max(time)
            )
        )
        .groupBy("product_code")
        .agg(
            *alias_columns(
                scan_count=F.sum("scans"),
                line_count=F.count("*"),
                first_seen=F.min("first"),
                last_seen=F.max("last"),
            )
        )
    )
