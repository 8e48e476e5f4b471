"""Streaming tables for shop-floor dashboards: machine status, scan rates and work-order progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    max_by,
    sort_array,
    struct,
    to_date,
    when,
)

from taktline.functions.clock import HOUR, MINUTE, in_dates
from taktline.functions.columns import all_not_null, alias_columns
from taktline.functions.status import (
    current_label,
    has_milestone,
    history_text,
    status_word,
)
from taktline.operators.lookup import Lookup, build_pushdown_filter
from taktline.plans.catalog import ProductCatalog
from taktline.sinks.table import TableSpec, by_date, by_hash
from taktline.sources.logs import READINGS, REQUESTS, SCANS
from taktline.streaming.archive import LINE_HOUR_KEY
from taktline.streaming.job import StreamingJob
from taktline.workspace import materialize_with_metrics

WINDOW_SECONDS = HOUR
WINDOW_SLIDE_SECONDS = 15 * MINUTE

ORDER_ITEM_KEY = ["work_order", "product_code"]


class LineStatusStream(StreamingJob):
    """Tracks each line's latest reading in Spark's built-in state, which is only one row per line."""

    logs = (READINGS,)
    result = TableSpec(
        "line_status",
        """line_id bigint, event_time timestamp_ntz, record_id bigint, status_word bigint,
        current_label string, history_text string, last_end_seen timestamp_ntz""",
        key=("line_id",),
        partitioning=by_hash("line_id"),
    )

    def prepare(self, events: DataFrame) -> DataFrame:
        reading = struct(
            "event_time", col("source_id").alias("record_id"), "status_field"
        )
        latest_then_lowest_id = struct("event_time", bitwise_not("source_id"))
        has_ended = has_milestone(status_word("status_field"), "process_end")
        return events.groupBy("line_id").agg(
            max_by(reading, latest_then_lowest_id).alias("latest"),
            F.max(when(has_ended, col("event_time"))).alias("last_end_seen"),
        )

    def update(self, batch_df: DataFrame) -> None:
        status = col("latest.status_field")
        decoded_columns = alias_columns(
            status_word=status_word(status),
            current_label=current_label(status),
            history_text=history_text(status),
        )
        self.table.upsert(batch_df.select("*", "latest.*", *decoded_columns))


def count_scans_per_window(scans: DataFrame, catalog: ProductCatalog) -> DataFrame:
    """Count distinct scans, and those of unlisted products, per line and sliding window."""
    distinct_scans = scans.select(
        "scan_id", "line_id", "event_time", "product_code"
    ).distinct()
    window = F.window(
        "event_time", f"{WINDOW_SECONDS} seconds", f"{WINDOW_SLIDE_SECONDS} seconds"
    )
    return (
        catalog.describe(distinct_scans)
        .groupBy("line_id", window)
        .agg(
            *alias_columns(
                scan_count=count("*"), unknown_scans=count_if(~col("is_listed"))
            )
        )
        .withColumns({"span_start": col("window.start"), "span_end": col("window.end")})
        .drop("window")
    )


class ScanThroughputStream(StreamingJob):
    """Counts scans per line in one-hour windows that slide every 15 minutes."""

    logs = (SCANS,)
    result = TableSpec(
        "scan_throughput",
        """line_id bigint, span_start timestamp_ntz, span_end timestamp_ntz, scan_count bigint,
        unknown_scans bigint""",
        key=("line_id", "span_start"),
        partitioning=by_date("process_date", of="span_start"),
        time="span_start",
    )

    def update(self, batch_df: DataFrame) -> None:
        scope = self.archive.revise_hours(batch_df, reach_hours=WINDOW_SECONDS // HOUR)
        scan_counts = count_scans_per_window(scope.events.scans, self.catalog())
        scope.apply(self.table, scope.restrict(scan_counts, "span_start"))


class WorkOrderProgressStream(StreamingJob):
    """Counts units started per work order and product, rolled up from subtotals per line and hour.

    Each row stores its totals per request date in ``days``, so a batch only reads the subtotals of
    the dates it affects. The table is partitioned by last scan date, so finished orders are not
    rewritten, and row groups that contain none of the batch's orders are skipped.
    """

    logs = (REQUESTS, SCANS)
    result = TableSpec(
        "work_order_progress",
        """work_order string, product_code string, code_description string, units bigint,
        first_scan timestamp_ntz, last_scan timestamp_ntz, days array<struct<process_date: date,
        units: bigint, first_scan: timestamp_ntz, last_scan: timestamp_ntz>>""",
        key=tuple(ORDER_ITEM_KEY),
        partitioning=by_date("last_date", of="last_scan"),
        searched_by=("work_order",),
    )
    subtotals = TableSpec(
        "hourly_units",
        """line_id bigint, first_request timestamp_ntz, work_order string, product_code string,
        units bigint, first_scan timestamp_ntz, last_scan timestamp_ntz""",
        key=("line_id", "first_request"),
        partitioning=by_date("process_date", of="first_request"),
        time="first_request",
    )

    def update(self, batch_df: DataFrame) -> None:
        scope = self.archive.revise_windows(batch_df)
        subtotals = self.state.open(self.subtotals)
        scan_time = col("code_timestamp")
        hourly_aggs = alias_columns(
            units=count("*"), first_scan=F.min(scan_time), last_scan=F.max(scan_time)
        )
        scope.apply(
            subtotals,
            scope.matched_windows()
            .where(all_not_null(*ORDER_ITEM_KEY))
            .groupBy(*LINE_HOUR_KEY, *ORDER_ITEM_KEY)
            .agg(F.min("timestamp_conveyor").alias("first_request"), *hourly_aggs),
        )
        # The scope's events include every scan that this batch matched to or unmatched from a window.
        changed_keys = Lookup(
            scope.events.scans.select(ORDER_ITEM_KEY).dropna().distinct(),
            ORDER_ITEM_KEY,
        )
        last_dates = collect_set(to_date("last_scan"))
        orders = self.table.read().where(
            build_pushdown_filter(changed_keys.table, "work_order")
        )
        stored_df, old_metrics = materialize_with_metrics(
            changed_keys.join(orders, "semi"), dates=last_dates
        )
        stored_days = stored_df.select(*ORDER_ITEM_KEY, inline("days")).distinct()

        rollup_aggs = alias_columns(
            units=F.sum("units"),
            first_scan=F.min("first_scan"),
            last_scan=F.max("last_scan"),
        )
        day_struct = struct("process_date", "units", "first_scan", "last_scan")
        totals, new_metrics = materialize_with_metrics(
            changed_keys.join(subtotals.scan(scope.dates), "semi")
            .groupBy(*ORDER_ITEM_KEY, "process_date")
            .agg(*rollup_aggs)
            .unionByName(stored_days.where(~in_dates("process_date", scope.dates)))
            .groupBy(ORDER_ITEM_KEY)
            .agg(*rollup_aggs, sort_array(collect_list(day_struct)).alias("days")),
            dates=last_dates,
        )
        progress = self.catalog().describe(totals, missing="")
        self.table.replace(
            progress, {*old_metrics["dates"], *new_metrics["dates"]}, scope=changed_keys
        )


def stream_line_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Maintain one row per line with its latest machine status, for a shop-floor dashboard.

    Readings are ordered by event time, so a late-arriving older reading never replaces a newer one.
    ``last_end_seen`` shows how recently the line finished a unit.
    """
    return LineStatusStream(spark, data_dir, output_dir).run(live=live)


def stream_scan_throughput(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Maintain each line's scan rate as counts over a one-hour sliding window.

    All distinct scans are counted, matched or not. A rise in ``unknown_scans`` indicates a failing
    scanner or a gap in the catalog.
    """
    return ScanThroughputStream(spark, data_dir, output_dir).run(live=live)


def stream_work_order_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Maintain the number of units started per work order and product.

    Only a window's matched scan counts as a unit, so scanning a label twice does not double-count.
    A late scan can reassign a unit to another order.
    """
    return (
        WorkOrderProgressStream(spark, data_dir, output_dir).run(live=live).drop("days")
    )
