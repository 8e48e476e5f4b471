"""Streaming alerts that are retracted when newer or late-arriving rows invalidate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, isnotnull, isnull, when

from taktline.plans.cycles import is_overlong, has_audit_bit, summarize_windows
from taktline.rules import DEFAULT_RULES, Rules
from taktline.sinks.table import TableSpec, by_date
from taktline.sources.logs import ALL_LOGS, REQUESTS, SCANS
from taktline.streaming.job import StreamingJob


class UnmatchedRequestsStream(StreamingJob):
    """Maintains one open warning per request window without a matching scan."""

    logs = (REQUESTS, SCANS)
    result = TableSpec(
        "open_warnings",
        "line_id bigint, timestamp_conveyor timestamp_ntz, window_end timestamp_ntz",
        key=("line_id", "timestamp_conveyor"),
        partitioning=by_date("process_date", of="timestamp_conveyor"),
        audited=True,
        time="timestamp_conveyor",
    )

    def update(self, batch_df: DataFrame) -> None:
        scope = self.archive.revise_windows(batch_df)
        scope.apply(self.table, scope.windows().where(isnull("code_timestamp")))


class CycleAlertsStream(StreamingJob):
    """Maintains one active alert per overlong cycle and one per interrupted cycle."""

    logs = ALL_LOGS
    result = TableSpec(
        "cycle_alerts",
        """line_id bigint, timestamp_conveyor timestamp_ntz, alert string, product_code string,
        operator_code string, total_seconds bigint""",
        key=("line_id", "timestamp_conveyor", "alert"),
        partitioning=by_date("process_date", of="timestamp_conveyor"),
        audited=True,
        time="timestamp_conveyor",
    )

    def update(self, batch_df: DataFrame) -> None:
        scope = self.archive.revise_windows(batch_df)
        rules = self.warehouse.rules
        summary_df = summarize_windows(
            scope.matched_windows(), scope.events.readings, rules
        )
        alert_types = array(
            when(is_overlong(rules), "overlong"),
            when(isnotnull("next_conveyor") & ~has_audit_bit(rules), "interrupted"),
        )
        alerts_df = summary_df.where("is_cycle").withColumn(
            "alert", explode(alert_types)
        )
        scope.apply(self.table, alerts_df.where(isnotnull("alert")))


def stream_unmatched_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Maintain a table of requests that have no matching scan yet.

    ``created_at`` records when the warning was first raised. The row is deleted when a scan
    arrives, however late. A late request that splits a window can add a new warning.
    """
    return UnmatchedRequestsStream(spark, data_dir, output_dir).run(live=live)


def stream_cycle_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    live: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain a table of alerts for overlong and interrupted cycles.

    A cycle is interrupted if the next request came before the end of side B. An alert is retracted
    when subsequent rows invalidate it.
    """
    return CycleAlertsStream(spark, data_dir, output_dir, rules).run(live=live)
