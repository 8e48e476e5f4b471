"""Ingest raw inputs: deduplicate the logs, quarantine invalid rows and merge catalog edits."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnotnull, isnull

from taktline.functions.columns import alias_columns
from taktline.operators.spread import spread
from taktline.plans.catalog import apply_edits
from taktline.sinks.table import TableSpec, by_date, by_hash, by_month
from taktline.sinks.warehouse import Warehouse
from taktline.sources.files import CATALOG, CATALOG_UPDATES
from taktline.sources.logs import ALL_LOGS, Log, union_logs
from taktline.workspace import materialize, run_concurrently

QUARANTINE = TableSpec(
    "quarantine",
    """source_table string, source_id bigint, reason string, line_id bigint,
    code_timestamp timestamp_ntz, scanner_timestamp timestamp_ntz, product_code string,
    operator_id string, work_order string, status_field double, date_field date,
    time_field string, logged_at timestamp_ntz""",
    key=("source_table", "source_id"),
    partitioning=by_month("logged_at"),
)

MERGED_CATALOG = TableSpec(
    CATALOG.name,
    CATALOG.columns,
    key=("product_code",),
    partitioning=by_hash("product_code"),
)


def clean_table(log: Log) -> TableSpec:
    """Return the table spec for a log's valid, deduplicated rows and their event times."""
    schema = f"{log.columns}, event_time timestamp_ntz"
    return TableSpec(
        log.name, schema, (log.id_column,), by_date("event_date", of="event_time")
    )


def count_duplicates(log: Log, raw_df: DataFrame) -> DataFrame:
    """Deduplicate raw rows, adding a ``copies`` count and ``event_time`` (null if invalid)."""
    raw_df = spread(raw_df, [log.id_column, "logged_at"], raw_df.count())
    deduped_df = raw_df.groupBy(*raw_df.columns).agg(count("*").alias("copies"))
    return deduped_df.withColumn("event_time", log.event_time())


def profile_logs(deduped_logs: Iterable[tuple[Log, DataFrame]]) -> DataFrame:
    """Count duplicate, rejected and accepted rows per log and line from ``count_duplicates``."""
    is_rejected = isnull("event_time")
    return (
        union_logs(deduped_logs)
        .groupBy("source_table", "line_id")
        .agg(
            *alias_columns(
                rows_read=F.sum("copies"),
                repeated_rows=F.sum("copies") - count("*"),
                rejected_rows=count_if(is_rejected),
                accepted_rows=count("event_time"),
                first_event=F.min("event_time"),
                last_event=F.max("event_time"),
            )
        )
    )


def ingest_logs(
    warehouse: Warehouse, logs: Iterable[tuple[Log, DataFrame]]
) -> DataFrame:
    """Store valid log rows, quarantine the rest and return the ``profile_logs`` summary."""

    def ingest_log(log: Log, raw_df: DataFrame) -> tuple[Log, DataFrame]:
        deduped_df = materialize(count_duplicates(log, raw_df))
        warehouse.open(clean_table(log)).insert_new(
            deduped_df.where(isnotnull("event_time"))
        )
        return log, deduped_df

    deduped_logs = run_concurrently(
        warehouse.spark, *(partial(ingest_log, *log) for log in logs)
    )
    rejected_df = union_logs(
        (
            log,
            df.where(isnull("event_time")).withColumn("reason", log.rejection_reason()),
        )
        for log, df in deduped_logs
    )
    quarantine = warehouse.open(QUARANTINE)
    quarantine.insert_new(
        quarantine.read([]).unionByName(rejected_df, allowMissingColumns=True)
    )
    return profile_logs(deduped_logs)


def ingest_source_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store valid, deduplicated log rows by date and quarantine the rest with a reason.

    A row is rejected only if its time is missing or malformed. The result accounts for every row
    per log and line, and the output location can be used as ``data_dir`` for the other jobs.
    """
    logs = [(log, log.read(spark, data_dir)) for log in ALL_LOGS]
    return ingest_logs(Warehouse(spark, output_dir), logs)


def catalog_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the catalog with the latest edit per product code and report which codes changed.

    Codes are matched exactly, so an edit that lost a leading zero is treated as a new code.
    """
    edits = CATALOG_UPDATES.read(spark, data_dir)
    merged_df = materialize(apply_edits(CATALOG.read(spark, data_dir), edits))
    Warehouse(spark, output_dir).open(MERGED_CATALOG).upsert(merged_df)
    return merged_df
