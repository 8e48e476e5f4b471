"""Daily, operator and product metrics.

All metrics derive from integer aggregates that can be merged. A metric for a date range is
therefore rolled up from daily subtotals, and exactly matches aggregating its cycles directly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    isnotnull,
    lag,
    struct,
    when,
    zeroifnull,
)

from taktline.functions.clock import date_literal
from taktline.functions.columns import ColumnOrName, alias_columns
from taktline.functions.exact import (
    to_hundredths,
    rounded_stddev,
    rounded_ratio,
    squared,
)
from taktline.operators.periods import (
    PERIOD_COLUMNS,
    join_periods,
    select_valid_periods,
)
from taktline.plans.catalog import ProductCatalog
from taktline.plans.cycles import overall_minutes, phase_minutes
from taktline.workspace import materialize_with_metrics


def _moment_aggregates(
    duration: ColumnOrName, success_flag: ColumnOrName
) -> list[Column]:
    """Return partial aggregates of an integer duration, plus the count of successful cycles."""
    return alias_columns(
        total_processes=count("*"),
        successes=F.sum(success_flag),
        total=F.sum(duration),
        squares=F.sum(squared(duration)),
        longest=F.max(duration),
        shortest=F.min(duration),
    )


def _merge_moment_aggregates() -> list[Column]:
    sums = {
        name: F.sum(name)
        for name in ("total_processes", "successes", "total", "squares")
    }
    return alias_columns(**sums, longest=F.max("longest"), shortest=F.min("shortest"))


def _duration_metrics() -> list[Column]:
    """Return the metrics shared by the daily and operator tables; zeros if there are no cycles."""
    return alias_columns(
        total_processes=zeroifnull("total_processes"),
        average_time_minutes=rounded_ratio("total", "total_processes"),
        max_time_minutes=zeroifnull("longest").cast("double"),
        min_time_minutes=zeroifnull("shortest").cast("double"),
        standard_deviation=rounded_stddev("total_processes", "total", "squares"),
        average_efficiency=rounded_ratio(100 * col("successes"), "total_processes"),
    )


def _one_day_period() -> list[Column]:
    return [col("process_date").alias(bound) for bound in PERIOD_COLUMNS]


def date_table(spark: SparkSession, dates: Collection[dt.date]) -> DataFrame:
    """Create a DataFrame with the distinct ``dates`` in a ``date`` column."""
    return spark.createDataFrame(
        pa.table({"date": pa.array(sorted(set(dates)), pa.date32())})
    )


def date_range(
    spark: SparkSession, first: dt.date | None, last: dt.date | None
) -> DataFrame:
    """Generate an inclusive ``date`` range on the executors; empty if the bounds are ``None``."""
    offsets = spark.range((last - first).days + 1 if first else 0)
    return offsets.select(
        date_add(date_literal(first), col("id").cast("int")).alias("date")
    )


def _wait_aggregates() -> list[Column]:
    wait = col("wait_time_seconds")
    return alias_columns(
        waits=count(wait), waited=F.sum(wait), most=F.max(wait), least=F.min(wait)
    )


def day_totals(cycles: DataFrame) -> DataFrame:
    """Compute the aggregates that feed the daily table, for each ``date`` with cycles."""
    grouped = cycles.groupBy(col("process_date").alias("date"))
    return grouped.agg(
        *_moment_aggregates("time_minutes", "is_completed"), *_wait_aggregates()
    )


def compute_daily_metrics(
    cycles: DataFrame, dates: Collection[dt.date] | None = None
) -> DataFrame:
    """Compute metrics for each of ``dates``, by default from the first to the last cycle date."""
    spark = cycles.sparkSession
    totals = day_totals(cycles)
    if dates is not None:
        return finalize_daily_metrics(totals, date_table(spark, dates))
    totals, date_bounds = materialize_with_metrics(
        totals, first=F.min("date"), last=F.max("date")
    )
    return finalize_daily_metrics(totals, date_range(spark, **date_bounds))


def finalize_daily_metrics(totals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build one daily table row per ``calendar`` date, zero-filling dates without totals."""
    return calendar.join(totals, "date", "left").select(
        "date",
        *_duration_metrics(),
        *alias_columns(
            completed_processes=zeroifnull("successes"),
            incomplete_processes=zeroifnull(col("total_processes") - col("successes")),
            average_wait_time_seconds=rounded_ratio("waited", "waits"),
            max_wait_time_seconds=zeroifnull("most").cast("double"),
            min_wait_time_seconds=zeroifnull("least").cast("double"),
        ),
    )


def operator_figures(cycles: DataFrame) -> DataFrame:
    """Compute metrics per operator and date with cycles, treating each date as a one-day period."""
    return _aggregate_operator_days(_aggregate_operator_product_days(cycles))


def _aggregate_operator_days(product_totals: DataFrame) -> DataFrame:
    grouped = product_totals.groupBy("operator_code", *_one_day_period())
    return _finalize_operator_metrics(
        grouped.agg(
            *_merge_moment_aggregates(), count("product_code").alias("products")
        )
    )


def compute_operator_period_metrics(cycles: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute metrics per valid ``operator_code``, ``start_date`` and ``end_date``; zeros if idle.

    A product is counted only on the first date the operator made it within the period, that is,
    when its previous date is null or before the period. This turns the distinct count into a sum.
    """
    history_window = Window.partitionBy("operator_code", "product_code").orderBy(
        "process_date"
    )
    daily_totals = (
        _aggregate_operator_product_days(cycles)
        .withColumn("previous_date", lag("process_date").over(history_window))
        .groupBy("operator_code", "process_date", "previous_date")
        .agg(*_merge_moment_aggregates(), count("product_code").alias("products"))
    )
    join_keys = ["operator_code"]
    already_counted = col("previous_date") >= col("start_date")
    new_products = when(already_counted, 0).otherwise(col("products"))
    return _finalize_operator_metrics(
        join_periods(
            select_valid_periods(periods, join_keys),
            daily_totals,
            join_keys,
            "process_date",
            "left",
        )
        .groupBy(*join_keys, *PERIOD_COLUMNS)
        .agg(*_merge_moment_aggregates(), F.sum(new_products).alias("products"))
    )


def _aggregate_operator_product_days(cycles: DataFrame) -> DataFrame:
    return (
        cycles.where(isnotnull("operator_code"))
        .groupBy("operator_code", "product_code", "process_date")
        .agg(*_moment_aggregates("time_minutes", "is_completed"))
    )


def _finalize_operator_metrics(totals: DataFrame) -> DataFrame:
    """Derive the operator table's columns from aggregated totals.

    Two columns keep legacy definitions that their names do not suggest:
    ``different_products`` counts scans, and ``processes_per_hour`` divides by the hours between
    midnight on the start date and midnight on the end date, plus one.
    """
    hours = 24 * datediff("end_date", "start_date").cast("bigint") + 1
    return totals.select(
        "operator_code",
        *PERIOD_COLUMNS,
        *_duration_metrics(),
        *alias_columns(
            different_products=zeroifnull("total_processes"),
            distinct_product_codes=zeroifnull("products"),
            processes_per_hour=rounded_ratio("total_processes", hours),
        ),
    )


def product_figures(process_rows: DataFrame, catalog: ProductCatalog) -> DataFrame:
    """Compute metrics per product and date from the process rows' two-decimal minute values."""
    return _finalize_product_metrics(
        _aggregate_product_days(process_rows).select("*", *_one_day_period()), catalog
    )


def compute_product_period_metrics(
    process_rows: DataFrame, catalog: ProductCatalog, periods: DataFrame
) -> DataFrame:
    """Compute metrics per valid ``product_code``, ``start_date`` and ``end_date`` with cycles."""
    join_keys = ["product_code"]
    daily_totals = _aggregate_product_days(process_rows)
    totals = (
        join_periods(
            select_valid_periods(periods, join_keys),
            daily_totals,
            join_keys,
            "process_date",
        )
        .groupBy(*join_keys, *PERIOD_COLUMNS)
        .agg(*_merge_moment_aggregates(), F.sum("production").alias("production"))
    )
    return _finalize_product_metrics(totals, catalog)


def _aggregate_product_days(process_rows: DataFrame) -> DataFrame:
    product_rows = process_rows.where(isnotnull("product_code"))
    return product_rows.groupBy("product_code", "process_date").agg(
        *_product_aggregates()
    )


def _product_aggregates() -> list[Column]:
    has_both_sides = (col("time_side_a_minutes") > 0) & (col("time_side_b_minutes") > 0)
    return [
        *_moment_aggregates(
            to_hundredths("total_time_minutes"), has_both_sides.cast("int")
        ),
        F.sum(to_hundredths("production_time_minutes")).alias("production"),
    ]


def _finalize_product_metrics(totals: DataFrame, catalog: ProductCatalog) -> DataFrame:
    """Derive the product table's metrics from subtotals in hundredths of a minute."""
    cycle_count = col("total_processes")
    return catalog.describe(totals).select(
        "product_code",
        *PERIOD_COLUMNS,
        "code_description",
        "total_processes",
        *alias_columns(
            average_total_time_minutes=rounded_ratio("total", 100 * cycle_count),
            average_production_time_minutes=rounded_ratio(
                "production", 100 * cycle_count
            ),
            max_total_time_minutes=col("longest") / 100,
            min_total_time_minutes=col("shortest") / 100,
            standard_deviation=rounded_stddev(
                cycle_count, "total", "squares", per_unit=100
            ),
            average_efficiency=rounded_ratio(100 * col("successes"), cycle_count),
            products_per_hour=rounded_ratio(60 * 100 * cycle_count, "total"),
        ),
    )


@dataclass(frozen=True)
class Subtotals:
    """Partial aggregates by date, operator, product and extra keys, for daily metric rollups."""

    rows: DataFrame

    _MOMENTS = """total_processes: bigint, successes: bigint, total: bigint,
        squares: decimal(38, 0), longest: bigint, shortest: bigint"""
    COLUMNS = f"""process_date date, operator_code string, product_code string,
        spans struct<{_MOMENTS}, waits: bigint, waited: bigint, most: bigint, least: bigint>,
        times struct<{_MOMENTS}, production: bigint>"""

    @classmethod
    def of(
        cls, cycles: DataFrame, keys: Sequence[ColumnOrName], *extra_aggs: Column
    ) -> Subtotals:
        """Aggregate ``cycles`` into subtotals, including any ``extra_aggs``."""
        timed_cycles = cycles.withColumns(overall_minutes() | phase_minutes())
        spans = struct(
            *_moment_aggregates("time_minutes", "is_completed"), *_wait_aggregates()
        )
        grouped = timed_cycles.groupBy(
            *keys, "process_date", "operator_code", "product_code"
        )
        return cls(
            grouped.agg(
                *alias_columns(spans=spans, times=struct(*_product_aggregates())),
                *extra_aggs,
            )
        )

    def day_totals(self) -> DataFrame:
        """Roll up by date, matching ``day_totals`` on the source cycles."""
        sums = alias_columns(waits=F.sum("waits"), waited=F.sum("waited"))
        min_max_aggs = alias_columns(most=F.max("most"), least=F.min("least"))
        grouped = self.rows.select(
            col("process_date").alias("date"), "spans.*"
        ).groupBy("date")
        return grouped.agg(*_merge_moment_aggregates(), *sums, *min_max_aggs)

    def operator_figures(self) -> DataFrame:
        """Roll up by operator and date, matching ``operator_figures`` on the source cycles."""
        keys = ["operator_code", "product_code", "process_date"]
        operator_rows = self.rows.where(isnotnull("operator_code")).select(
            *keys, "spans.*"
        )
        return _aggregate_operator_days(
            operator_rows.groupBy(keys).agg(*_merge_moment_aggregates())
        )

    def product_figures(self, catalog: ProductCatalog) -> DataFrame:
        """Roll up by product and date, matching ``product_figures`` on the cycles' process rows."""
        product_rows = self.rows.where(isnotnull("product_code")).select("*", "times.*")
        grouped = product_rows.groupBy("product_code", *_one_day_period())
        totals = grouped.agg(
            *_merge_moment_aggregates(), F.sum("production").alias("production")
        )
        return _finalize_product_metrics(totals, catalog)


def summarize_fact_table(facts: DataFrame) -> DataFrame:
    """Return a single row with a fact table's record counts and time range."""
    cycles = facts.groupBy("line_id", "timestamp_conveyor", "code_timestamp").count()
    count_with_request = when(isnotnull("timestamp_conveyor"), col("count"))
    return cycles.agg(
        *alias_columns(
            total_records=zeroifnull(F.sum("count")),
            conveyor_records=zeroifnull(F.sum(count_with_request)),
            first_conveyor_time=F.min("timestamp_conveyor"),
            last_conveyor_time=F.max("timestamp_conveyor"),
            unique_conveyor_requests=count_distinct("line_id", "timestamp_conveyor"),
            unique_codes=count_distinct("line_id", "code_timestamp"),
        )
    )
