"""Daily HyperLogLog sketches of the scans, used to estimate distinct counts over any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    nullif,
    pmod,
    sequence,
    struct,
)

from taktline.functions.clock import date_literal
from taktline.functions.columns import alias_columns
from taktline.operators.periods import (
    PERIOD_COLUMNS,
    join_periods,
    select_valid_periods,
)
from taktline.sinks.table import TableSpec, by_month
from taktline.sinks.warehouse import Warehouse
from taktline.sources.files import REPORT_PERIODS
from taktline.sources.logs import SCANS
from taktline.workspace import materialize_with_metrics

# 2**14 HyperLogLog registers give a standard error of 0.8 percent in at most 16 KiB.
REGISTER_BITS = 14

RANGES_PER_SHARE = 200

SKETCHED_COLUMNS = {
    "operators": "operator_id",
    "products": "product_code",
    "orders": "work_order",
}

SCAN_SKETCHES = TableSpec(
    "scan_sketches",
    "event_date date, scan_count bigint, operators binary, products binary, orders binary",
    key=("event_date",),
    partitioning=by_month("event_date"),
)


def build_daily_sketches(scans: DataFrame) -> DataFrame:
    """Return the exact scan count and a sketch of each code column's non-empty values per date."""
    sketch_aggs = {
        name: hll_sketch_agg(nullif(column, lit("")), REGISTER_BITS)
        for name, column in SKETCHED_COLUMNS.items()
    }
    deduped_df = scans.select(
        "scan_id", "event_date", *SKETCHED_COLUMNS.values()
    ).distinct()
    return deduped_df.groupBy("event_date").agg(
        *alias_columns(scan_count=count("*"), **sketch_aggs)
    )


def estimate_period_distincts(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimate distinct counts for each valid period by merging its daily sketches.

    Periods are first clipped to the sketches' date range and deduplicated, so each distinct range
    is merged only once. Periods without scans get zeros.
    """
    min_date, max_date = map(
        date_literal, sketches.agg(F.min("event_date"), F.max("event_date")).first()
    )
    clipped_bounds = alias_columns(
        start_date=greatest("start_date", min_date),
        end_date=least("end_date", max_date),
    )
    periods = select_valid_periods(periods).withColumn(
        "covered", struct(clipped_bounds)
    )
    ranges, metrics = materialize_with_metrics(
        select_valid_periods(periods.select("covered.*")), n=count("*")
    )
    # Ranges are small but expensive to process, so salt them and replicate the sketches per bucket.
    num_buckets = metrics["n"] // RANGES_PER_SHARE + 1
    ranges = ranges.withColumn("share", pmod(F.hash(*PERIOD_COLUMNS), lit(num_buckets)))
    ranges = ranges.repartition(num_buckets, *PERIOD_COLUMNS)
    sketches = sketches.withColumn(
        "share", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    aggs = {"scan_count": F.sum("scan_count")} | {
        f"approx_{name}": hll_sketch_estimate(hll_union_agg(name))
        for name in SKETCHED_COLUMNS
    }
    estimates = (
        join_periods(ranges, sketches, ["share"], "event_date")
        .groupBy(PERIOD_COLUMNS)
        .agg(*alias_columns(**aggs))
        .select(struct(PERIOD_COLUMNS).alias("covered"), *aggs)
    )
    return periods.join(estimates, "covered", "left").drop("covered").fillna(0)


def approx_period_distincts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct operators, products and orders scanned in each requested period.

    Distinct counts are not additive across days, but sketches are mergeable. One row of sketches
    is stored per date, and all periods are computed from those rows.
    """
    table = Warehouse(spark, output_dir).open(SCAN_SKETCHES)
    table.upsert(build_daily_sketches(SCANS.read_events(spark, data_dir)))
    return estimate_period_distincts(table.read(), REPORT_PERIODS.read(spark, data_dir))
