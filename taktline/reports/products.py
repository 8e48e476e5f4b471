"""Product reports: period metrics, flip modes and cycle time outliers."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    percentile_approx,
    try_divide,
    when,
)

from taktline.functions.clock import elapsed_seconds, week_start
from taktline.functions.columns import all_not_null, alias_columns
from taktline.operators.lookup import Lookup
from taktline.operators.ranking import compute_medians, top_rows
from taktline.plans.catalog import ProductCatalog
from taktline.plans.correlation import Dates
from taktline.plans.cycles import (
    is_finished,
    is_overlong,
    read_cycles,
    add_cycle_timings,
)
from taktline.plans.statistics import compute_product_period_metrics
from taktline.reports.asks import read_cycles_and_periods
from taktline.rules import DEFAULT_RULES, Rules
from taktline.sources.logs import SCANS
from taktline.workspace import materialize

PRODUCT_KEYS = ["product_code"]
TIME_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Number of counters in the frequent-items sketch; keeps count error well under 0.1% of the total.
MAX_TRACKED_PRODUCTS = 10_000


def _read_finished_cycles(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """Read the cycles that reached process end and have a non-null product code."""
    return read_cycles(spark, data_dir, dates).where(
        is_finished() & all_not_null(*PRODUCT_KEYS)
    )


def active_products(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """List the distinct products made on each date."""
    cycles = read_cycles(spark, data_dir, dates)
    return cycles.select("process_date", "product_code").dropna().distinct()


def product_period_statistics(
    spark: SparkSession,
    data_dir: str,
    product: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Compute the product table's metrics for each queried product and date range.

    Means are computed over the range's cycles, not its days. A query that matches no cycles returns
    no row. If ``product`` and ``start`` are given, only that query is evaluated.
    """
    cycles, periods = read_cycles_and_periods(
        spark, data_dir, "product", product, start, end
    )
    catalog = ProductCatalog.read(spark, data_dir)
    return compute_product_period_metrics(add_cycle_timings(cycles), catalog, periods)


def discarded_product_days(
    spark: SparkSession,
    data_dir: str,
    dates: Dates = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the count and maximum duration of overlong cycles per product and date.

    These cycles stay in the averages, so this flags the product table rows that may be skewed.
    """
    return (
        read_cycles(spark, data_dir, dates, rules)
        .where(is_overlong(rules))
        .groupBy("product_code", "process_date")
        .agg(
            *alias_columns(
                discarded_cycles=count("*"), longest_seconds=F.max("total_seconds")
            )
        )
    )


def flip_mode_comparison(
    spark: SparkSession,
    data_dir: str,
    dates: Dates = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare the count and mean duration of manual and automatic flips per product.

    Products with both a high manual share and a high time ratio are worth adapting the machine for.
    """
    flip_seconds = elapsed_seconds("side_a_end", "side_b_start")
    is_manual = isnull("auto_flip")
    auto_mean = avg(when(~is_manual, flip_seconds))
    manual_mean = avg(when(is_manual, flip_seconds))
    return (
        read_cycles(spark, data_dir, dates, rules)
        .where(
            all_not_null("product_code", "side_a_end", "side_b_start")
            & ~is_overlong(rules)
        )
        .groupBy("product_code")
        .agg(
            *alias_columns(
                auto_cycles=count_if(~is_manual),
                manual_cycles=count_if(is_manual),
                auto_mean_seconds=auto_mean,
                manual_mean_seconds=manual_mean,
                manual_share=count_if(is_manual) / count("*"),
                manual_to_auto_ratio=try_divide(manual_mean, auto_mean),
            )
        )
    )


def slowest_cycles_per_product(
    spark: SparkSession, data_dir: str, limit: int = 5, dates: Dates = None
) -> DataFrame:
    """Return the ``limit`` slowest finished cycles for each product."""
    detail_columns = [
        "line_id",
        "timestamp_conveyor",
        "operator_code",
        "order_id",
        "total_seconds",
    ]
    slowest_first = [desc("total_seconds"), "timestamp_conveyor", "line_id"]
    cycles = _read_finished_cycles(spark, data_dir, dates)
    slowest = top_rows(cycles, PRODUCT_KEYS, slowest_first, limit, "slow_rank")
    enriched = ProductCatalog.read(spark, data_dir).describe(slowest)
    return enriched.select(
        "product_code", "slow_rank", "code_description", *detail_columns
    )


def find_outliers(cycles: DataFrame, threshold: float) -> DataFrame:
    """Find cycles over ``threshold`` median absolute deviations from their product's median."""

    def with_median(df: DataFrame, column: str, alias: str) -> DataFrame:
        medians = compute_medians(df, PRODUCT_KEYS, column).select(
            *PRODUCT_KEYS, col("median").alias(alias)
        )
        return Lookup(medians, PRODUCT_KEYS).join(df)

    columns = ["line_id", "timestamp_conveyor", "product_code", "total_seconds"]
    residual = col("total_seconds") - col("median_seconds")
    mad = col("mad_seconds")
    cycles_with_median = with_median(
        materialize(cycles.select(columns)), "total_seconds", "median_seconds"
    )
    return (
        with_median(
            cycles_with_median.withColumn("distance", F.abs(residual)),
            "distance",
            "mad_seconds",
        )
        .where((mad > 0) & (col("distance") > threshold * mad))
        .select(
            *columns,
            "median_seconds",
            "mad_seconds",
            *alias_columns(deviation=residual / mad, is_discarded=is_overlong()),
        )
    )


def cycle_time_outliers(
    spark: SparkSession, data_dir: str, threshold: float = 5.0, dates: Dates = None
) -> DataFrame:
    """List the finished cycles whose duration is an outlier for their product.

    Distance is measured in units of median absolute deviation (MAD), which is robust to outliers.
    """
    return find_outliers(_read_finished_cycles(spark, data_dir, dates), threshold)


def approx_cycle_time_quantiles(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """Estimate the p50, p90 and p99 durations of each product's finished cycles.

    Planners need the slow tail as well as the typical time. Each estimate is an observed value.
    """
    estimates = percentile_approx(
        "total_seconds", list(TIME_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = (
        estimates[index].alias(name) for index, name in enumerate(TIME_QUANTILES)
    )
    by_product = _read_finished_cycles(spark, data_dir, dates).groupBy("product_code")
    return by_product.agg(count("*").alias("cycles"), *quantiles)


def approx_frequent_products(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the products with at least ``share`` of a week's scans, using a mergeable sketch.

    The threshold is set 25% below ``share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.75 * share
    k = math.ceil(1 / threshold)
    top_products = expr(
        f"approx_top_k(product_code, {k}, {max(MAX_TRACKED_PRODUCTS, 20 * k)})"
    )
    return (
        SCANS.read_events(spark, data_dir)
        .where(isnotnull("product_code"))
        .select("scan_id", week_start("event_date").alias("week_start"), "product_code")
        .distinct()
        .groupBy("week_start")
        .agg(*alias_columns(week_scans=count("*"), leaders=top_products))
        .select("*", inline("leaders").alias("product_code", "approx_scans"))
        .where(col("approx_scans") >= threshold * col("week_scans"))
        .select("week_start", "product_code", "week_scans", "approx_scans")
    )
