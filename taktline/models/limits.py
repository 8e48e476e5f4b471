"""Cycle time control limits computed by iterative sigma clipping."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from taktline.functions.columns import alias_columns
from taktline.functions.exact import scaled_variance, squared, wide
from taktline.plans.cycles import is_finished, read_cycles
from taktline.workspace import materialize_with_metrics

SIGMAS = 3

# Consecutive iterations share one shuffle and one sort, so several are batched into each job.
ITERATIONS_PER_JOB = 6


def _inlier_aggregates() -> list[Column]:
    """Return the count, sum and sum of squares of the durations not marked as outliers."""
    weight = when(isnull("removed_in"), col("cycles"))
    duration = col("total_seconds")
    return [F.sum(weight * term) for term in (1, duration, squared(duration))]


def _trim_outliers(histogram: DataFrame) -> DataFrame:
    """Tag each outlier with the iteration that removes it, looping until each product converges."""
    product_window = Window.partitionBy("product_code")
    n, total, sum_squares = (agg.over(product_window) for agg in _inlier_aggregates())
    # Use integer arithmetic so that a duration exactly on a limit is retained.
    squared_deviation = squared(wide("total_seconds") * col("kept") - col("total"))
    is_outlier = squared_deviation > SIGMAS**2 * scaled_variance(
        "kept", "total", "squares"
    )

    active = histogram.withColumn("removed_in", lit(None).cast("int"))
    converged = []
    for iteration in count(1):
        active = active.withColumns(
            {"kept": n, "total": total, "squares": sum_squares}
        ).select(
            *histogram.columns,
            coalesce("removed_in", when(is_outlier, iteration)).alias("removed_in"),
        )
        if iteration % ITERATIONS_PER_JOB == 0:
            is_changing = F.max("removed_in").over(product_window).eqNullSafe(iteration)
            flagged, metrics = materialize_with_metrics(
                active.withColumn("changing", is_changing),
                any_changing=bool_or("changing"),
            )
            converged.append(flagged.where(~col("changing")))
            if not metrics["any_changing"]:
                return reduce(lambda acc, df: acc.union(df), converged)
            active = flagged.where("changing")


def compute_control_limits(cycles: DataFrame) -> DataFrame:
    """Compute control limits per product from a duration histogram instead of individual cycles."""
    histogram = cycles.groupBy("product_code", "total_seconds").agg(
        F.count("*").alias("cycles")
    )
    n, total, sum_squares = _inlier_aggregates()
    mean = total / n
    stddev = sqrt(scaled_variance(n, total, sum_squares)) / n
    aggregates = alias_columns(
        cycles=F.sum("cycles"),
        kept_cycles=n,
        rounds=zeroifnull(F.max("removed_in")),
        mean_seconds=mean,
        deviation_seconds=stddev,
        lower_limit=greatest(mean - SIGMAS * stddev, lit(0.0)),
        upper_limit=mean + SIGMAS * stddev,
    )
    return _trim_outliers(histogram).groupBy("product_code").agg(*aggregates)


def cycle_time_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-sigma control chart limits for each product's cycle time.

    Outliers would widen the limits, so they are excluded and the limits recomputed until no
    outliers remain.
    """
    cycles = read_cycles(spark, data_dir)
    return compute_control_limits(
        cycles.where(is_finished() & isnotnull("product_code"))
    )
