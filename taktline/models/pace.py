"""Trend and change point detection for each line's pace, adjusted for product mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    sqrt,
    struct,
    try_divide,
    unix_date,
)

from taktline.functions.columns import alias_columns
from taktline.operators.lookup import Lookup
from taktline.plans.cycles import has_plausible_duration, is_finished, read_cycles
from taktline.workspace import materialize

# Splits whose scores differ by less than this are tied; the difference is floating-point noise.
TIE_TOLERANCE = 1e-12


def compute_daily_pace(cycles: DataFrame) -> DataFrame:
    """Count the valid ``cycles`` and sum their ``ratios`` per line and date.

    A cycle's ratio is its duration divided by its product's mean duration across all lines.
    """
    daily_totals = materialize(
        cycles.where(
            is_finished() & has_plausible_duration() & isnotnull("product_code")
        )
        .groupBy("line_id", "process_date", "product_code")
        .agg(*alias_columns(cycles=count("*"), seconds=F.sum("total_seconds")))
    )
    product_means = daily_totals.groupBy("product_code").agg(
        (F.sum("seconds") / F.sum("cycles")).alias("usual")
    )
    return (
        Lookup(product_means, ["product_code"])
        .join(daily_totals)
        .groupBy("line_id", "process_date")
        .agg(
            *alias_columns(
                cycles=F.sum("cycles"), ratios=F.sum(col("seconds") / col("usual"))
            )
        )
    )


def fit_trends(daily_pace: DataFrame) -> DataFrame:
    """Fit a least-squares trend per line to ``compute_daily_pace`` output and return its endpoints."""
    line_window = Window.partitionBy("line_id")
    cycles = col("cycles")
    day = col("day")
    epoch_day = unix_date("process_date")
    centred_day = epoch_day - F.sum(cycles * epoch_day).over(line_window) / F.sum(
        cycles
    ).over(line_window)
    mean = F.sum("ratios") / F.sum(cycles)
    slope = try_divide(
        F.sum(day * col("ratios")) - mean * F.sum(day * cycles),
        F.sum(day * day * cycles),
    )
    return (
        daily_pace.withColumn("day", centred_day)
        .groupBy("line_id")
        .agg(
            *alias_columns(
                cycles=F.sum(cycles),
                first_date=F.min("process_date"),
                last_date=F.max("process_date"),
                mean_ratio=mean,
                start_ratio=mean + slope * F.min(day),
                end_ratio=mean + slope * F.max(day),
            )
        )
        .where(col("first_date") < col("last_date"))
    )


def find_change_points(daily_pace: DataFrame) -> DataFrame:
    """Find each line's best single change point in ``compute_daily_pace`` output.

    Minimizing the within-segment squared error is equivalent to maximizing the between-segment
    variance, which only requires running sums.
    """
    line_window = Window.partitionBy("line_id")
    date_window = line_window.orderBy("process_date")
    frames = {
        "before": date_window.rowsBetween(Window.unboundedPreceding, -1),
        "after": date_window.rowsBetween(Window.currentRow, Window.unboundedFollowing),
    }
    counts = {
        f"cycles_{side}": F.sum("cycles").over(frame) for side, frame in frames.items()
    }
    means = {
        f"ratio_{side}": F.sum("ratios").over(frame) / F.sum("cycles").over(frame)
        for side, frame in frames.items()
    }
    fraction = col("cycles_before") / (col("cycles_before") + col("cycles_after"))
    separation = sqrt(fraction * (1 - fraction)) * F.abs(
        col("ratio_after") - col("ratio_before")
    )
    return (
        daily_pace.select(
            "line_id",
            *alias_columns(change_date=col("process_date"), **counts, **means),
        )
        .withColumn("separation", separation)
        .withColumn("best", F.max("separation").over(line_window))
        .where(col("separation") >= col("best") - TIE_TOLERANCE)
        .groupBy("line_id")
        .agg(F.min(struct("change_date", *counts, *means)).alias("split"))
        .select("line_id", "split.*")
    )


def cycle_time_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each line's pace at the start and end of its history using a linear fit.

    Durations are normalized by their product's mean, so a rising ratio indicates wear rather than
    a shift in product mix.
    """
    return fit_trends(compute_daily_pace(read_cycles(spark, data_dir)))


def detect_pace_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date that best splits each line's cycles into a faster and a slower period.

    Every line with at least two dates gets a change point, so compare the before and after ratios
    to judge whether it is meaningful.
    """
    return find_change_points(compute_daily_pace(read_cycles(spark, data_dir)))
