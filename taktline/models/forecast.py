"""Forecast each line's daily output from its weekly seasonality."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, inline, lit, pmod, struct, when

from taktline import defaults
from taktline.functions.columns import alias_columns
from taktline.plans.cycles import read_cycles
from taktline.workspace import materialize

DAYS_PER_WEEK = 7

# Weight, in weeks, of the plant-wide seasonal prior in each line's weekday mean.
PRIOR_WEEKS = 2.0


def forecast_week(cycles: DataFrame, start: dt.date) -> DataFrame:
    """Forecast the seven days from ``start`` for each line with earlier cycles.

    A line's weekday means are noisy with only a few weeks of history, so each is shrunk toward the
    line's overall level times the plant-wide share for that weekday. Dates with no output in the
    whole plant are treated as holidays and excluded from the means. Actual counts and a seasonal
    naive baseline (the count one week earlier) are included for comparison.
    """
    offset = col("offset")
    daily_counts = materialize(
        cycles.groupBy(
            "line_id", datediff("process_date", lit(start)).alias("offset")
        ).count()
    )
    plant_totals = (
        daily_counts.where(offset < 0).groupBy(offset).agg(F.sum("count")).collect()
    )
    active_days, plant_output = Counter(), Counter()
    for day_offset, total in plant_totals:
        active_days[day_offset % DAYS_PER_WEEK] += 1
        plant_output[day_offset % DAYS_PER_WEEK] += total

    def count_cycles(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    history_total = count_cycles(offset < 0)

    def forecast_day(day: int) -> Column:
        weekday_total = count_cycles(
            (offset < 0) & (pmod(offset, DAYS_PER_WEEK) == day)
        )
        plant_share = (
            plant_output[day] / active_days[day] / plant_output.total()
            if active_days[day]
            else 0.0
        )
        forecast = (weekday_total + PRIOR_WEEKS * plant_share * history_total) / (
            active_days[day] + PRIOR_WEEKS
        )
        return struct(
            *alias_columns(
                process_date=lit(start + dt.timedelta(day)),
                actual_cycles=count_cycles(offset == day),
                baseline_cycles=count_cycles(offset == day - DAYS_PER_WEEK),
                forecast_cycles=forecast,
            )
        )

    forecasts = array(*map(forecast_day, range(DAYS_PER_WEEK)))
    line_forecasts = daily_counts.groupBy("line_id").agg(
        *alias_columns(history=history_total, week=forecasts)
    )
    return line_forecasts.where(col("history") > 0).select("line_id", inline("week"))


def forecast_line_output(
    spark: SparkSession, data_dir: str, start: dt.date = defaults.HOLDOUT_START
) -> DataFrame:
    """Forecast each line's cycle counts for the seven days from ``start``, using earlier dates.

    Actual counts and the previous week's counts are included to evaluate the forecast.
    """
    return forecast_week(read_cycles(spark, data_dir), start)
