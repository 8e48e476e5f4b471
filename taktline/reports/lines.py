"""Production line reports: output, utilization, stoppages, bottlenecks and changeovers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from taktline.functions.clock import (
    HOUR,
    MINUTE,
    elapsed_seconds,
    seconds_between,
    week_start,
)
from taktline.functions.columns import all_not_null, alias_columns
from taktline.operators.lookup import Lookup
from taktline.operators.ranking import number_rows
from taktline.operators.timeline import collapse_runs, look_back, split_spans
from taktline.plans.correlation import LINE_KEYS, Dates
from taktline.plans.cycles import (
    WORK_MILESTONES,
    WORK_PHASES,
    build_request_ledger,
    has_plausible_duration,
    is_finished,
    is_overlong,
    read_cycles,
)
from taktline.rules import DEFAULT_RULES, Rules
from taktline.sources.logs import PlantEvents
from taktline.workspace import materialize

STOPPAGE_SECONDS = 10 * MINUTE


def cycle_timeline(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """Number each date's cycles by request time, both plant-wide and per line.

    The output is sorted so it can be printed as a production log.
    """
    line_day_window = Window.partitionBy("line_id", "process_date").orderBy(
        "timestamp_conveyor"
    )
    detail_columns = [
        "timestamp_conveyor",
        "product_code",
        "operator_code",
        "total_seconds",
    ]
    line_position = (
        row_number().over(line_day_window).cast("bigint").alias("line_position")
    )
    cycles = read_cycles(spark, data_dir, dates).select(
        "process_date", "line_id", line_position, *detail_columns
    )
    return (
        number_rows(
            cycles, ["process_date"], ["timestamp_conveyor", "line_id"], "day_position"
        )
        .select(
            "process_date", "day_position", "line_id", "line_position", *detail_columns
        )
        .orderBy("process_date", "day_position")
    )


def line_period_rollup(
    spark: SparkSession,
    data_dir: str,
    dates: Dates = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate each line's cycles by day, week and month, one ``grain`` per row.

    Distinct product and operator counts are not additive, so they are computed for each period.
    """
    date = col("process_date")
    starts = {"day": date, "week": week_start(date), "month": trunc(date, "month")}
    periods = (
        struct(*alias_columns(grain=lit(grain), period_start=start))
        for grain, start in starts.items()
    )
    return (
        read_cycles(spark, data_dir, dates, rules)
        .groupBy("line_id", date, "product_code", "operator_code")
        .agg(
            *alias_columns(
                cycles=count("*"),
                finished=count_if(is_finished()),
                discarded=count_if(is_overlong(rules)),
                seconds=F.sum("total_seconds"),
            )
        )
        .select("*", inline(array(*periods)))
        .groupBy("line_id", "grain", "period_start")
        .agg(
            *alias_columns(
                cycles=F.sum("cycles"),
                finished_cycles=F.sum("finished"),
                discarded_cycles=F.sum("discarded"),
                mean_total_seconds=F.sum("seconds") / F.sum("cycles"),
                distinct_products=count_distinct("product_code"),
                distinct_operators=count_distinct("operator_code"),
            )
        )
    )


def rolling_line_trends(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """Compare the trailing seven days with the previous seven for each line and working date.

    Seven-day windows remove day-of-week seasonality, so ``output_ratio`` reflects real change.
    """
    line_window = Window.partitionBy("line_id").orderBy("day_number")
    week = line_window.rangeBetween(-6, 0)
    prior_week = line_window.rangeBetween(-13, -7)
    week_cycles = F.sum("cycles").over(week)
    prior_cycles = F.sum("cycles").over(prior_week)
    totals = alias_columns(
        cycles=count("*"),
        finished=count_if(is_finished()),
        seconds=F.sum("total_seconds"),
    )
    daily = (
        read_cycles(spark, data_dir, dates)
        .groupBy("line_id", "process_date")
        .agg(*totals)
    )
    return daily.withColumn("day_number", unix_date("process_date")).select(
        "line_id",
        "process_date",
        "cycles",
        *alias_columns(
            week_cycles=week_cycles,
            week_finish_rate=F.sum("finished").over(week) / week_cycles,
            week_mean_seconds=F.sum("seconds").over(week) / week_cycles,
            prior_week_cycles=zeroifnull(prior_cycles),
            output_ratio=week_cycles / prior_cycles,
        ),
    )


def hourly_line_utilization(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """Measure the share of each clock hour in which a line's machine was busy.

    Cycles are split at hour boundaries. Overlong cycles are excluded because they usually indicate
    a machine that was left idle.
    """
    cycles = read_cycles(spark, data_dir, dates).where(has_plausible_duration())
    busy_intervals = cycles.withColumn("busy_from", col("first_equipment"))
    busy_seconds = F.sum(seconds_between("busy_from", "closed_at"))
    return (
        split_spans(busy_intervals, "busy_from", "closed_at", HOUR, slot="hour_start")
        .groupBy("line_id", "hour_start")
        .agg(
            *alias_columns(
                busy_seconds=busy_seconds,
                active_cycles=count("*"),
                started_cycles=count_if(col("busy_from") == col("first_equipment")),
                utilization=busy_seconds / HOUR,
            )
        )
    )


def find_stoppages(
    ledger: DataFrame, threshold_seconds: int = STOPPAGE_SECONDS
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between a line's consecutive cycles.

    Requests in the ledger are grouped by their most recent preceding cycle. Each group contains the
    requests that failed after that cycle, followed by the next cycle.
    """
    cycle = struct(
        "timestamp_conveyor", "closed_at", "product_code", is_finished().alias("done")
    )
    current_cycle = when(col("is_cycle"), cycle).alias("own")
    requests = materialize(
        ledger.select("line_id", "timestamp_conveyor", current_cycle)
    )
    gaps = (
        look_back(requests, LINE_KEYS, "timestamp_conveyor", before=col("own"))
        .groupBy("line_id", "before")
        .agg(
            *alias_columns(after=F.max("own"), failed_requests=count_if(isnull("own")))
        )
    )
    same_product = col("before.product_code").eqNullSafe(col("after.product_code"))
    return gaps.select(
        "line_id",
        *alias_columns(
            stop_start=col("before.closed_at"),
            stop_end=col("after.timestamp_conveyor"),
            stop_seconds=seconds_between(
                "before.closed_at", "after.timestamp_conveyor"
            ),
            previous_finished=col("before.done"),
            product_changed=~same_product,
        ),
        "failed_requests",
    ).where(col("stop_seconds") > threshold_seconds)


def line_stoppages(
    spark: SparkSession, data_dir: str, threshold_seconds: int = STOPPAGE_SECONDS
) -> DataFrame:
    """List stoppages longer than ``threshold_seconds`` between a line's cycles.

    Each row includes the likely causes: an unfinished unit, a product change, or requests that did
    not produce a cycle.
    """
    return find_stoppages(
        build_request_ledger(PlantEvents.read(spark, data_dir)), threshold_seconds
    )


def phase_bottlenecks(
    spark: SparkSession,
    data_dir: str,
    dates: Dates = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rank each line's five phases by mean duration and compare them with the plant mean.

    Cycles that are overlong or missing a milestone are excluded, so every phase is measured over
    the same units.
    """
    phases = {"lead_in": ("timestamp_conveyor", "side_a_start"), **WORK_PHASES}
    phase_seconds = {
        phase: F.sum(elapsed_seconds(*bounds)) for phase, bounds in phases.items()
    }
    by_line = materialize(
        read_cycles(spark, data_dir, dates, rules)
        .where(all_not_null(*WORK_MILESTONES) & ~is_overlong(rules))
        .groupBy("line_id")
        .agg(*alias_columns(cycles=count("*"), **phase_seconds))
        .unpivot(["line_id", "cycles"], list(phases), "phase", "seconds")
    )
    plant_means = by_line.groupBy("phase").agg(
        (F.sum("seconds") / F.sum("cycles")).alias("plant_mean")
    )
    line_window = Window.partitionBy("line_id")
    mean = col("seconds") / col("cycles")
    metrics = alias_columns(
        mean_seconds=mean,
        time_share=try_divide("seconds", F.sum("seconds").over(line_window)),
        plant_ratio=try_divide(mean, "plant_mean"),
        phase_rank=row_number().over(line_window.orderBy(desc("seconds"), "phase")),
    )
    with_plant_mean = Lookup(plant_means, ["phase"]).join(by_line)
    return with_plant_mean.select("line_id", "phase", "cycles", *metrics)


def find_product_runs(cycles: DataFrame) -> DataFrame:
    """Return each line's numbered product runs, with the changeover time from the previous run."""
    product = col("product_code")
    with_product = cycles.where(product.isNotNull())
    runs = collapse_runs(
        with_product,
        LINE_KEYS,
        time="timestamp_conveyor",
        value=product,
        end="closed_at",
    )
    runs = number_rows(
        runs.drop("next_start", "next_value"), LINE_KEYS, ["run_start"], "run_number"
    )
    previous_runs = runs.select(
        "line_id",
        *alias_columns(
            run_number=col("run_number") + 1,
            previous_product=col("run_value"),
            previous_end=col("run_end"),
        ),
    )
    return runs.join(previous_runs, ["line_id", "run_number"], "left").select(
        "line_id",
        "run_number",
        col("run_value").alias("product_code"),
        "run_start",
        "run_end",
        col("run_rows").alias("cycles"),
        "previous_product",
        seconds_between("previous_end", "run_start").alias("changeover_seconds"),
    )


def product_changeovers(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """List each line's product runs and the changeover time before each.

    A run ends only when the product changes, not at a pause or a cycle with a null product code.
    """
    return find_product_runs(read_cycles(spark, data_dir, dates))
