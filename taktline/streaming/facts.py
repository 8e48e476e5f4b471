"""Incrementally update the facts and their derived statistics from the streaming logs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    isnull,
    lag,
    last,
    lit,
    row_number,
    when,
)

from taktline.functions.clock import DAY_HOURS, to_hour_number
from taktline.functions.columns import alias_columns
from taktline.functions.exact import integer_divide
from taktline.jobs.facts import store_cursors
from taktline.jobs.statistics import refresh_calendar
from taktline.jobs.totals import FactCounts
from taktline.operators.lookup import Lookup
from taktline.plans.catalog import ProductCatalog
from taktline.plans.correlation import build_facts, add_product_descriptions
from taktline.plans.cursors import get_latest_request_cursors
from taktline.plans.cycles import build_cycles, add_cycle_timings
from taktline.plans.statistics import Subtotals
from taktline.rules import DEFAULT_RULES, Rules
from taktline.sinks.warehouse import DAYS, FACTS
from taktline.sources.logs import ALL_LOGS
from taktline.streaming.archive import LINE_HOUR_KEY, RecomputeScope
from taktline.streaming.job import POLL_SECONDS, StreamingJob
from taktline.streaming.sums import RunningSums, compute_hourly_subtotals
from taktline.workspace import materialize, run_concurrently


class FactsStream(StreamingJob):
    """Writes facts as their rows arrive and retracts those invalidated by late rows."""

    logs = ALL_LOGS
    result = FACTS

    def update(self, batch_df: DataFrame) -> None:
        scope = self.archive.revise_windows(batch_df)
        self.revise_facts(scope, scope.matched_windows(), self.catalog())

    def revise_facts(
        self, scope: RecomputeScope, windows: DataFrame, catalog: ProductCatalog
    ) -> None:
        """Replace the affected facts with facts rebuilt from the matched ``windows``."""
        facts = build_facts(windows, scope.events.readings)
        scope.apply(self.warehouse.facts, add_product_descriptions(facts, catalog))


class PlantStream(FactsStream):
    """Updates the facts, followed by the cursors, cycles and statistics.

    Only cycles in the affected hours are rebuilt. Metrics for their dates come from ``RunningSums``.
    """

    result = DAYS

    @cached_property
    def sums(self) -> RunningSums:
        """The running sums used to compute the daily metrics."""
        return RunningSums(self.state)

    def update(self, batch_df: DataFrame) -> None:
        warehouse = self.warehouse
        scope, catalog = run_concurrently(
            self.spark, lambda: self.archive.revise_windows(batch_df), self.catalog
        )
        windows = materialize(scope.matched_windows())
        dates = scope.dates
        self.revise_facts(scope, windows, catalog)
        cycles = _with_hour(
            materialize(build_cycles(scope.read(warehouse.facts), scope.rules))
        )

        hourly_subtotals = materialize(compute_hourly_subtotals(cycles))
        sums = self.sums.revise(scope, hourly_subtotals, self.batch_id)
        run_concurrently(
            self.spark,
            lambda: self._revise_details(scope, cycles, sums, catalog),
            lambda: refresh_calendar(warehouse.days, sums.day_totals(), dates),
            lambda: warehouse.operators.replace(sums.operator_figures(), dates),
            lambda: scope.apply(self.sums.hourly, hourly_subtotals),
            lambda: store_cursors(
                warehouse.cursors, get_latest_request_cursors(windows), forward=True
            ),
        )

    def _revise_details(
        self,
        scope: RecomputeScope,
        cycles: DataFrame,
        sums: Subtotals,
        catalog: ProductCatalog,
    ) -> None:
        """Write the process rows, and then the product rows and the cycles."""
        warehouse = self.warehouse
        recompute_hours = _find_hours_to_recompute(scope, sums)
        next_hours = recompute_hours.measured["following"]
        stored_df = _with_hour(
            warehouse.cycles.read_hours([(hour, hour) for hour in next_hours])
        )
        merged_df = recompute_hours.join(
            cycles.unionByName(scope.line_hours.join(stored_df, "anti"))
        )

        hour_window = Window.partitionBy(LINE_HOUR_KEY).orderBy("timestamp_conveyor")
        previous_end = when(row_number().over(hour_window) == 1, col("earlier_end"))
        previous_end = previous_end.otherwise(lag("process_end").over(hour_window))
        processes = catalog.describe(
            add_cycle_timings(merged_df, scope.rules, previous_end)
        )
        warehouse.processes.replace_hours(
            processes, scope.hours.union(next_hours), recompute_hours
        )
        run_concurrently(
            self.spark,
            lambda: warehouse.products.replace(
                sums.product_figures(catalog), scope.dates
            ),
            lambda: scope.apply(warehouse.cycles, cycles),
        )


def _with_hour(cycles: DataFrame) -> DataFrame:
    return cycles.withColumn("hour", to_hour_number("timestamp_conveyor"))


def _find_hours_to_recompute(scope: RecomputeScope, sums: Subtotals) -> Lookup:
    """Return each affected hour and the line's next active hour on the same day.

    The next hour is included because its first wait time may change. ``earlier_end`` is the process
    end of the line's last cycle before the hour, within the same day.
    """
    affected = scope.line_hours.table.select(
        *LINE_HOUR_KEY, lit(True).alias("is_outdated")
    )
    day_window = Window.partitionBy(
        "line_id", integer_divide("hour", DAY_HOURS)
    ).orderBy("hour")
    previous_cycle = last("last_cycle", True).over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    last_cycles = sums.rows.select(
        "line_id", explode("last_cycles").alias("last_cycle")
    )
    hours = (
        last_cycles.withColumn("hour", to_hour_number("last_cycle.timestamp_conveyor"))
        .unionByName(affected, allowMissingColumns=True)
        .groupBy(LINE_HOUR_KEY)
        .agg(
            *alias_columns(
                last_cycle=F.max("last_cycle"), is_outdated=F.max("is_outdated")
            )
        )
        .withColumns(
            {"earlier": previous_cycle, "follows": lag("is_outdated").over(day_window)}
        )
        .where("is_outdated OR follows")
        .select(
            *LINE_HOUR_KEY,
            "is_outdated",
            col("earlier.process_end").alias("earlier_end"),
        )
    )
    next_hours = collect_set(when(isnull("is_outdated"), col("hour")))
    return Lookup(hours, LINE_HOUR_KEY, following=next_hours)


def stream_correlate_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    live: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update the facts table from the streaming logs.

    After each micro-batch, the table matches the output of a batch run over all rows received so
    far, regardless of arrival order.
    """
    return FactsStream(spark, data_dir, output_dir, rules).run(live=live)


def continuous_processing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    live: bool = False,
    poll_seconds: int = POLL_SECONDS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the full pipeline as a single stream and return the daily table when it stops.

    Each batch updates the facts, cycles, statistics and cursors for every date it affects.
    Restarting with the same ``output_dir`` resumes from the checkpoint.
    """
    job = PlantStream(spark, data_dir, output_dir, rules)
    FactCounts(job.warehouse).report("start")
    daily_df = job.run(live=live, poll_seconds=poll_seconds)
    counts = FactCounts(job.warehouse)
    counts.report("end")
    counts.save()
    return daily_df
