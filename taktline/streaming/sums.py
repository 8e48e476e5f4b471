"""Maintain daily aggregates incrementally, without re-aggregating every hour in each batch.

Subtotals are stored per hour, line, operator and product. All but a date's most recent hours are
also *settled*: rolled up into one row per line, operator and product. A batch reads those rows and
the subtotals of the recent hours. If it invalidates a settled hour, the old subtotals are retracted
and the new ones added. A minimum or maximum cannot be retracted, so it is recomputed from the
hourly subtotals, but only for the keys whose extremum was invalidated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    flatten,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField

from taktline.functions.clock import (
    DAY_HOURS,
    date_of_hour,
    date_to_hour_number,
    in_dates,
)
from taktline.functions.columns import any_of, alias_columns
from taktline.operators.lookup import Lookup, build_pushdown_filter
from taktline.plans.statistics import Subtotals
from taktline.sinks.hours import RECENT_HOURS
from taktline.sinks.table import TableSpec, by_date
from taktline.sinks.warehouse import Warehouse
from taktline.streaming.archive import LINE_HOUR_KEY, RecomputeScope
from taktline.workspace import materialize, materialize_with_metrics

KEY = ["process_date", "line_id", "operator_code", "product_code"]

_LAST_CYCLE = "struct<timestamp_conveyor: timestamp_ntz, process_end: timestamp_ntz>"

# Each row also stores its last cycle, which is needed to compute the next cycle's wait time.
HOURLY_SUBTOTALS = TableSpec(
    "subtotals",
    f"line_id bigint, hour int, {Subtotals.COLUMNS}, last_cycle {_LAST_CYCLE}",
    key=(*LINE_HOUR_KEY, "operator_code", "product_code"),
    partitioning=by_date("process_date"),
    time="last_cycle.timestamp_conveyor",
)

# Each row stores the last cycle of each of its hours, and the batch that last wrote its partition.
FINALIZED_TOTALS = TableSpec(
    "settled_sums",
    f"""line_id bigint, {Subtotals.COLUMNS}, last_cycles array<{_LAST_CYCLE}>, last_hour int,
    batch_id bigint""",
    key=tuple(KEY),
    partitioning=by_date("process_date"),
)

# Non-additive (min/max) fields, mapped to the sign that lets each be computed as a maximum.
_EXTREMA_SIGNS = {"longest": 1, "most": 1, "shortest": -1, "least": -1}
_SETTLED = "settled"
_ADDED = "added"
_RETRACTED = "retracted"


def compute_hourly_subtotals(cycles: DataFrame) -> DataFrame:
    """Aggregate cycles into hourly subtotals. ``cycles`` must have an ``hour`` column."""
    last_cycle = F.max(struct("timestamp_conveyor", "process_end")).alias("last_cycle")
    return Subtotals.of(cycles, LINE_HOUR_KEY, last_cycle).rows


class RunningSums:
    """Aggregation state of one streaming job: ``hourly`` subtotals and ``settled`` totals."""

    def __init__(self, state: Warehouse) -> None:
        self.hourly = state.open(HOURLY_SUBTOTALS)
        self.settled = state.open(FINALIZED_TOTALS)

    def revise(
        self, scope: RecomputeScope, new_subtotals: DataFrame, batch_id: int
    ) -> Subtotals:
        """Return aggregates for the dates in ``scope``, using ``new_subtotals`` for stale hours.

        The caller persists ``new_subtotals`` afterwards. On a retry, dates that this batch has
        already settled are skipped, so nothing is retracted twice.
        """
        if self.hourly.is_empty():
            return Subtotals(_tag_with_role(new_subtotals, _ADDED))
        commits = self.settled.read(scope.dates).select(
            "process_date", "last_hour", "batch_id"
        )
        commits = commits.distinct().collect()
        old_cutoffs = {date: date_to_hour_number(date) - 1 for date in scope.dates}
        old_cutoffs |= {commit.process_date: commit.last_hour for commit in commits}
        new_cutoffs = dict(old_cutoffs)
        dates_to_update = set()
        for hour in scope.hours:
            date = date_of_hour(hour)
            new_cutoffs[date] = max(new_cutoffs[date], hour - RECENT_HOURS)
            if hour <= old_cutoffs[date] or new_cutoffs[date] > old_cutoffs[date]:
                dates_to_update.add(date)
        dates_to_update -= {
            commit.process_date for commit in commits if commit.batch_id == batch_id
        }

        recent_ranges = [
            (cutoff + 1, date_to_hour_number(date) + DAY_HOURS - 1)
            for date, cutoff in old_cutoffs.items()
        ]
        stored = self.hourly.read_hours(
            [*recent_ranges, *((hour, hour) for hour in scope.hours)]
        )
        current = scope.line_hours.join(stored, "anti").unionByName(new_subtotals)
        was_settled = _is_within_cutoff(old_cutoffs)
        is_settled = _is_within_cutoff(new_cutoffs)
        if dates_to_update:
            added = new_subtotals.where(was_settled).unionByName(
                current.where(is_settled & ~was_settled)
            )
            retracted = scope.line_hours.join(stored, "semi").where(was_settled)
            changes = _tag_with_role(added, _ADDED).unionByName(
                _tag_with_role(retracted, _RETRACTED)
            )
            totals = self._settle(
                changes, dates_to_update, scope, new_subtotals, is_settled
            )
            commit_columns = {
                "last_hour": _cutoff_hour(new_cutoffs),
                "batch_id": lit(batch_id).cast("bigint"),
            }
            self.settled.replace(totals.withColumns(commit_columns), dates_to_update)
        settled = _tag_with_role(self.settled.read(scope.dates), _SETTLED)
        recent = materialize(_tag_with_role(current.where(~is_settled), _ADDED))
        return Subtotals(settled.unionByName(recent))

    def _settle(
        self,
        changes: DataFrame,
        dates: Collection[dt.date],
        scope: RecomputeScope,
        new_subtotals: DataFrame,
        is_settled: Column,
    ) -> DataFrame:
        """Return the settled totals for ``dates`` with ``changes`` applied."""
        settled = _tag_with_role(self.settled.read(dates), _SETTLED)
        totals = _merged(
            settled.unionByName(changes.where(in_dates("process_date", dates)))
        )
        totals, metrics = materialize_with_metrics(
            totals, lost=count_if("lost_extreme")
        )
        if not metrics["lost"]:
            return totals
        stale_totals = totals.where("lost_extreme")
        join_key = struct(*KEY).alias("key")
        subtotals = self.hourly.read(dates).where(
            build_pushdown_filter(stale_totals, "line_id")
        )
        subtotals = (
            scope.line_hours.join(subtotals, "anti")
            .unionByName(new_subtotals)
            .where(is_settled)
        )
        subtotals = Lookup(stale_totals.select(join_key), ["key"]).join(
            subtotals.select("*", join_key), "semi", skewed=False
        )
        return totals.where(~col("lost_extreme")).unionByName(
            _merged(_tag_with_role(subtotals, _ADDED))
        )


def _cutoff_hour(cutoffs: Mapping[dt.date, int]) -> Column:
    entries = ", ".join(f"DATE '{date}', {hour}" for date, hour in cutoffs.items())
    return expr(f"map({entries})[process_date]" if cutoffs else "0")


def _is_within_cutoff(cutoffs: Mapping[dt.date, int]) -> Column:
    return col("hour") <= _cutoff_hour(cutoffs)


def _tag_with_role(df: DataFrame, role: str) -> DataFrame:
    last_cycles = col("last_cycles") if role == _SETTLED else array("last_cycle")
    return df.select(
        *KEY, "spans", "times", *alias_columns(last_cycles=last_cycles, role=lit(role))
    )


def _merged(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per key, dropping keys with no cycles left.

    ``lost_extreme`` flags rows whose minimum or maximum was retracted and must be recomputed.
    """
    is_retracted = col("role") == _RETRACTED
    stale_conditions = []

    def merge_field(struct_name: str, field: StructField) -> Column:
        value = col(f"{struct_name}.{field.name}")
        if not (sign := _EXTREMA_SIGNS.get(field.name)):
            return F.sum(when(is_retracted, -value).otherwise(value)).alias(field.name)
        max_value, max_added, max_retracted = (
            F.max(when(condition, sign * value))
            for condition in (~is_retracted, col("role") == _ADDED, is_retracted)
        )
        stale_conditions.append(
            max_retracted.isNotNull()
            & max_retracted.eqNullSafe(max_value)
            & ~max_added.eqNullSafe(max_value)
        )
        return (sign * max_value).alias(field.name)

    def collect_cycles(role: str) -> Column:
        return flatten(collect_list(when(col("role") == role, col("last_cycles"))))

    aggregates = [
        struct(
            *(
                merge_field(struct_name, field)
                for field in partials.schema[struct_name].dataType
            )
        ).alias(struct_name)
        for struct_name in ("spans", "times")
    ]
    last_cycles = concat(
        array_except(collect_cycles(_SETTLED), collect_cycles(_RETRACTED)),
        collect_cycles(_ADDED),
    )
    totals = partials.groupBy(KEY).agg(
        *aggregates,
        last_cycles.alias("last_cycles"),
        any_of(stale_conditions).alias("lost_extreme"),
    )
    return totals.where("spans.total_processes > 0")
