"""As-of joins, interval joins and run detection over time series with one-second resolution.

A window partitioned only by key would send all rows of a hot key to a single task. These operators
partition by key and calendar day instead, and carry the minimum state across day boundaries. Each
partition is bounded by the 86,400 seconds in a day regardless of the raw row count: inputs are
either pre-aggregated to one or two rows per second, or deduplicated using a ``DedupPolicy``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc_nulls_first,
    explode,
    first,
    from_json,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    to_date,
    to_json,
    unix_date,
    when,
    zeroifnull,
)

from taktline.functions.clock import DAY, floor_time, plus_seconds, seconds_between
from taktline.functions.columns import alias_columns
from taktline.functions.exact import integer_divide
from taktline.operators.lookup import Lookup
from taktline.operators.spread import spread
from taktline.workspace import materialize_with_metrics

KeepMode = Literal["matches", "events", "intervals"]

# A (key, day) bucket with more raw rows than this is treated as skewed.
ROWS_PER_DAY = DAY

_DAY_COLUMN = "_day"
_PART_COLUMN = "_part"
_NULL_DAY_SENTINEL = -(2**31)


@dataclass(frozen=True)
class DedupPolicy:
    """Deduplication rules for raw input in which any number of rows may share a second.

    By default, the row with the lowest ``id_column`` is kept for each second; with ``every_id``,
    one row is kept per id. Set ``date_column`` to use an existing date instead of deriving it from
    the timestamp. Rows with a null timestamp belong to no interval or run.

    Duplicates are rare, so aggregating the whole input would add an unnecessary shuffle. Instead,
    a count identifies skewed days, which have more rows than seconds. Only those are
    pre-aggregated; the other days are deduplicated using the sort the operator already performs.
    """

    id_column: str
    date_column: str | None = None
    every_id: bool = False

    def identity(self, time: str) -> str:
        """Return the column to deduplicate on within each key."""
        return self.id_column if self.every_id else time


def look_back(
    rows: DataFrame, keys: Sequence[str], time: str, **values: Column
) -> DataFrame:
    """Add a column for each of ``values`` with its latest non-null value from an earlier row.

    ``time`` must be non-null and unique within ``keys``. ``rows`` is read twice.
    """
    return _fill_across_days(rows, keys, time, values, asc_nulls_first, max_by)


def look_ahead(
    rows: DataFrame, keys: Sequence[str], time: str, **values: Column
) -> DataFrame:
    """Like ``look_back``, but take the earliest non-null value from a later row."""
    return _fill_across_days(rows, keys, time, values, desc_nulls_first, min_by)


def _fill_across_days(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    values: dict[str, Column],
    sort_order: Callable[[str], Column],
    boundary_agg: Callable[[str, Column], Column],
) -> DataFrame:
    def build_fill_columns(
        partition_by: Sequence[str], order_by: str
    ) -> dict[str, Column]:
        window_spec = Window.partitionBy(*partition_by).orderBy(sort_order(order_by))
        window_spec = window_spec.rowsBetween(Window.unboundedPreceding, -1)
        return {name: last(name, ignorenulls=True).over(window_spec) for name in values}

    rows = rows.withColumns({_DAY_COLUMN: _day_number(time), **values})
    boundary_values = rows.groupBy(*keys, _DAY_COLUMN).agg(
        *(
            boundary_agg(name, when(isnotnull(name), col(time))).alias(name)
            for name in values
        )
    )
    # A seed row with a null timestamp sorts first in each day and carries in other days' values.
    seeds = boundary_values.withColumns(build_fill_columns(keys, _DAY_COLUMN))
    return (
        rows.unionByName(seeds, allowMissingColumns=True)
        .withColumns(build_fill_columns([*keys, _DAY_COLUMN], time))
        .where(isnotnull(time))
        .drop(_DAY_COLUMN)
    )


def interval_join(
    intervals: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    start: str,
    end: str,
    time: str,
    raw: DedupPolicy | None = None,
    keep: KeepMode = "matches",
) -> DataFrame:
    """Join each event to the interval ``(start, end]`` that has the same keys and contains it.

    Intervals must not overlap within a key. Each interval emits a marker row for each day it spans,
    which is sorted with that day's events. This avoids pairwise comparisons and shuffles the events
    once. Long intervals skip days without events, so their cost is bounded by the data.

    ``keep="events"`` also returns unmatched events, with null interval columns.
    ``keep="intervals"`` also returns the marker rows, with null event columns, so that downstream
    aggregations include empty intervals.
    """
    payload = struct(*(name for name in intervals.columns if name not in keys))
    bucketed_events, skewed_days, active_days, row_count = _bucket_by_day(
        events, keys, time, raw
    )
    first_day = _day_number(start)
    last_day = _day_number(end)
    later_days = F.filter(
        active_days, lambda day: (day > first_day) & (day <= last_day)
    )
    is_long = last_day - first_day > 1
    marker_days = when(is_long, array_prepend(later_days, first_day)).otherwise(
        sequence(first_day, last_day)
    )
    markers = intervals.select(
        *keys,
        explode(marker_days).alias(_DAY_COLUMN),
        col(start).alias(time),
        *alias_columns(_announces=lit(True), _interval=payload),
    )
    partition_by = [*keys, _DAY_COLUMN]
    if skewed_days and raw.every_id:
        # Days can stay skewed after deduplication: salt by id and replicate markers to every salt.
        num_salts = coalesce("_parts", lit(1))
        bucketed_events = bucketed_events.withColumn(
            _PART_COLUMN, pmod(F.hash(raw.id_column), num_salts)
        )
        markers = skewed_days.join(markers, "left")
        markers = markers.withColumn(
            _PART_COLUMN, explode(sequence(lit(0), num_salts - 1))
        )
        partition_by.append(_PART_COLUMN)

    # The interval start is exclusive, so an event in that second sorts before the marker.
    is_marker = col("_announces")
    window_spec = Window.partitionBy(partition_by).orderBy(
        time, is_marker, *([raw.id_column] if raw else [])
    )
    cumulative_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    keep_event = (
        ~is_marker & _differs_from_previous(raw.identity(time), window_spec)
        if raw
        else ~is_marker
    )
    joined = (
        bucketed_events.withColumn("_announces", lit(False))
        .unionByName(markers, allowMissingColumns=True)
        .transform(spread, partition_by, row_count)
        .withColumns(
            {
                "_interval": last("_interval", True).over(cumulative_window),
                "_counts": keep_event,
            }
        )
    )
    is_match = col("_counts") & (col(time) <= col("_interval")[end])
    if keep == "events":
        joined = joined.where("_counts").withColumn(
            "_interval", when(is_match, col("_interval"))
        )
    elif keep == "intervals":
        joined = joined.where(is_match | is_marker).withColumn(
            time, when(~is_marker, col(time))
        )
    else:
        joined = joined.where(is_match)
    return joined.select(*events.columns, "_interval.*")


def collapse_runs(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    value: Column,
    end: str | None = None,
    raw: DedupPolicy | None = None,
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null ``value`` into one row per run.

    Each run has ``run_value``, ``run_start``, ``run_end`` (its last row's ``end``, defaulting to
    ``time``) and ``run_rows``, plus ``next_start`` and ``next_value`` from the following run.

    This is a gaps-and-islands computation in two passes. The first finds runs within each day. Only
    a day's first and last runs can cross a day boundary, so only those enter the per-key pass.
    """
    if raw:
        window_spec = Window.partitionBy(*keys, _DAY_COLUMN).orderBy(
            time, raw.id_column
        )
        rows = _bucket_by_day(rows, keys, time, raw).rows
        rows = rows.withColumn(
            "_counts", _differs_from_previous(time, window_spec)
        ).where("_counts")
    else:
        rows = _with_day(rows, time)
    run_columns = alias_columns(
        run_value=value, run_start=col(time), run_end=col(end or time), run_rows=lit(1)
    )
    next_run_defaults = {"next_start": lit(None), "next_value": lit(None)}
    daily_runs = _merge_adjacent_runs(
        rows.select(*keys, _DAY_COLUMN, *run_columns).withColumns(next_run_defaults),
        [*keys, _DAY_COLUMN],
    )
    is_boundary = col("_is_first") | isnull("next_start")
    runs = daily_runs.where(~is_boundary).unionByName(
        _merge_adjacent_runs(daily_runs.where(is_boundary), keys)
    )
    return runs.drop(_DAY_COLUMN, "_is_first")


def _merge_adjacent_runs(runs: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Merge adjacent runs with the same value into the last run of each group.

    A run whose successor is already set is complete, even if that successor is not in the input.
    """
    window_spec = Window.partitionBy(*partition_by).orderBy("run_start")
    cumulative_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_columns = {
        "_following": lead("run_start").over(window_spec),
        "next_value": coalesce("next_value", lead("run_value").over(window_spec)),
        "_origin": first("run_start").over(cumulative_window),
        "_rows": F.sum("run_rows").over(cumulative_window),
    }
    preceding_count = lag("_rows").over(window_spec)
    merged_columns = {
        "run_start": coalesce(lag("_following").over(window_spec), "_origin"),
        "next_start": coalesce("next_start", "_following"),
        "run_rows": col("_rows") - coalesce(preceding_count, lit(0)),
        "_is_first": preceding_count.isNull(),
    }
    run_ends = runs.withColumns(window_columns).where(
        ~col("run_value").eqNullSafe(col("next_value"))
    )
    return run_ends.withColumns(merged_columns).drop("_following", "_origin", "_rows")


def split_spans(
    spans: DataFrame, start: str, end: str, step_seconds: int, slot: str
) -> DataFrame:
    """Split each non-empty span ``[start, end)`` at multiples of ``step_seconds``.

    Each output row keeps its span's other columns and adds ``slot``, the start of its time slot.
    """
    first_slot = floor_time(start, step_seconds)
    last_slot_index = integer_divide(seconds_between(first_slot, end) - 1, step_seconds)
    return (
        spans.withColumn(slot, explode(sequence(lit(0), last_slot_index)))
        .withColumn(slot, plus_seconds(first_slot, col(slot) * step_seconds))
        .withColumns(
            {
                start: greatest(start, slot),
                end: least(end, plus_seconds(slot, step_seconds)),
            }
        )
    )


class _DayBuckets(NamedTuple):
    """Rows bucketed by day, with skewed days already deduplicated.

    ``crowded`` is a lookup of the skewed (key, day) buckets, if any. ``busy`` is an array of all
    days that have rows. ``size`` is the row count before deduplication.
    """

    rows: DataFrame
    crowded: Lookup | None
    busy: Column
    size: int


def _bucket_by_day(
    rows: DataFrame, keys: Sequence[str], time: str, raw: DedupPolicy | None
) -> _DayBuckets:
    rows, bucket_keys = _with_day(rows, (raw and raw.date_column) or time), [
        *keys,
        _DAY_COLUMN,
    ]
    days_json = to_json(collect_set(_DAY_COLUMN))
    is_skewed = col("_parts") > 1
    if raw:
        count_columns = alias_columns(
            _rows=count("*"), _parts=ceil(count("*") / ROWS_PER_DAY)
        )
        bucket_sizes, metrics = materialize_with_metrics(
            rows.groupBy(bucket_keys).agg(*count_columns),
            days=days_json,
            crowded=count_if(is_skewed),
            size=zeroifnull(F.sum("_rows")),
        )
    else:
        rows, metrics = materialize_with_metrics(rows, days=days_json, size=count("*"))
    active_days = from_json(lit(metrics["days"]), "array<int>")
    if not metrics.get("crowded"):
        return _DayBuckets(rows, None, active_days, metrics["size"])
    skewed_days = Lookup(bucket_sizes.where(is_skewed).drop("_rows"), bucket_keys)
    dedup_keys = [*bucket_keys, "_parts", raw.identity(time)]
    value_columns = (name for name in rows.columns if name not in dedup_keys)
    first_values = (min_by(name, raw.id_column).alias(name) for name in value_columns)
    deduplicated_rows = skewed_days.join(rows).groupBy(dedup_keys).agg(*first_values)
    non_skewed_rows = skewed_days.join(rows, "anti")
    return _DayBuckets(
        non_skewed_rows.unionByName(deduplicated_rows, allowMissingColumns=True),
        skewed_days,
        active_days,
        metrics["size"],
    )


def _with_day(rows: DataFrame, time: str) -> DataFrame:
    return rows.withColumn(
        _DAY_COLUMN, coalesce(_day_number(time), lit(_NULL_DAY_SENTINEL))
    )


def _day_number(time: str) -> Column:
    return unix_date(to_date(time))


def _differs_from_previous(column: str, window_spec: WindowSpec) -> Column:
    return ~lag(column).over(window_spec).eqNullSafe(col(column))
