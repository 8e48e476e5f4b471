"""Find the nearest requests in the log, expanding the date range only as far as each line needs.

A *probe* is a lookup row with a ``line_id``, a ``time``, and the ``origin`` date where its search
starts. Candidates are the line's first request of each day. ``found`` is the nearest candidate
strictly after or before that time, depending on the search direction, or null if there is none.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    datediff,
    isnotnull,
    isnull,
    lit,
    when,
)

from taktline.functions.clock import (
    Periods,
    to_clamped_date,
    date_literal,
    merge_periods,
    plus_days,
)
from taktline.functions.columns import alias_columns
from taktline.operators.lookup import build_pushdown_filter
from taktline.workspace import materialize_with_metrics

# The search radius doubles from one day up to this limit. A line still unmatched at that point has
# most likely been retired, so one final iteration covers all remaining dates.
MAX_REACH_DAYS = 32

_CALENDAR_DAYS = dt.date.max.toordinal()

RequestLoader = Callable[[Periods], DataFrame]


@dataclass(frozen=True)
class SearchResult:
    """The result of a nearest-request search.

    ``asks`` holds the probes with their results, and ``dates`` their distinct (origin, match date)
    pairs. The ``near`` periods were searched for all lines, and any other dates only for lines
    matching the ``went_on`` predicate.
    """

    asks: DataFrame
    dates: set[tuple[dt.date, dt.date | None]]
    near: Periods
    went_on: Column


def find_next_requests(load_requests: RequestLoader, periods: Periods) -> SearchResult:
    """Search forward from each line's last request in each period."""
    periods, date, time = merge_periods(periods), col("event_date"), col("event_time")
    date_ranges = [(first, plus_days(last, 1)) for first, last in periods]
    end_dates = array(*(date_literal(last) for _, last in periods)).cast("array<date>")
    origin = array_min(F.filter(end_dates, lambda end: datediff(date, end) <= 1))
    is_after = date > col("origin")
    aggs = alias_columns(
        time=F.max(when(~is_after, time)), found=F.min(when(is_after, time))
    )
    grouped = (
        load_requests(date_ranges)
        .withColumn("origin", origin)
        .groupBy("line_id", "origin")
    )
    return _expand_search(
        load_requests, grouped.agg(*aggs).where(isnotnull("time")), date_ranges, sign=1
    )


def find_previous_requests(
    load_requests: RequestLoader, probes: DataFrame, origins: Collection[dt.date]
) -> SearchResult:
    """Search backward for probes with the given origin dates."""
    date_ranges = [(plus_days(origin, -1), origin) for origin in origins]
    return _expand_search(
        load_requests,
        _match_nearest_requests(probes, load_requests(date_ranges), -1, 1),
        date_ranges,
        sign=-1,
    )


def _expand_search(
    load_requests: RequestLoader, probes: DataFrame, initial_periods: Periods, sign: int
) -> SearchResult:
    """Expand the search for probes unmatched within the one-day radius of ``initial_periods``."""
    matched_dfs, dates, expanded_filter, radius_days = [], set(), lit(False), 1
    while True:
        date_pair = array("origin", when(isnotnull("found"), to_clamped_date("found")))
        probes, metrics = materialize_with_metrics(probes, pairs=collect_set(date_pair))
        date_pairs = set(map(tuple, metrics["pairs"]))
        pending_origins = [
            origin for origin, match_date in date_pairs if not match_date
        ]
        if not pending_origins or radius_days == _CALENDAR_DAYS:
            return SearchResult(
                reduce(DataFrame.union, matched_dfs, probes),
                dates | date_pairs,
                initial_periods,
                expanded_filter,
            )
        dates.update(
            (origin, match_date) for origin, match_date in date_pairs if match_date
        )
        matched_dfs.append(probes.where(isnotnull("found")))
        probes = probes.where(isnull("found"))
        if len(pending_origins) < len(date_pairs) or radius_days == 1:
            pending_filter = build_pushdown_filter(probes, "line_id")
        if radius_days == 1:
            expanded_filter = pending_filter
        start_offset, radius_days = radius_days + 1, (
            2 * radius_days if radius_days < MAX_REACH_DAYS else _CALENDAR_DAYS
        )
        date_ranges = [
            sorted(plus_days(day, sign * n) for n in (start_offset, radius_days))
            for day in pending_origins
        ]
        probes = _match_nearest_requests(
            probes, load_requests(date_ranges).where(pending_filter), sign, radius_days
        )


def _match_nearest_requests(
    probes: DataFrame, requests: DataFrame, sign: int, radius_days: int
) -> DataFrame:
    candidates = requests.groupBy("line_id", "event_date").agg(
        F.min("event_time").alias("first")
    )
    first_time = col("first")
    in_range = sign * datediff("event_date", "origin") <= radius_days
    if sign > 0:
        nearest_time = F.min(when(in_range & (first_time > col("time")), first_time))
    else:
        nearest_time = F.max(when(in_range & (first_time < col("time")), first_time))
    joined = probes.join(candidates, "line_id", "left")
    return joined.groupBy("line_id", "origin", "time").agg(nearest_time.alias("found"))
