"""Build the sequence of machine states for each cycle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    regexp_replace,
    sort_array,
    struct,
    to_date,
    when,
)

from taktline.functions.clock import seconds_between
from taktline.functions.columns import alias_columns
from taktline.functions.status import has_milestone


def build_state_paths(facts: DataFrame, state: Column) -> DataFrame:
    """Return each cycle's ``total_seconds`` and ``path``: one digit per ``state`` change, in order.

    Null states are skipped. A window can stay open for weeks on a continuously polled line, so
    readings are pre-aggregated by day before the daily paths are concatenated.
    """
    cycle_keys = ["line_id", "timestamp_conveyor"]
    time = col("timestamp_equipment")
    daily_paths = facts.groupBy(*cycle_keys, to_date(time).alias("day")).agg(
        *alias_columns(
            path=_concat_ordered_states(time, state.cast("string")),
            first=F.min(time),
            last=F.max(time),
            end=F.min(when(has_milestone("field_24", "process_end"), time)),
        )
    )
    duration = seconds_between(F.min("first"), coalesce(F.min("end"), F.max("last")))
    return daily_paths.groupBy(*cycle_keys).agg(
        *alias_columns(
            path=_concat_ordered_states(col("day"), col("path")), total_seconds=duration
        )
    )


def _concat_ordered_states(sort_key: Column, digits: Column) -> Column:
    """Concatenate digit strings in ``sort_key`` order, collapsing consecutive duplicate digits."""
    entry = when(digits.isNotNull(), struct(sort_key, digits.alias("digits")))
    concatenated = array_join(sort_array(collect_list(entry))["digits"], "")
    return regexp_replace(concatenated, r"(.)(?=\1)", "")
