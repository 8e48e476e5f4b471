"""Line registry that tracks which log files hold each line's rows at or after its cursor.

It has one row per line, log and event hour, with the time range of the files those rows arrived
in. All hours before the cursor are compacted into one row. A run processes only lines with new
rows and opens only the files listed for them, so idle lines and old history add no cost.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from taktline.functions.clock import (
    DAY_HOURS,
    timestamp_ntz_literal,
    date_of_hour,
    to_hour_number,
    second_to_hour_number,
    in_dates,
    to_second_number,
    from_second_number,
)
from taktline.functions.columns import alias_columns
from taktline.operators.lookup import Lookup
from taktline.plans.correlation import LINE_KEYS
from taktline.plans.cursors import CURSOR_COLUMN, ResumePositions
from taktline.sinks.table import TableSpec, by_number
from taktline.sources.logs import ALL_LOGS, Log, PlantEvents
from taktline.workspace import materialize

# Runs alternate between slots, so a failed run can be retried from the previous run's state.
LINE_FILES = TableSpec(
    "line_files",
    f"""slot int, line_id bigint, source_table string, hour int, last_event timestamp_ntz,
    first_file bigint, last_file bigint, {CURSOR_COLUMN} timestamp_ntz""",
    key=("line_id", "source_table", "hour"),
    partitioning=by_number("slot"),
)

_EARLIER_HOURS_SENTINEL = -1


def _file_range_aggs() -> list[Column]:
    return alias_columns(first_file=F.min("first_file"), last_file=F.max("last_file"))


def _registry_aggs() -> list[Column]:
    return [F.max("last_event").alias("last_event"), *_file_range_aggs()]
