"""Look up a key's date partition in the process table without a full table scan.

A cycle is keyed by line and scan but partitioned by request date, and a late request can move it
across midnight. Nearly all keys are stored under their scan date. The exceptions, about one per
line per night, are tracked in an index partitioned by scan date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, to_date, when

from taktline.functions.clock import in_dates
from taktline.operators.lookup import Lookup
from taktline.sinks.table import Table, TableSpec, by_date
from taktline.sinks.warehouse import PROCESSES, Warehouse
from taktline.workspace import materialize_with_metrics

KEY = list(PROCESSES.key)

OVERNIGHT_CYCLES = TableSpec(
    "overnight_cycles",
    "line_id bigint, code_timestamp timestamp_ntz, process_date date",
    key=(*KEY, "process_date"),
    partitioning=by_date("scan_date", of="code_timestamp"),
)


class CyclePlacement:
    """The new ``cycles`` for ``dates``, and the other date partitions that contain their keys.

    ``earlier`` and ``later`` hold the stored dates before and after the matching new cycle's date.
    """

    def __init__(
        self, warehouse: Warehouse, cycles: DataFrame, dates: Collection[dt.date]
    ) -> None:
        scan_dates = collect_set(to_date("code_timestamp"))
        self.cycles, metrics = materialize_with_metrics(cycles, scanned=scan_dates)
        self.earlier: set[dt.date] = set()
        self.later: set[dt.date] = set()
        if warehouse.processes.is_empty():
            return
        keys = self.cycles.select(*KEY, col("process_date").alias("new_date"))
        index_rows = _refresh_index(warehouse, dates).read(metrics["scanned"])
        index_rows = index_rows.where(~in_dates("process_date", dates)).join(
            keys, KEY, "semi"
        )
        candidate_dates = {
            *index_rows.agg(collect_set("process_date")).first()[0],
            *metrics["scanned"],
        }
        if candidate_dates := candidate_dates.difference(dates):
            stored_date = col("process_date")
            new_date = col("new_date")
            self._elsewhere = Lookup(
                warehouse.processes.read(candidate_dates)
                .select(*KEY, stored_date)
                .join(keys, KEY),
                KEY,
                earlier=collect_set(when(stored_date < new_date, stored_date)),
                later=collect_set(when(stored_date > new_date, stored_date)),
            )
            self.earlier = set(self._elsewhere.measured["earlier"])
            self.later = set(self._elsewhere.measured["later"])

    def not_moved_on(self) -> DataFrame:
        """Return the cycles whose key is not already stored under a later date."""
        if not self.later:
            return self.cycles
        superseded_keys = Lookup(
            self._elsewhere.table.where("process_date > new_date").select(KEY), KEY
        )
        return superseded_keys.join(self.cycles, "anti", skewed=False)


def _refresh_index(warehouse: Warehouse, overwrite_dates: Collection[dt.date]) -> Table:
    """Update the index with changes from any job and return it.

    ``overwrite_dates`` are deferred because they are about to be rewritten. Entries are only hints
    and are verified against their date partition, so stale entries can remain.
    """
    index = warehouse.open(OVERNIGHT_CYCLES)
    processes = warehouse.processes
    changes = processes.changes.reader(OVERNIGHT_CYCLES.name)
    changed_dates = set(processes.dates() if changes.dates is None else changes.dates)
    if dates_to_index := changed_dates.difference(overwrite_dates):
        index.insert_new(
            processes.read(dates_to_index).where(
                "process_date != to_date(code_timestamp)"
            )
        )
    changes.done(postponed=changed_dates - dates_to_index)
    return index
