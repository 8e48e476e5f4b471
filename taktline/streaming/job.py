"""Base class for streaming jobs: sources, checkpointing, triggers and graceful shutdown."""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from taktline.plans.catalog import ProductCatalog
from taktline.rules import DEFAULT_RULES, Rules
from taktline.sinks.table import TableSpec
from taktline.sinks.warehouse import Warehouse
from taktline.sources.logs import Log, union_logs
from taktline.streaming.archive import EventArchive

logger = logging.getLogger(__name__)

POLL_SECONDS = 120

# Every batch adds small files to the archive, which are compacted after this many batches.
COMPACT_EVERY = 30


class StreamingJob(ABC):
    """Incrementally updates one result table from the logs in ``data_dir``.

    The checkpoint is stored alongside the table, so a job with the same ``output_dir`` resumes where
    the last one stopped. Spark then replays any unfinished batch, so ``update`` must be idempotent.
    """

    logs: ClassVar[tuple[Log, ...]]
    result: ClassVar[TableSpec]

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.warehouse = Warehouse(spark, output_dir, rules, by_hour=True)
        self.table = self.warehouse.open(self.result)
        state_dir = f"{self.warehouse.root}/streams/{self.result.name}"
        self.state = Warehouse(spark, state_dir, rules, by_hour=True)
        self.batch_id = 0
        self._stopping = False

    @cached_property
    def archive(self) -> EventArchive:
        """The archive of events ingested by this job."""
        return EventArchive(self.state)

    def catalog(self) -> ProductCatalog:
        """Read the current product catalog."""
        return ProductCatalog.read(self.spark, self.data_dir)

    def prepare(self, events: DataFrame) -> DataFrame:
        """Apply streaming transformations to the unioned events; a no-op by default."""
        return events

    @abstractmethod
    def update(self, batch_df: DataFrame) -> None:
        """Update the stored tables with one micro-batch of the prepared stream."""

    def start(
        self,
        *,
        live: bool = False,
        poll_seconds: int = POLL_SECONDS,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query: poll every ``poll_seconds`` if ``live``, else process available files."""
        events = union_logs(
            (log, log.events(log.stream(self.spark, self.data_dir, files_per_batch)))
            for log in self.logs
        )
        trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if live
            else {"availableNow": True}
        )
        self._stopping = False
        return (
            self.prepare(events)
            .writeStream.outputMode("update")
            .foreachBatch(self._take_batch)
            .option("checkpointLocation", f"{self.state.root}/progress")
            .trigger(**trigger)
            .start()
        )

    def stop(self, query: StreamingQuery) -> None:
        """Stop gracefully: let the in-flight batch finish and commit, without starting another."""
        self._stopping = True
        while query.isActive and query.status["isTriggerActive"]:
            time.sleep(0.2)
        query.stop()

    def run(self, *, live: bool = False, **options: int) -> DataFrame:
        """Run until the input is exhausted, or until interrupted if ``live``; return the table."""
        query = self.start(live=live, **options)
        try:
            # Poll, because Python cannot handle an interrupt cleanly while blocked in a Spark call.
            while live and query.isActive:
                time.sleep(1)
            query.awaitTermination()
        except KeyboardInterrupt:
            self.stop(query)
            if not live:
                raise
        return self.table.read()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._stopping:
            raise InterruptedError(f"batch {batch_id} is left for the next start")
        self.batch_id = batch_id
        self.update(batch_df)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            self.archive.events.compact()
        logger.info("%s: batch %d is stored", self.result.name, batch_id)
