"""Helpers for running reference SQL queries and comparing results regardless of row order."""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from taktline.plain_sql import load_sql
from taktline.sinks.warehouse import Warehouse


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB."""
    return run_sql(load_sql(name), data_dir)


def run_reference_query_as_pandas(name: str, data_dir: str) -> pd.DataFrame:
    return run_reference_query(name, data_dir).to_pandas()


def rows_of(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as plain tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.collect()
    elif isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=tolerance)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
    assert len(actual) == len(expected)


def list_data_files(folder: Path | str) -> set[Path]:
    """Return a table's data files. Names are unique per write, so equal sets imply no rewrite."""
    return {path for path in Path(folder).rglob("*.parquet") if path.is_file()}


@contextmanager
def measured(spark) -> Iterator[Counter]:
    """Count the rows ``read`` and ``shuffled`` by the Spark jobs started inside the block.

    The counter is populated on exit. ``per_task`` is the maximum, across stages, of the average
    number of shuffle rows read per task.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setJobGroup(job_group, "measured")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage for job in jobs for stage in job.stageIds}:
        try:
            stage = store.lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            # At the retention limit, Spark evicts skipped stages first, and those did no work.
            if "NoSuchElementException" not in str(error):
                raise
            continue
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
        rows_per_task = stage.shuffleReadRecords() // max(stage.numTasks(), 1)
        metrics["per_task"] = max(metrics["per_task"], rows_per_task)


def corrupt_files(files: Iterable[Path]) -> None:
    """Zero out files, preserving their size and timestamps, to verify that no job reads them."""
    for path in files:
        original_stat = path.stat()
        path.write_bytes(bytes(original_stat.st_size))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def table(spark, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting Python workers."""
    empty_df = spark.createDataFrame([], schema)
    arrow_schema = empty_df.limit(0).toArrow().schema
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), empty_df.schema
    )


def assert_tables_match(warehouse: Warehouse, data_dir: str) -> None:
    """Assert that the five data tables and the cursors match reference queries on the full logs."""
    assert_same_rows(
        warehouse.facts.read(), run_reference_query("correlate_events", data_dir)
    )
    for stats_table in warehouse.statistics_tables():
        assert_same_rows(
            stats_table.read(), run_reference_query(stats_table.spec.name, data_dir)
        )
    cursor_columns = ["line_id", "last_processed_time"]
    expected = (
        run_reference_query("advance_cursor", data_dir)
        .select(cursor_columns)
        .drop_null()
    )
    assert_same_rows(warehouse.cursors.read().select(cursor_columns), expected)
