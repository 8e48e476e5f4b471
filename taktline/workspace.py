"""Checkpoint and file utilities for shared cluster storage, where results survive executor loss."""

from __future__ import annotations

import gc
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from typing import Any, TypeVar
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_Result = TypeVar("_Result")
_setup = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single Spark process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
        if not folder:
            if not is_local(spark):
                raise ValueError(
                    f"set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="taktline-")
        if not checkpoint_dir or urlparse(folder).path not in checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return (
        output_dir
        or f"{get_shared_folder(spark).rstrip('/')}/output-{uuid.uuid4().hex}"
    )


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths in ``folder`` that match a glob, on any Hadoop-compatible file system."""
    file_system, glob = _resolve(spark, f"{folder}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(glob) or ()
    ]


def has_path(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path in ``folder`` matches a glob, without fetching the names."""
    file_system, glob = _resolve(spark, f"{folder}/{pattern}")
    return bool(file_system.globStatus(glob))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file atomically by renaming a temporary file."""
    file_system, path = _resolve(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    if not file_system.rename(temp_path, path):
        raise OSError(f"could not write {location}")


def qualify_uri(spark: SparkSession, location: str, *, escaped: bool = True) -> str:
    """Return ``location`` as a fully qualified URI, with the scheme and host Spark resolves."""
    file_system, path = _resolve(spark, location)
    qualified = file_system.makeQualified(path)
    return qualified.toUri().toASCIIString() if escaped else qualified.toString()


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a reliable checkpoint, for plans that read them repeatedly."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, for use in iterative self-joins.

    A checkpoint retains Spark's size estimate, which each self-join squares until query planning
    stalls on the arithmetic. Reading back a written table resets the estimate to its actual size.
    """
    path = resolve_output_folder(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a temporary Parquet table that is deleted on exit.

    Unlike a checkpoint, it is compressed and supports column pruning.
    """
    spark = rows.sparkSession
    folder = resolve_output_folder(spark)
    rows.write.parquet(folder, mode="errorifexists")
    try:
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        file_system, path = _resolve(spark, folder)
        file_system.delete(path, True)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect table-level aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of unused shuffle files without waiting for Spark's half-hourly periodic GC.

    Spark deletes them when their plans are garbage-collected, so shuffles still in use are kept.
    """
    gc.collect()
    spark._jvm.System.gc()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], _Result]
) -> list[_Result]:
    """Run independent Spark actions concurrently; once all finish, raise the first failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
