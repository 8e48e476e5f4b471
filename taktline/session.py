"""SparkSession builders and default configuration for taktline jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from taktline.workspace import is_local

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# AQE coalesces small shuffle partitions but cannot split those of a sort or an aggregation, so
# start with a high partition count on a cluster, unless one was configured at submit time.
CLUSTER_PARTITIONS = 20_000
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Fixed overhead dominates in local mode: keep the heap compact, use all cores for small shuffles,
# reuse generated code between queries, and list partition folders without starting a job.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
        "-Xms3g -Xmn1g -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.buffer.pageSize": "2m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Results do not depend on these settings, so any session works."""
    builder = SparkSession.builder.appName("taktline").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    conf = spark.sparkContext.getConf()
    has_partition_conf = any(
        map(conf.contains, ("spark.sql.shuffle.partitions", _INITIAL_PARTITIONS))
    )
    if not has_partition_conf and not is_local(spark):
        spark.conf.set(_INITIAL_PARTITIONS, CLUSTER_PARTITIONS)
    return spark


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with ``cores`` threads, for experiments and tests."""
    shuffle_conf = {"spark.sql.shuffle.partitions": str(cores)}
    return build_session(
        f"local[{cores}]", {**LOCAL_SETTINGS, **shuffle_conf, **(settings or {})}
    )
