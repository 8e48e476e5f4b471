"""Clustering and anomaly detection on cycle profiles: the log durations of the four phases."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    covar_pop,
    greatest,
    least,
    log1p,
    max_by,
)

from taktline import defaults
from taktline.functions.clock import seconds_between
from taktline.functions.columns import all_not_null, alias_columns
from taktline.operators.lookup import Lookup
from taktline.plans.correlation import LINE_KEYS
from taktline.plans.cycles import WORK_MILESTONES, WORK_PHASES, is_overlong, read_cycles
from taktline.sinks.table import TableSpec, by_hash
from taktline.sinks.warehouse import Warehouse
from taktline.workspace import materialize, run_concurrently

PHASE_DURATION_COLUMNS = [f"{phase}_seconds" for phase in WORK_PHASES]
AXES = range(len(PHASE_DURATION_COLUMNS))

NUM_CLUSTERS = 4
MAX_ITERATIONS = 300

# K-means can converge to a poor local optimum, so keep the best of several initializations.
RESTARTS = 3

# Added to each variance, so that a phase with zero variance still gives a finite score.
VARIANCE_FLOOR = 0.001
MIN_TRAINING_CYCLES = 10

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.47

CLUSTER_CENTRES = TableSpec(
    "cluster_centres",
    "cluster_id int, centre array<double>, cycles bigint",
    key=("cluster_id",),
    partitioning=by_hash("cluster_id", buckets=1),
)

LINE_PROFILES = TableSpec(
    "line_profiles",
    "line_id bigint, training_cycles bigint, mean array<double>, covariance array<array<double>>",
    key=("line_id",),
    partitioning=by_hash("line_id"),
)


def build_profiles(cycles: DataFrame) -> DataFrame:
    """Compute phase durations and ``profile`` for cycles with all milestones present and in order."""
    durations = {
        name: seconds_between(*bounds)
        for name, bounds in zip(PHASE_DURATION_COLUMNS, WORK_PHASES.values())
    }
    return (
        cycles.where(all_not_null(*WORK_MILESTONES))
        .select(
            "line_id",
            "timestamp_conveyor",
            "process_date",
            "total_seconds",
            *alias_columns(**durations),
        )
        .where(least(*PHASE_DURATION_COLUMNS) >= 0)
        .withColumn("profile", array(*map(log1p, PHASE_DURATION_COLUMNS)))
    )


def _squared_distances(centres: Sequence[Sequence[float]]) -> Column:
    """Return the squared Euclidean distance from a row's profile to each centre."""
    profile = col("profile")
    return array(
        *(
            sum((profile[axis] - centre[axis]) ** 2 for axis in AXES)
            for centre in centres
        )
    )


def _fit_centres(
    profiles: DataFrame, clusters: int, max_steps: int
) -> list[list[float]]:
    features = profiles.select(array_to_vector(col("profile")).alias("features"))
    estimators = (
        KMeans(k=clusters, maxIter=max_steps, tol=1e-3, seed=seed)
        for seed in range(RESTARTS)
    )
    models = run_concurrently(
        profiles.sparkSession, *(partial(kmeans.fit, features) for kmeans in estimators)
    )
    converged = [model for model in models if model.summary.numIter < max_steps]
    if not converged:
        raise ArithmeticError(f"no convergence within {max_steps} steps")
    best_model = min(converged, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def find_clusters(
    profiles: DataFrame, clusters: int = NUM_CLUSTERS, max_steps: int = MAX_ITERATIONS
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on materialized profiles. Return the rows with ``cluster_id`` and a cluster summary.

    K-means can leave a cluster empty when a few profiles account for nearly all the cycles. An empty
    cluster is reinitialized at the profile farthest from the centre within the widest cluster.
    """
    origin = [0.0] * len(PHASE_DURATION_COLUMNS)
    centres = (
        [origin] if profiles.isEmpty() else _fit_centres(profiles, clusters, max_steps)
    )
    while True:
        min_distance = array_min("distances")
        assigned = profiles.withColumn(
            "distances", _squared_distances(centres)
        ).withColumn(
            "cluster_id", (array_position("distances", min_distance) - 1).cast("int")
        )
        summary = materialize(
            assigned.groupBy("cluster_id").agg(
                array(*(avg(col("profile")[axis]) for axis in AXES)).alias("centre"),
                count("*").alias("cycles"),
                max_by("profile", min_distance).alias("farthest"),
                greatest(
                    *(F.max(name) - F.min(name) for name in PHASE_DURATION_COLUMNS)
                ).alias("width"),
            )
        )
        cluster_stats = summary.collect()
        splittable = [cluster for cluster in cluster_stats if cluster.width > 0]
        if len(cluster_stats) == clusters or not splittable:
            return assigned, summary
        widest = max(splittable, key=lambda cluster: cluster.width)
        centres = [cluster.centre for cluster in cluster_stats] + [widest.farthest]


def cluster_cycle_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = NUM_CLUSTERS,
    max_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster valid cycles by their phase durations and save the cluster centres.

    Durations are log-transformed, so a slow flip carries as much weight as a slow side. Raises
    ``ArithmeticError`` if k-means does not converge within ``max_steps``.
    """
    profiles = materialize(
        build_profiles(read_cycles(spark, data_dir).where(~is_overlong()))
    )
    assigned, summary = find_clusters(profiles, clusters, max_steps)
    Warehouse(spark, output_dir).open(CLUSTER_CENTRES).replace(summary)
    return assigned.select(
        "line_id", "timestamp_conveyor", *PHASE_DURATION_COLUMNS, "cluster_id"
    )


def fit_line_profiles(profiles: DataFrame) -> DataFrame:
    """Compute the profile mean and covariance for each line with enough training cycles."""
    profile = col("profile")

    def covariance(row: int, column: int) -> Column:
        floor = VARIANCE_FLOOR if row == column else 0.0
        return covar_pop(profile[min(row, column)], profile[max(row, column)]) + floor

    aggregates = alias_columns(
        training_cycles=count("*"),
        mean=array(*(avg(profile[axis]) for axis in AXES)),
        covariance=array(*(array(*(covariance(i, j) for j in AXES)) for i in AXES)),
    )
    line_stats = profiles.groupBy("line_id").agg(*aggregates)
    return line_stats.where(col("training_cycles") >= MIN_TRAINING_CYCLES)


def _squared_mahalanobis(delta: list[Column], covariance: list[list[Column]]) -> Column:
    """Compute the first axis's squared z-score, regress it out of the other axes, and recurse."""
    z_squared = delta[0] * delta[0] / covariance[0][0]
    if len(delta) == 1:
        return z_squared
    other_axes = range(1, len(delta))
    slopes = {axis: covariance[axis][0] / covariance[0][0] for axis in other_axes}
    return z_squared + _squared_mahalanobis(
        [delta[axis] - slopes[axis] * delta[0] for axis in other_axes],
        [
            [covariance[i][j] - slopes[i] * covariance[0][j] for j in other_axes]
            for i in other_axes
        ],
    )


def score_profiles(profiles: DataFrame, models: DataFrame) -> DataFrame:
    """Score profiles by squared Mahalanobis distance per line, dropping lines without a model."""
    score = _squared_mahalanobis(
        [col("profile")[axis] - col("mean")[axis] for axis in AXES],
        [[col("covariance")[row][column] for column in AXES] for row in AXES],
    )
    return (
        Lookup(models, LINE_KEYS)
        .join(profiles)
        .select(
            "line_id",
            "timestamp_conveyor",
            "training_cycles",
            score.alias("anomaly_score"),
        )
        .withColumn("is_anomaly", col("anomaly_score") > ANOMALY_THRESHOLD)
    )


def score_cycle_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: dt.date = defaults.HOLDOUT_START,
) -> DataFrame:
    """Score how anomalous each cycle's phase durations are for its line, from ``start`` onwards.

    The models are fitted on the earlier cycles and saved. They detect cycles with a normal total
    duration but abnormal phase durations.
    """
    profiles = materialize(build_profiles(read_cycles(spark, data_dir)))
    is_training = col("process_date") < start
    models = materialize(
        fit_line_profiles(profiles.where(is_training & ~is_overlong()))
    )
    Warehouse(spark, output_dir).open(LINE_PROFILES).upsert(models)
    return score_profiles(profiles.where(~is_training), models)
