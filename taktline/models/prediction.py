"""Predict at scan time how long a cycle will take and whether it will finish.

Both models use features available at scan time: line, product, operator, shift, scan delay and a
product changeover flag. Categorical features are target encoded through lookup tables of
per-category effects, which supports any cardinality. Unseen categories are treated as average. A
small regression then combines the four encoded features with the numeric ones.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log, struct, when

from taktline import defaults
from taktline.functions.clock import seconds_between, shift_name
from taktline.functions.columns import alias_columns
from taktline.operators.lookup import Lookup
from taktline.operators.timeline import look_back
from taktline.plans.correlation import LINE_KEYS
from taktline.plans.cycles import (
    has_plausible_duration,
    is_finished,
    quality_flags,
    read_cycles,
)
from taktline.sinks.table import TableSpec, by_hash
from taktline.sinks.warehouse import Warehouse
from taktline.workspace import materialize, materialize_with_metrics

CATEGORICAL_FEATURES = ["line_id", "product_code", "operator_code", "shift"]
NUMERIC_FEATURES = ["changeover", "scan_delay", "stray_scan"]

# A scan usually follows its request within this time; a much later scan is unrelated to it.
TYPICAL_SCAN_SECONDS = 20
STRAY_SCAN_SECONDS = 240

MAX_ITERATIONS = 300

MODELS = TableSpec(
    "models",
    "model string, path string, training_cycles bigint",
    key=("model",),
    partitioning=by_hash("model", buckets=1),
    audited=True,
)


def with_scan_features(cycles: DataFrame) -> DataFrame:
    """Return the cycles with their scan-time features and the outcome columns used for labels."""
    code_columns = ["line_id", "product_code", "operator_code"]
    time_columns = ["timestamp_conveyor", "code_timestamp", "process_date"]
    cycles = materialize(
        cycles.select(*code_columns, *time_columns, "process_end", "total_seconds")
    )
    delay = seconds_between("timestamp_conveyor", "code_timestamp")
    is_stray_scan = delay > STRAY_SCAN_SECONDS
    product = struct("product_code")
    return look_back(
        cycles, LINE_KEYS, "timestamp_conveyor", previous=product
    ).withColumns(
        {
            "shift": shift_name("timestamp_conveyor"),
            "changeover": (~product.eqNullSafe(col("previous"))).cast("double"),
            "scan_delay": when(is_stray_scan, 0.0).otherwise(
                log(delay / TYPICAL_SCAN_SECONDS)
            ),
            "stray_scan": is_stray_scan.cast("double"),
        }
    )


def _code(feature: str) -> Column:
    """Wrap a categorical feature in a struct to make a null-safe join key."""
    return struct(col(feature).alias("value"))


def _join_effect_sums(rows: DataFrame, feature: str, effects: Lookup) -> DataFrame:
    joined = effects.join(rows.withColumn("_code", _code(feature)), "left")
    return joined.drop("_code").fillna(0, ["_excess", "_cycles"])


@dataclass(frozen=True)
class Model:
    """A fitted regression and per-feature lookups of cycle count and residual sum by category."""

    effects: Mapping[str, Lookup]
    regression: PipelineModel

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.regression.save(f"{path}/regression")
        for feature, effects in self.effects.items():
            effects.table.write.parquet(f"{path}/{feature}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load a model from a directory."""
        tables = {
            feature: spark.read.parquet(f"{path}/{feature}")
            for feature in CATEGORICAL_FEATURES
        }
        effects = {
            feature: Lookup(table, ["_code"]) for feature, table in tables.items()
        }
        return cls(effects, PipelineModel.load(f"{path}/regression"))


@dataclass(frozen=True)
class Predictor:
    """A model specification: its label, estimator and output expression.

    Each category's effect is smoothed as if it had ``prior_cycles`` additional average cycles.
    """

    name: str
    label: Callable[[], Column]
    estimator: Callable[..., Estimator]
    prior_cycles: float
    output: Callable[[], Column]

    def fit(
        self, features: DataFrame, warehouse: Warehouse, max_steps: int = MAX_ITERATIONS
    ) -> Model | None:
        """Train on ``with_scan_features`` output and save the model. Return None for empty input.

        Raises ``ArithmeticError`` if the regression does not converge within ``max_steps``.
        """
        training = features.select(
            *CATEGORICAL_FEATURES, *NUMERIC_FEATURES, self.label().alias("label")
        )
        training, metrics = materialize_with_metrics(
            training, rows=count("*"), mean=avg("label")
        )
        if not metrics["rows"]:
            return None
        effects, training = self._fit_effects(training, **metrics)
        input_columns = [
            *(f"{feature}_effect" for feature in CATEGORICAL_FEATURES),
            *NUMERIC_FEATURES,
        ]
        estimator = self.estimator(regParam=1 / metrics["rows"], maxIter=max_steps)
        stages = [
            VectorAssembler(inputCols=input_columns, outputCol="features"),
            estimator,
        ]
        regression = Pipeline(stages=stages).fit(
            materialize(training.select(*input_columns, "label"))
        )
        if regression.stages[-1].summary.totalIterations >= max_steps:
            raise ArithmeticError(f"no convergence within {max_steps} steps")

        # Save each version to its own directory, and register it only once it is fully written.
        path = f"{warehouse.root}/model_versions/{self.name}-{uuid.uuid4().hex}"
        Model(effects, regression).save(path)
        row_count = lit(metrics["rows"]).cast("bigint")
        entry = alias_columns(
            model=lit(self.name), path=lit(path), training_cycles=row_count
        )
        warehouse.open(MODELS).upsert(warehouse.spark.range(1).select(entry))
        # Unlike the fitted regression, a reloaded copy holds no session and can be sent to executors.
        return Model(effects, PipelineModel.load(f"{path}/regression"))

    def _fit_effects(
        self, training: DataFrame, mean: float, rows: int
    ) -> tuple[dict[str, Lookup], DataFrame]:
        """Target encode each categorical feature on the residuals of the previous ones.

        The encoding is leave-one-out: each row is excluded from its category's sum and from the
        global mean. Otherwise target leakage would make the regression overweight the effects.
        """
        effects, residual = {}, col("unexplained")
        training = training.withColumn("unexplained", col("label") - mean)
        loo_count = col("_cycles") - 1
        loo_sum = col("_excess") - residual + loo_count * residual / max(rows - 1, 1)
        loo_effect = F.round(loo_sum / (loo_count + self.prior_cycles), 9)
        for feature in CATEGORICAL_FEATURES:
            by_category = training.groupBy(_code(feature).alias("_code"))
            sums = by_category.agg(
                *alias_columns(_excess=F.sum(residual), _cycles=count("*"))
            )
            effects[feature] = Lookup(sums, ["_code"])
            updates = {
                f"{feature}_effect": loo_effect,
                "unexplained": residual - loo_effect,
            }
            training = _join_effect_sums(
                training, feature, effects[feature]
            ).withColumns(updates)
            training = training.drop("_excess", "_cycles")
        return effects, training

    def load(self, warehouse: Warehouse) -> Model | None:
        """Load the latest model saved in the warehouse, or return None if there is none."""
        entry = warehouse.open(MODELS).read().where(col("model") == self.name).first()
        return Model.load(warehouse.spark, entry.path) if entry else None

    def score(self, model: Model | None, features: DataFrame) -> DataFrame:
        """Add a prediction column named after the predictor. It is null if ``model`` is None."""
        if model is None:
            return features.withColumn(self.name, lit(None).cast("double"))
        encoded = features
        effect = col("_excess") / (col("_cycles") + self.prior_cycles)
        for feature, effects in model.effects.items():
            encoded = _join_effect_sums(encoded, feature, effects).withColumn(
                f"{feature}_effect", effect
            )
            encoded = encoded.drop("_excess", "_cycles")
        scored = model.regression.transform(encoded)
        return scored.select(*features.columns, self.output().alias(self.name))

    def backtest(
        self,
        features: DataFrame,
        warehouse: Warehouse,
        start: dt.date,
        max_steps: int = MAX_ITERATIONS,
    ) -> DataFrame:
        """Fit on the cycles before ``start`` and score the remaining holdout cycles."""
        is_training = col("process_date") < start
        model = self.fit(features.where(is_training), warehouse, max_steps)
        return self.score(model, features.where(~is_training))


# Effects on duration are multiplicative, so fit in log space. Exponentiating gives a geometric mean.
CYCLE_TIME = Predictor(
    "predicted_seconds",
    label=lambda: log("total_seconds"),
    estimator=lambda **params: LinearRegression(solver="l-bfgs", **params),
    prior_cycles=1.0,
    output=lambda: exp("prediction"),
)

INCOMPLETE_RISK = Predictor(
    "risk",
    label=lambda: (~is_finished()).cast("double"),
    estimator=lambda **params: LogisticRegression(family="binomial", **params),
    prior_cycles=100.0,
    output=lambda: vector_to_array(col("probability"))[1],
)


def predict_cycle_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: dt.date = defaults.HOLDOUT_START,
    max_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train on valid cycles before ``start`` and predict durations for those on or after it."""
    features = with_scan_features(read_cycles(spark, data_dir))
    valid_cycles = features.where(is_finished() & has_plausible_duration())
    scored = CYCLE_TIME.backtest(
        valid_cycles, Warehouse(spark, output_dir), start, max_steps
    )
    return scored.select(
        "line_id", "timestamp_conveyor", "total_seconds", CYCLE_TIME.name
    )


def predict_incomplete_cycles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: dt.date = defaults.HOLDOUT_START,
    max_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train on the cycles before ``start`` and score the risk that later ones never finish."""
    features = with_scan_features(read_cycles(spark, data_dir)).withColumns(
        quality_flags()
    )
    scored = INCOMPLETE_RISK.backtest(
        features, Warehouse(spark, output_dir), start, max_steps
    )
    return scored.select(
        "line_id", "timestamp_conveyor", "is_incomplete", INCOMPLETE_RISK.name
    )
