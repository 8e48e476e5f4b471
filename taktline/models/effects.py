"""Estimate the separate effects of operator speed and product difficulty on cycle time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from taktline.functions.columns import all_not_null, alias_columns
from taktline.operators.least_squares import conjugate_gradient
from taktline.plans.cycles import has_plausible_duration, is_finished, read_cycles
from taktline.workspace import materialize_with_metrics

# Each effect is shrunk as if its factor level had this many additional average cycles.
RIDGE_PENALTY = 10.0

FACTOR_KEYS = ["factor", "factor_code"]


def fit_effects(cycles: DataFrame, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Fit ``total_seconds = mean + operator effect + product effect`` by ridge regression.

    The normal equations need only a count and a sum for each observed operator-product pair.
    """
    count, seconds = col("cycles"), col("seconds")
    pair_stats, metrics = materialize_with_metrics(
        cycles.groupBy("operator_code", "product_code").agg(
            *alias_columns(cycles=F.count("*"), seconds=F.sum("total_seconds"))
        ),
        mean=F.sum(seconds) / F.sum(count),
    )
    operator_cols = _factor_level_columns("operator")
    product_cols = _factor_level_columns("product")
    symmetric_entries = array(
        struct(*operator_cols, struct(*product_cols).alias("row")),
        struct(*product_cols, struct(*operator_cols).alias("row")),
    )
    off_diagonal = pair_stats.select(
        inline(symmetric_entries), count, seconds, count.alias("weight")
    )
    levels = off_diagonal.groupBy(FACTOR_KEYS).agg(
        *alias_columns(
            cycles=F.sum(count),
            diagonal=F.sum(count) + penalty,
            target=F.sum(seconds) - F.sum(count) * lit(metrics["mean"]).cast("double"),
        )
    )
    adjusted = (col("solution") + metrics["mean"]).alias("adjusted_seconds")
    return conjugate_gradient(levels, off_diagonal, FACTOR_KEYS).select(
        *FACTOR_KEYS, count, adjusted
    )


def _factor_level_columns(factor: str) -> list[Column]:
    return alias_columns(factor=lit(factor), factor_code=col(f"{factor}_code"))


def operator_product_effects(
    spark: SparkSession, data_dir: str, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Return the cycle time of each operator and each product, adjusted for the other factor.

    Operators handle different product mixes, so the raw means are confounded. ``penalty`` shrinks
    factor levels with few cycles toward the plant-wide mean.
    """
    is_valid = (
        is_finished()
        & has_plausible_duration()
        & all_not_null("operator_code", "product_code")
    )
    return fit_effects(read_cycles(spark, data_dir).where(is_valid), penalty)
