"""Estimate completion probability from each machine state with an absorbing Markov chain per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    lit,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from taktline.functions.columns import alias_columns
from taktline.functions.status import PHASE_LABELS, STATE_LABELS, state_label
from taktline.plans.correlation import read_facts
from taktline.plans.paths import build_state_paths

# Success is the state of the final phase. Failure is encoded as the first unused state digit.
SUCCESS_STATE = STATE_LABELS.index(PHASE_LABELS[-1])
FAILURE_STATE = len(STATE_LABELS)


def count_transitions(facts: DataFrame) -> DataFrame:
    """Count state transitions per line, encoding each ``step`` as its source and target digits.

    Each path is truncated at its first success, or otherwise ends with a transition to failure.
    """
    paths = build_state_paths(facts, col("state"))
    terminated_path = concat("path", lit(str(FAILURE_STATE)))
    truncated_path = regexp_replace(
        terminated_path, f"{SUCCESS_STATE}.*", str(SUCCESS_STATE)
    )
    transitions = explode(regexp_extract_all(truncated_path, lit("(?=(..))"))).alias(
        "step"
    )
    return paths.select("line_id", transitions).groupBy("line_id", "step").count()


def solve_completion_probabilities(transition_counts: DataFrame) -> DataFrame:
    """Compute exact absorption probabilities from each line's small transition count matrix.

    Transient states are eliminated one at a time by redistributing their incoming weight over their
    outgoing transitions, until only transitions to success and failure remain.
    """
    states = sequence(lit(0), lit(FAILURE_STATE))
    transient_states = lit(
        [digit for digit in range(FAILURE_STATE) if digit != SUCCESS_STATE]
    )

    def build_matrix_row(source: Column) -> Column:
        def get_transition_count(target: Column) -> Column:
            return zeroifnull(col("counts")[concat(source, target)]).cast("double")

        return transform(states, get_transition_count)

    def eliminate_state(matrix: Column, state: Column) -> Column:
        def mask_state(row: Column) -> Column:
            return transform(
                row, lambda weight, target: when(target == state, 0.0).otherwise(weight)
            )

        def redistribute_weight(row: Column) -> Column:
            scale = zeroifnull(
                try_divide(row[state], _sum_array(mask_state(matrix[state])))
            )
            return mask_state(zip_with(row, matrix[state], lambda x, y: x + scale * y))

        return transform(matrix, redistribute_weight)

    state, outcome = col("state"), col("outcome")
    reduced_matrix = aggregate(transient_states, col("matrix"), eliminate_state)
    return (
        transition_counts.groupBy("line_id")
        .agg(map_from_entries(collect_list(struct("step", "count"))).alias("counts"))
        .select("line_id", transform(states, build_matrix_row).alias("matrix"))
        .select("*", posexplode(reduced_matrix).alias("state", "outcome"))
        .select(
            "line_id",
            *alias_columns(
                current_label=state_label(state),
                visits=_sum_array(col("matrix")[state]).cast("bigint"),
                finish_probability=try_divide(
                    outcome[SUCCESS_STATE], _sum_array(outcome)
                ),
            ),
        )
        .where(col("visits") > 0)
    )


def _sum_array(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def completion_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's probability of completing a unit from each machine state.

    The probabilities are estimated from the line's observed state transitions and show where units
    get stuck.
    """
    return solve_completion_probabilities(
        count_transitions(read_facts(spark, data_dir))
    )
