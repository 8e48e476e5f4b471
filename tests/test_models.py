"""Test deterministic models against brute-force results and the rest on holdout cycles."""

import datetime as dt
import statistics
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pytest

from taktline.defaults import HOLDOUT_START
from taktline.models.completion import completion_probability
from taktline.models.forecast import forecast_line_output
from taktline.models.limits import ITERATIONS_PER_JOB, compute_control_limits
from taktline.models.prediction import (
    predict_cycle_time,
    predict_incomplete_cycles,
)
from taktline.models.profiles import (
    PHASE_DURATION_COLUMNS,
    cluster_cycle_profiles,
    score_cycle_anomalies,
)
from taktline.plain_sql import list_statement_names
from taktline.plans.cycles import WORK_MILESTONES
from taktline.registry import available_queries
from tests.helpers import assert_same_rows, run_reference_query_as_pandas, table
from tests.plants import Plant, at, seconds

MODELS = {
    name: query
    for name, query in available_queries().items()
    if "models" in query.__module__ and name not in list_statement_names()
}


def regular_cycles(data_dir):
    cycles = run_reference_query_as_pandas("cycles", data_dir).dropna(
        subset="process_end"
    )
    return cycles[cycles.total_seconds.between(1, 1800)]


def ordered_cycles(data_dir):
    cycles = run_reference_query_as_pandas("cycles", data_dir).dropna(
        subset=list(WORK_MILESTONES)
    )
    for duration_col, (start, end) in zip(
        PHASE_DURATION_COLUMNS, pairwise(WORK_MILESTONES)
    ):
        cycles[duration_col] = (
            (cycles[end] - cycles[start]).dt.total_seconds().astype(int)
        )
    return cycles[cycles[PHASE_DURATION_COLUMNS].min(axis=1) >= 0]


def trimmed_limits(product, durations):
    sample, iterations = list(map(Fraction, durations)), 0
    while True:
        mean, variance = statistics.mean(sample), statistics.pvariance(sample)
        inliers = [
            duration for duration in sample if (duration - mean) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(sample):
            stddev = float(variance) ** 0.5
            limits = (max(mean - 3 * stddev, 0.0), mean + 3 * stddev)
            return (
                product,
                len(durations),
                len(sample),
                iterations,
                float(mean),
                stddev,
                *limits,
            )
        sample, iterations = inliers, iterations + 1


@pytest.mark.parametrize("name", MODELS)
def test_empty_logs_return_no_rows(spark, data, name):
    assert MODELS[name](spark, data["empty"]).collect() == []


def test_outlier_trimming_runs_to_convergence_and_keeps_boundary_values(spark):
    durations = {
        "ladder": [1] * 40 + [5**power for power in range(1, 15)],
        "edge": [0] * 9 + [10],
    }
    rows = [
        (product, duration) for product in durations for duration in durations[product]
    ]
    ladder, edge = (trimmed_limits(*item) for item in durations.items())
    assert ladder[3] > 2 * ITERATIONS_PER_JOB and edge[2:] == (10, 0, 1, 3, 0, 10)
    cycles = table(spark, rows, "product_code string, total_seconds bigint")
    assert_same_rows(compute_control_limits(cycles), [ladder, edge])


def test_completion_probability_is_zero_when_end_state_is_unreachable(spark, tmp_path):
    plant = Plant()
    plant.cycle(at("08:00"), gaps=(30,))
    plant.reading(at("08:05"), 1)
    result = completion_probability(spark, plant.write(tmp_path)).collect()
    assert sorted(result) == [
        (1, "start_phase_1", 2, 0.0),
        (1, "start_phase_2", 1, 0.0),
    ]


def test_anomaly_scoring_requires_ten_cycles_and_handles_zero_variance(spark, tmp_path):
    plant = Plant()
    for line, history_size in ((1, 10), (2, 9)):
        for i in range(history_size):
            plant.cycle(at("08:00") + seconds(600 * i), line=line)
        plant.cycle(at("2024-03-11 08:00"), gaps=(60, 21, 60, 5), line=line)
    result = score_cycle_anomalies(spark, plant.write(tmp_path))
    assert_same_rows(
        result, [(1, at("2024-03-11 08:00"), 10, np.log(2) ** 2 / 0.001, True)]
    )


@pytest.mark.parametrize("distinct", [1, 4])
def test_rare_profiles_form_separate_clusters(spark, tmp_path, distinct):
    plant = Plant()
    for i in range(300):
        flip_seconds = (10, 11, 12, 300)[i if i < distinct else 0]
        plant.cycle(at("00:00") + seconds(600 * i), gaps=(60, flip_seconds, 60, 5))
    result = cluster_cycle_profiles(spark, plant.write(tmp_path))
    pairs = result.select("cluster_id", "flip_seconds").distinct().collect()
    assert sorted(row.cluster_id for row in pairs) == list(range(distinct))


def test_risk_ranks_incomplete_cycles_higher(spark, data):
    result = predict_incomplete_cycles(spark, data["medium"]).toPandas()
    ranks = result.risk.rank()[result.is_incomplete == 1]
    roc_auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(result) - len(ranks))
    assert roc_auc >= 0.65
    assert result.risk.between(0, 1).all()
    assert result.risk.mean() == pytest.approx(result.is_incomplete.mean(), abs=0.04)


@pytest.mark.parametrize("history", [0, 1])
@pytest.mark.parametrize("predict", [predict_cycle_time, predict_incomplete_cycles])
def test_predictions_with_zero_or_one_training_cycle(spark, tmp_path, predict, history):
    plant = Plant()
    if history:
        plant.cycle(at("08:00"))
    plant.cycle(at("2024-03-11 08:00"), labels=(None, "unseen", None), line=7)
    (row,) = predict(spark, plant.write(tmp_path)).collect()
    training_target = 135 if predict is predict_cycle_time else 0
    assert row[-1] == (pytest.approx(training_target) if history else None)


def test_known_codes_have_separate_effects_and_unseen_codes_use_average(
    spark, tmp_path
):
    plant = Plant()
    durations = {"fast": 100, "slow": 400, "new": 1, "newer": 1}
    for i in range(40):
        product = ("fast", "slow")[i % 2]
        phase_durations = (durations[product] - 3, 1, 1, 1)
        plant.cycle(at("06:00") + seconds(600 * i), phase_durations, (product, "A", ""))
    for i, product in enumerate(durations):
        plant.cycle(at(f"2024-03-11 08:{i}0"), labels=(product, "A", ""))
    rows = (
        predict_cycle_time(spark, plant.write(tmp_path))
        .orderBy("timestamp_conveyor")
        .collect()
    )
    assert [row.predicted_seconds for row in rows] == pytest.approx(
        [100, 400, 200, 200], rel=0.05
    )
    assert rows[2].predicted_seconds == rows[3].predicted_seconds


@pytest.mark.parametrize(
    "fit", [predict_cycle_time, predict_incomplete_cycles, cluster_cycle_profiles]
)
def test_fit_raises_when_not_converged(spark, data, fit):
    with pytest.raises(ArithmeticError, match="no convergence"):
        fit(spark, data["awkward"], max_steps=1)


def test_forecast_does_not_leak_holdout_data(spark, tmp_path):
    plant, forecasts = Plant(), []
    plant.cycle(at("2024-03-05 08:00"))
    for folder in ("history", "with_future"):
        result = forecast_line_output(spark, plant.write(tmp_path / folder))
        forecasts.append(result.drop("actual_cycles").collect())
        for line in (1, 2):
            plant.cycle(at("2024-03-13 08:00"), line=line)
    assert_same_rows(*forecasts)
    assert sum(row.forecast_cycles for row in forecasts[0]) == pytest.approx(1)
