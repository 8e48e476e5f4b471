import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from taktline.llm import negatives
from taktline.llm.negatives import mine_hard_negatives
from taktline.llm.queries import hard_negatives
from taktline.llm.strassen import inner_products
from tests.helpers import assert_same_rows, rows_of, run_reference_query
from tests.llm.embeddings import embeddings, invalid_rows


def brute_force_negatives(rows, anchor_stride):
    quantized = [
        (n, [math.floor(256 * x) for x in vector], label) for n, vector, label in rows
    ]
    for anchor, anchor_vector, anchor_label in quantized:
        scored = sorted(
            (
                -sum(a * b for a, b in zip(anchor_vector, vector)),
                n,
                label == anchor_label,
            )
            for n, vector, label in quantized
            if n != anchor and anchor % anchor_stride == 0
        )
        for pos_score, positive in [
            (-sort_key, n) for sort_key, n, same_label in scored if same_label
        ][:5]:
            candidates = [
                (-sort_key, n) for sort_key, n, same_label in scored if not same_label
            ]
            in_range = [
                (score, n)
                for score, n in candidates
                if 50 * pos_score <= 100 * score <= 95 * pos_score
            ]
            for rank, (score, negative) in enumerate(in_range[:3], start=1):
                yield anchor, positive, rank, negative, pos_score, score


@settings(deadline=None, max_examples=40)
@given(*[st.integers(1, 20)] * 3, st.integers(1, 4))
def test_strassen_matches_matmul_under_integer_overflow(
    n_rows, width, n_cols, leaf_size
):
    rng = np.random.default_rng(n_rows)
    left, right = (
        rng.integers(-(2**63), 2**63, (count, width)) for count in (n_rows, n_cols)
    )
    assert np.array_equal(inner_products(left, right, leaf_size), left @ right.T)


@pytest.mark.parametrize("width", [3, 70], ids=["many_ties", "wide"])
def test_triplets_match_brute_force(spark, monkeypatch, width):
    sizes = {
        "BLOCK_ANCHORS": 90,
        "PART_CANDIDATES": 120,
        "TILE_ANCHORS": 64,
        "TILE_CANDIDATES": 70,
    }
    for name, size in sizes.items():
        monkeypatch.setattr(negatives, name, size)
    rng = random.Random(width)
    rows = [
        (
            n,
            [rng.randint(-9, 9) / 512 for _ in range(width)],
            rng.choice((0, 0, 0, 1, 2, n)),
        )
        for n in range(-20, 320)
    ]
    actual = mine_hard_negatives(embeddings(spark, rows), col("vec_id") % 2 == 0)
    assert rows_of(actual) == rows_of(brute_force_negatives(rows, 2))


def test_hard_negatives_match_reference_query_on_sample_data(spark, data):
    actual = hard_negatives(spark, data["medium"]).toArrow()
    expected = run_reference_query("hard_negatives", data["medium"])
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0], 0),
        (1, [1.0], 0),
        (2, [0.0, 0.0], 0),
        (3, [-1.0, 0.0], 0),
        (4, [0.5, 1.0, 1.0], 1),
        (5, [], 1),
        (6, [-0.75, 0.0], 1),
        (10, [1.0, 0.0], 7),
    ]
    df = embeddings(
        spark, [*valid_rows, valid_rows[4], (7, [0.75], None), *invalid_rows(20, 10)]
    )
    is_anchor = col("vec_id") % 10 == 0
    expected = [(0, 1, 1, 4, 65536, 32768), (0, 2, 1, 5, 0, 0)]
    assert (
        rows_of(mine_hard_negatives(df, is_anchor))
        == expected
        == [*brute_force_negatives(valid_rows, 10)]
    )
    assert mine_hard_negatives(df.limit(0), is_anchor).isEmpty()


def test_scores_are_exact_beyond_double_precision_and_raise_on_int64_overflow(spark):
    rows = [
        (0, [2.0**22, 1 / 256], 0),
        (1, [2.0**22, 2 / 256], 0),
        (2, [2.0**21, 1 / 256], 1),
    ]
    actual = mine_hard_negatives(embeddings(spark, rows), col("vec_id") == 0)
    assert rows_of(actual) == [(0, 1, 1, 2, 2**60 + 2, 2**59 + 1)]
    with pytest.raises(PythonException, match="might not fit 64 bits"):
        mine_hard_negatives(embeddings(spark, [(0, [1e30], 0)]), lit(True)).collect()
