import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from taktline.llm import frequencies
from taktline.llm.ctw import CONTEXT_BYTES, score_with_context_tree
from taktline.llm.queries import code_lengths
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, edge_case_documents, random_text, split_words


class SequentialModel:
    """Reference context-tree weighting (CTW) model: one update per bit, one log ratio per node."""

    def __init__(self):
        self.counts = defaultdict(lambda: [0, 0])
        self.log_ratios = defaultdict(float)

    def read(self, text, learn):
        data = b"\xff" * CONTEXT_BYTES + (text or "").encode().lower() + b"\xff"
        return sum(
            math.log10(
                self._decide(
                    data[offset - CONTEXT_BYTES : offset], bits[:n], int(bits[n]), learn
                )
            )
            for offset in range(CONTEXT_BYTES, len(data))
            for bits in [f"{data[offset]:08b}"]
            for n in range(8)
        )

    def _decide(self, context, prefix, bit, learn):
        weighted_prob = None
        for context_start in range(CONTEXT_BYTES + 1):
            node = (context[context_start:], prefix)
            kt_prob = (self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1)
            child_prob = weighted_prob or kt_prob
            weight = (1 + math.tanh(self.log_ratios[node] / 2)) / 2
            weighted_prob = weight * kt_prob + (1 - weight) * child_prob
            if learn:
                self.counts[node][bit] += 1
                self.log_ratios[node] += math.log(kt_prob / child_prob)
        return weighted_prob


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def test_scores_match_sequential_reference_models(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(frequencies, "FREQUENT_UNITS_BYTES", 3_000)
    rng = random.Random(1)
    texts = [
        (n, f" {random_text(rng, rng.randrange(60)).title()}\n") for n in range(40)
    ] + edge_case_documents(40)
    training_texts = [text for doc_id, text in texts if not is_held_out(doc_id)]
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_words(text, lower=True), None]
    )
    total_tokens = counts.total()
    model = SequentialModel()
    for text in training_texts:
        model.read(text, learn=True)

    def compute_expected_row(doc_id, text):
        token_counts = [
            counts[token] for token in [*split_words(text, lower=True), None]
        ]
        unigram_log_prob = sum(
            math.log10((count + 1) / (total_tokens + len(counts) + 1))
            for count in token_counts
        )
        in_vocab_count = sum(map(bool, token_counts))
        return (
            doc_id,
            is_held_out(doc_id),
            len(token_counts),
            in_vocab_count,
            total_tokens,
            unigram_log_prob,
            model.read(text, False),
        )

    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = code_lengths(spark, str(tmp_path)).drop("n_bytes", "bits_per_byte")
    assert_same_rows(
        actual, [compute_expected_row(*row) for row in texts], tolerance=1e-7
    )


def test_held_out_text_compresses_better_than_shuffled_text(spark):
    rng = random.Random(2)
    held_out_text = random_text(rng, 300)
    texts = [
        held_out_text,
        "".join(rng.sample(held_out_text, len(held_out_text))),
        random_text(rng, 20_000),
    ]
    scores = score_with_context_tree(
        documents(spark, enumerate(texts)), col("doc_id") > 1, depth=2
    )
    bits_per_byte = dict(scores.select("doc.doc_id", "bits_per_byte").collect())
    assert bits_per_byte[0] < 2.5 and bits_per_byte[1] > 2 * bits_per_byte[0]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores = score_with_context_tree(
        documents(spark, [(1, "né"), (2, None)]), lit(None), depth=0
    )
    actual = scores.orderBy("doc").select("n_bytes", "bits_per_byte").collect()
    assert list(map(tuple, actual)) == [(4, pytest.approx(8)), (1, pytest.approx(8))]
