import math
import random
from collections import defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from taktline.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    compute_source_weights,
)
from taktline.llm.queries import read_table, temperature_mix
from tests.helpers import assert_same_rows, rows_of, table
from tests.llm.corpora import documents, edge_case_documents, split_words

SIZES = [1_000_000, 50_000, 50_000, 2_000]


def compute_weights(spark, config, sizes=SIZES):
    totals = table(spark, [(size,) for size in sizes], "pool_tokens bigint")
    return compute_source_weights(totals, config).toPandas()


def normalized_entropy(weights):
    return -(weights * np.log(weights)).sum() / math.log(len(weights))


def test_exponent_achieves_target_entropy(spark):
    actual = compute_weights(spark, MixConfig(target_entropy=0.8, max_epochs=1_000))
    scaled = actual.pool_tokens**actual.exponent
    assert np.allclose(actual.weight, scaled / scaled.sum())
    assert normalized_entropy(actual.weight) == pytest.approx(0.8, abs=1e-5)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    actual = compute_weights(spark, MixConfig(target_entropy=0.99, max_epochs=5))
    assert (actual.quota / actual.pool_tokens).max() == pytest.approx(5, abs=1e-3)
    assert normalized_entropy(
        actual.weight
    ) < 0.9 and actual.quota.sum() == pytest.approx(sum(SIZES), abs=4)


@pytest.mark.parametrize("sizes", [[700], [700, 700, 710]])
def test_balanced_sources_are_not_resampled(spark, sizes):
    assert compute_weights(spark, MixConfig(), sizes).quota.tolist() == sizes


def test_samples_fill_quotas_in_epoch_order_regardless_of_partitioning(spark):
    rng = random.Random(1)
    config = MixConfig(target_entropy=0.9, block_tokens=100)
    sources = ["web"] * 600 + ["books"] * 90 + [None] * 50
    docs = documents(
        spark, [(n, "w " * rng.randint(1, 20), s) for n, s in enumerate(sources)]
    )
    plan = plan_mix(docs, config).toArrow()
    assert_same_rows(plan, plan_mix(docs.union(docs).repartition(7), config).toArrow())

    for source, samples in plan.flatten().to_pandas().fillna("").groupby("source"):
        samples = samples.sort_values("position")
        quota = samples.quota.max()
        sample_counts = samples["doc.doc_id"].value_counts()
        assert quota - 20 < samples.n_tokens.sum() <= quota
        assert np.allclose(
            samples.position * quota, samples.n_tokens.cumsum() - samples.n_tokens / 2
        )
        assert (
            sample_counts.max() - sample_counts.min() <= 1
            and samples.epoch.is_monotonic_increasing
        )
        assert (sample_counts.max() == 1) == (source == "web")
        block_orders = [
            tuple(epoch.block.drop_duplicates())
            for _, epoch in samples.groupby("epoch")
        ]
        assert len(set(block_orders)) == len(block_orders)


def spark_hash(*values):
    """Reproduce Spark's ``xxhash64`` for strings and NumPy integers (hashed as raw bytes)."""
    digest = 42
    for value in values:
        content = value.encode() if isinstance(value, str) else value.tobytes()
        digest = xxh64_intdigest(content, digest)
    return np.uint64(digest).view(np.int64)


def reference_mixing_plan(docs, config):
    """Return the sampling exponent and a (doc_id, epoch, position) tuple for each sample."""
    pools = defaultdict(list)
    seed = np.int32(config.seed)
    for doc in docs:
        key = np.int64(doc.doc_id), spark_hash(doc.text)
        pools[doc.source, doc.lang].append((key, len(split_words(doc.text))))
    sizes = np.array(
        [sum(tokens for _, tokens in members) for members in pools.values()]
    )

    low, high = 0.0, 1.0
    for _ in range(20):
        weights = sizes ** (mid := (low + high) / 2) / (sizes**mid).sum()
        within_limits = (weights * sizes.sum() / sizes).max() <= config.max_epochs
        within_limits &= normalized_entropy(weights) <= config.target_entropy
        low, high = (low, mid) if within_limits else (mid, high)

    samples = []
    for (pool, members), size in zip(pools.items(), sizes):
        quota = math.floor(size**high * sizes.sum() / (sizes**high).sum())
        used_tokens = 0
        for epoch in map(np.int32, range(math.ceil(quota / size))):

            def shuffle_key(member):
                block = spark_hash(*member[0], seed) % math.ceil(
                    size / config.block_tokens
                )
                return spark_hash(*pool, block, epoch, seed), spark_hash(
                    *member[0], epoch, seed
                )

            for (doc_id, _), tokens in sorted(members, key=shuffle_key):
                if (used_tokens := used_tokens + tokens) <= quota:
                    samples.append(
                        (int(doc_id), int(epoch), (used_tokens - tokens / 2) / quota)
                    )
    return high, samples


@pytest.mark.parametrize("block_tokens", [MixConfig().block_tokens, 1000])
def test_mixing_plan_matches_reference_on_sample_data(spark, data, block_tokens):
    docs = read_table(spark, data["medium"])
    config = MixConfig(block_tokens=block_tokens, pooled_by=("source", "lang"))
    plan = temperature_mix(spark, data["medium"])
    if block_tokens != MixConfig().block_tokens:
        plan = plan_mix(docs, config).select("doc.doc_id", "*")
    exponent, samples = reference_mixing_plan(docs.collect(), config)
    assert plan.first().exponent == exponent < 0.9 and any(
        epoch for _, epoch, _ in samples
    )
    assert_same_rows(plan.select("doc_id", "epoch", "position"), samples)


def test_mix_returns_distinct_non_blank_documents(spark):
    docs = documents(spark, edge_case_documents(0))
    mixed = mix_documents(docs)
    assert mixed.columns == [*docs.columns, "mix_epoch", "position"]
    expected = docs.where(r"text rlike '\\S'").distinct()
    assert rows_of(mixed.drop("mix_epoch", "position")) == rows_of(expected)


def test_rejects_budget_ratio_above_max_epochs(spark):
    with pytest.raises(ValueError, match="budget"):
        plan_mix(documents(spark, []), MixConfig(budget_ratio=5, max_epochs=4))
