"""Temperature-based sampling of data sources, using only built-in Spark functions.

A source's weight is its token share raised to an exponent: 1 preserves the original distribution,
and 0 weights all sources equally. Lowering the exponent increases both the entropy of the weights
and the upsampling of small sources, so a single bisection search finds where either hits its limit.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from taktline.llm.documents import WORD_PATTERN, fetch_rows, identity, text_or_empty
from taktline.operators.lookup import Lookup
from taktline.workspace import materialize

_BISECTIONS_PER_PASS = 5
_PASSES = 4
_BUCKET_BITS = 12
_ROUNDING_TOLERANCE = 1e-12


class MixConfig(NamedTuple):
    """Configuration for a data mix.

    Weights are flattened until their entropy reaches ``target_entropy`` times its maximum, as long
    as no source is repeated more than ``max_epochs`` times. The mix contains at most
    ``budget_ratio`` times the corpus's tokens, sampled in blocks of about ``block_tokens``.
    Documents are grouped into sources by the ``pooled_by`` columns.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    budget_ratio: float = 1.0
    block_tokens: int = 65_536
    seed: int = 0
    pooled_by: tuple[str, ...] = ("source",)


def plan_mix(
    docs: DataFrame, config: MixConfig = MixConfig(), token_count: Column | None = None
) -> DataFrame:
    """Build a sampling plan with one row for each time a ``doc`` is sampled.

    Each source gets a ``quota`` of the token budget proportional to its ``weight``. Every ``epoch``
    reshuffles the source's blocks, and the last stops before the first document that would exceed
    the quota. ``position``, from 0 to 1, is a sample's relative offset within the quota, so sorting
    by it interleaves the sources proportionally. The plan is deterministic for a given seed,
    regardless of partitioning: ties are broken by lowest block, then by lowest id.

    ``token_count`` is a text's length and defaults to its word count. Texts without tokens,
    including nulls, are never sampled. A null source is treated as a separate source, and duplicate
    rows count once. Texts are never split or truncated, and empty input produces no rows.
    """
    if not 0 < config.budget_ratio <= config.max_epochs:
        raise ValueError("the budget must be positive and within the limit on epochs")
    token_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN))
        if token_count is None
        else token_count
    )
    doc_sizes = docs.select(
        identity(), struct(*config.pooled_by), token_count.cast("long")
    )
    # Filter after the checkpoint, or predicate pushdown would evaluate each token count twice.
    doc_sizes = materialize(doc_sizes.toDF("doc", "pool", "n_tokens").distinct()).where(
        "n_tokens > 0"
    )
    source_totals = materialize(
        doc_sizes.groupBy("pool").agg(F.sum("n_tokens").alias("pool_tokens"))
    )
    weight_lookup = Lookup(compute_source_weights(source_totals, config), ["pool"])

    num_blocks = ceil(col("pool_tokens") / config.block_tokens)
    block_id = pmod(xxhash64("doc", lit(config.seed)), num_blocks)
    doc_blocks = weight_lookup.join(doc_sizes).withColumn("block", block_id)
    samples = doc_blocks.join(
        _permute_blocks(doc_blocks, config.seed), ["pool", "block"]
    )

    sort_key = xxhash64("doc", "epoch", lit(config.seed))
    block_window = Window.partitionBy("pool", "block", "epoch").orderBy(sort_key, "doc")
    samples = samples.withColumn(
        "reached", col("before") + F.sum("n_tokens").over(block_window)
    )
    position = (col("reached") - col("n_tokens") / 2) / col("quota")
    return samples.where(col("reached") <= col("quota")).select(
        "doc",
        "pool.*",
        "n_tokens",
        "epoch",
        "block",
        position.alias("position"),
        "weight",
        "quota",
        "exponent",
    )


def mix_documents(
    docs: DataFrame, config: MixConfig = MixConfig(), token_count: Column | None = None
) -> DataFrame:
    """Return the document row for each sample in ``plan_mix``, with its ``epoch`` and ``position``.

    If either name collides with an existing column, the new column is prefixed with ``mix_``.
    """
    sample_metadata = struct(*config.pooled_by, "epoch", "position").alias("draw")
    samples = fetch_rows(
        docs, plan_mix(docs, config, token_count).select("doc", sample_metadata)
    )
    row = col("row")
    existing_names = {name.lower() for name in docs.columns}

    def make_unique_name(name: str) -> str:
        return make_unique_name(f"mix_{name}") if name in existing_names else name

    for name in (*config.pooled_by, "epoch", "position"):
        row = row.withField(
            name if name in config.pooled_by else make_unique_name(name),
            col("draw")[name],
        )
    return samples.select(row.alias("row")).select("row.*")


def compute_source_weights(source_totals: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``quota`` columns to per-source ``pool_tokens`` totals."""
    fit = _bisect_exponent(source_totals, config)
    raw_weight = F.pow("pool_tokens", fit.exponent)
    quota = floor(raw_weight * (config.budget_ratio * fit.tokens / fit.scale))
    max_quota = floor(col("pool_tokens") * config.max_epochs)
    weight_cols = {"exponent": lit(fit.exponent), "weight": raw_weight / fit.scale}
    return source_totals.withColumns({**weight_cols, "quota": least(quota, max_quota)})


def _bisect_exponent(source_totals: DataFrame, config: MixConfig) -> Row:
    """Find the smallest exponent, capped at 1, that satisfies the entropy and epoch limits.

    There may be millions of sources, so they are not collected to the driver. Each pass evaluates
    every midpoint that the next few bisection steps could need.
    """
    source_tokens = col("pool_tokens")
    exponent = col("exponent")
    raw_weight = F.pow(source_tokens, exponent)
    metrics = {
        "scale": F.sum(raw_weight),
        "tokens": F.sum(source_tokens),
        "sources": count("*"),
        "entropy": log(F.sum(raw_weight))
        - exponent * F.sum(raw_weight * log(source_tokens)) / F.sum(raw_weight),
        "epochs": config.budget_ratio
        * F.sum(source_tokens)
        * F.max(raw_weight / source_tokens)
        / F.sum(raw_weight),
    }

    def is_within_limits(result: Row) -> bool:
        entropy_limit = (
            config.target_entropy * math.log(result.sources) + _ROUNDING_TOLERANCE
        )
        return (
            result.entropy <= entropy_limit
            and result.epochs <= config.max_epochs + _ROUNDING_TOLERANCE
        )

    low, high, num_steps = 0.0, 1.0, 2**_BISECTIONS_PER_PASS
    for _ in range(_PASSES):
        candidates = [
            low + (high - low) * step / num_steps for step in range(num_steps + 1)
        ]
        by_exponent = source_totals.withColumn(
            "exponent", explode(lit(candidates))
        ).groupBy("exponent")
        results = sorted(
            by_exponent.agg(*(m.alias(name) for name, m in metrics.items())).collect()
        )
        if not results:
            return Row(exponent=1.0, scale=1.0, tokens=0)
        step = next(
            (step for step, result in enumerate(results) if is_within_limits(result)),
            None,
        )
        if not step:
            return results[-1 if step is None else 0]
        low, high = candidates[step - 1], candidates[step]
    return results[step]


def _permute_blocks(doc_blocks: DataFrame, seed: int) -> DataFrame:
    """Permute each source's blocks per ``epoch`` and return those that start within the quota.

    ``before`` is the number of tokens sampled from the source ahead of the block. The running sum
    is computed within sort-key buckets and then over the bucket totals, so no task has to sort an
    entire source.
    """
    source_cols = ["pool", "pool_tokens", "quota"]
    blocks = doc_blocks.groupBy(*source_cols, "block").agg(
        F.sum("n_tokens").alias("tokens")
    )
    epochs = sequence(
        lit(0), expr("greatest(quota - 1, 0) div pool_tokens").cast("int")
    )
    sort_key = xxhash64("pool", "block", "epoch", lit(seed))
    blocks = blocks.withColumn("epoch", explode(epochs)).withColumn("order", sort_key)
    blocks = materialize(
        blocks.withColumn("bucket", shiftright("order", 64 - _BUCKET_BITS))
    )

    def sum_preceding_tokens(partition_cols: list[str], *order_cols: str) -> Column:
        return F.sum("tokens").over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        ) - col("tokens")

    bucket_keys = ["pool", "epoch", "bucket"]
    buckets = blocks.groupBy(bucket_keys).agg(F.sum("tokens").alias("tokens"))
    buckets = buckets.select(
        *bucket_keys, sum_preceding_tokens(bucket_keys[:2], "bucket").alias("offset")
    )
    offset_in_epoch = col("offset") + sum_preceding_tokens(
        bucket_keys, "order", "block"
    )
    token_offset = col("epoch") * col("pool_tokens") + offset_in_epoch
    block_offsets = blocks.join(buckets, bucket_keys).withColumn("before", token_offset)
    return block_offsets.where("before < quota").select(
        "pool", "block", "epoch", "before"
    )
