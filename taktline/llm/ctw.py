"""Score texts by context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision has a context tree over the
preceding bytes, and each node has a Krichevsky-Trofimov estimate from its counts of zeros and ones.
A node's weighted probability is half its own estimate plus half the product of its children's,
which mixes all depths by how well they fit the training texts. These probabilities depend only on
the counts and not on input order, so the trees are built level by level as tables. A node has at
most 256 children, so no step has a hot key.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    getbit,
    greatest,
    inline,
    lit,
    log,
    log10,
    log1p,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from taktline.llm.batches import as_bytes
from taktline.llm.documents import identity, text_or_empty
from taktline.llm.frequencies import Tokenizer, count_units, sum_over_units
from taktline.workspace import materialize_as_table, release_shuffles

CONTEXT_BYTES = 4

# UTF-8 never uses this byte. It marks the end of each text and pads the context before its start.
BOUNDARY = b"\xff"


def score_with_context_tree(
    docs: DataFrame, train: Column, depth: int = CONTEXT_BYTES
) -> DataFrame:
    """Return the log10 probability ``score`` and ``bits_per_byte`` for each ``doc``.

    The model is trained on the rows where ``train`` is true, including duplicates, and is not
    updated during scoring. Its input is the UTF-8 bytes with A-Z lower-cased plus an end marker,
    which counts toward ``n_bytes``; a null or empty text consists of only that marker. Without
    training data, each byte costs eight bits.
    Texts are never truncated, and an empty input returns no rows.
    """
    if not 0 <= depth <= 6:
        raise ValueError("the context must be between 0 and 6 bytes")
    texts = _prepare_texts(docs, train)
    tokenizer = Tokenizer("long", partial(_extract_byte_ngrams, depth=depth))
    ngram_scores = _score_ngrams(count_units(texts, tokenizer), depth).withColumn(
        "n_bytes", lit(1)
    )
    doc_scores = sum_over_units(texts, tokenizer, ngram_scores)
    bits_per_byte = (-col("score") * math.log2(10) / col("n_bytes")).alias(
        "bits_per_byte"
    )
    return doc_scores.select("doc", "score", col("n_bytes").cast("long"), bits_per_byte)


def score_with_unigrams(docs: DataFrame, train: Column) -> DataFrame:
    """Score texts with add-one smoothed unigrams, as a baseline for ``score_with_context_tree``.

    Tokens are words with A-Z lower-cased, followed by an end token. For each ``doc``, return the
    token count, the number seen in training, the total training token count and ``base_score``.
    """
    texts = _prepare_texts(docs, train)
    tokenizer = Tokenizer("string", _tokenize_words)
    counts = count_units(texts, tokenizer)
    n_train = col("n_train")
    total, vocab_size = counts.agg(
        zeroifnull(F.sum(n_train)), count_if(n_train > 0)
    ).first()
    token_scores = counts.select(
        "unit",
        "n",
        lit(1).alias("n_tokens"),
        (n_train > 0).cast("int").alias("n_known"),
        log10((n_train + 1) / (total + vocab_size + 1)).alias("base_score"),
    )
    return sum_over_units(texts, tokenizer, token_scores).select(
        "doc",
        col("n_tokens").cast("long"),
        col("n_known").cast("long"),
        lit(total).cast("long").alias("train_tokens"),
        "base_score",
    )


def _prepare_texts(docs: DataFrame, train: Column) -> DataFrame:
    return docs.select(
        identity(), text_or_empty(), coalesce(train, lit(False)).alias("train")
    )


def _tokenize_words(texts: pa.Array) -> pa.ListArray:
    """Split texts into words. An appended space produces an empty end-of-text token."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(pc.ascii_lower(texts), space, empty)
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _extract_byte_ngrams(texts: pa.Array, depth: int) -> pa.ListArray:
    """Pack each byte and its ``depth`` preceding bytes into one big-endian integer."""
    ngrams = [
        np.ndarray(
            len(text) + 1, ">i8", BOUNDARY * 7 + text.lower() + BOUNDARY, strides=1
        )
        for text in as_bytes(texts)
    ]
    values = np.concatenate(ngrams, dtype=np.int64)
    values &= 256 ** (depth + 1) - 1
    return pa.LargeListArray.from_arrays(np.cumsum([0, *map(len, ngrams)]), values)


def _score_ngrams(ngrams: DataFrame, depth: int) -> DataFrame:
    """Compute each n-gram's ``score``: the log10 probability of its last byte given its context.

    A ``node`` is a context followed by one byte that identifies the decision: a leading 1, then the
    bits decided so far. Dropping a node's oldest byte gives its parent.
    """
    decisions = ngrams.select("*", inline(array(*map(_bit_decision, range(8)))))
    ones = col("n_train") * col("bit")
    nodes = decisions.groupBy("node").agg(
        F.sum(col("n_train") - ones).alias("zeros"), F.sum(ones).alias("ones")
    )
    levels = [
        materialize_as_table(
            nodes.withColumns({"weighted": _log_kt(), "trust": lit(1.0)})
        )
    ]
    for context_bytes in range(depth, 0, -1):
        levels.insert(
            0, materialize_as_table(_build_parent_level(levels[0], context_bytes))
        )
    release_shuffles(ngrams.sparkSession)

    # Top-down pass: each node takes the fraction ``trust`` of the weight left by its ancestors.
    mixture = _accumulate_probabilities(
        levels[0].withColumns({"p0": lit(0), "p1": lit(0), "left": lit(1)})
    )
    for context_bytes, level in enumerate(levels[1:], start=1):
        children = level.withColumn("parent", _parent_node(context_bytes))
        mixture = _accumulate_probabilities(
            children.join(mixture.withColumnRenamed("node", "parent"), "parent")
        )
    probability = when(col("bit") == 1, col("p1")).otherwise(col("p0"))
    by_ngram = decisions.join(mixture, "node").groupBy("unit", "n")
    return by_ngram.agg(F.sum(log10(probability)).alias("score"))


def _bit_decision(bit: int) -> Column:
    byte = col("unit").bitwiseAND(255)
    node = col("unit") - byte + shiftright(byte + 256, bit + 1)
    return struct(node.alias("node"), getbit("unit", lit(bit)).alias("bit"))


def _parent_node(context_bytes: int) -> Column:
    return col("node").bitwiseAND(256**context_bytes - 1)


def _build_parent_level(nodes: DataFrame, context_bytes: int) -> DataFrame:
    """Aggregate nodes by parent. ``trust`` is a node's own share of ``exp(weighted)``."""
    sums = nodes.groupBy(_parent_node(context_bytes).alias("node")).agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("weighted").alias("split"),
    )
    log_own, log_split = col("own"), col("split")
    log_sum = greatest(log_own, log_split) + log1p(exp(-F.abs(log_own - log_split)))
    weights = {"weighted": log_sum - math.log(2), "trust": exp(log_own - log_sum)}
    return sums.withColumn("own", _log_kt()).withColumns(weights).drop("own", "split")


def _accumulate_probabilities(nodes: DataFrame) -> DataFrame:
    scale = col("left") * col("trust") / (col("zeros") + col("ones") + 1)
    return nodes.select(
        "node",
        (col("p0") + scale * (col("zeros") + 0.5)).alias("p0"),
        (col("p1") + scale * (col("ones") + 0.5)).alias("p1"),
        (col("left") * (1 - col("trust"))).alias("left"),
    )


def _log_kt() -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability of ``zeros`` and ``ones``."""
    zeros, ones = col("zeros"), col("ones")
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma using Stirling's series at ``x + 8``, accurate to nine decimals."""
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y)
    rising_factorial = math.prod(x + step for step in range(8))
    return (
        (y - 0.5) * log(y)
        - y
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )
