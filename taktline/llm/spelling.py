"""Group rare spelling variants under a more frequent word at edit distance 1.

Two words at edit distance 1 match before and after their first difference. For any range of
positions containing that difference, they therefore share the prefix and suffix around the range,
which form their blocking key (the ``frame`` column). The vocabulary is partitioned into one sorted
block per key, starting with the two halves of each word as ranges. Oversized blocks are split
recursively by halving their range, which avoids skew even if a third of all words share a stem.
Each block is then scanned as described in ``edit_scan``, and every matching pair is found in
exactly one block.
"""

from __future__ import annotations

import math
import string
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    isnotnull,
    lit,
    lower,
    octet_length,
    overlay,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    stack,
    struct,
    substring,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from taktline.functions.columns import alias_columns
from taktline.llm.documents import (
    span_gaps,
    identity,
    to_keyed_rows,
    let,
    rewrite_texts,
    text_or_empty,
)
from taktline.llm.edit_scan import SortedWordLists
from taktline.operators.lookup import Lookup
from taktline.workspace import materialize_as_table, materialize_with_metrics

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

# Candidate blocks with more words than this are split further.
LIST_WORDS = 4096

# Blocks are hash-partitioned into shards, with one shard per this many vocabulary words.
SHARD_WORDS = 10_000


def tokenize_words(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each run of letters, lowercasing only A-Z.

    Texts are never truncated. Null texts yield no tokens, and duplicate rows are each tokenized.
    """
    token = explode(regexp_extract_all(text_or_empty(), lit(pattern), 0)).alias("word")
    return docs.select("doc_id", token).withColumn("word", _lowercase_ascii("word"))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
) -> DataFrame:
    """Return the count ``n`` and canonical spelling of each ``word`` that meets both minimums.

    ``n_near`` counts the word's neighbours: words that differ by one inserted, deleted or
    substituted code point. The most frequent neighbour, with ties broken by code-point order, is
    its ``form`` if that neighbour's count ``form_n`` is at least ``dominance`` times ``n``;
    otherwise both are null. ``root`` is the end of the ``form`` chain and may be the word itself.

    Null words are dropped, other columns are ignored, and empty input returns no rows.
    """
    if dominance <= 1:
        raise ValueError("dominance must be above 1, or forms could lead in a circle")
    words = occurrences.select("word").where(F.length("word") >= max(min_length, 1))
    word_counts = words.groupBy("word").agg(count("*").alias("n"))
    vocabulary = materialize_as_table(word_counts.where(col("n") >= min_count))

    best = F.min(
        when(col("n_near") > 0, struct((-col("best_n")).alias("less"), "best"))
    )
    form = when(-col("best.less") >= dominance * col("n"), col("best"))
    forms = materialize_as_table(
        _find_neighbours(vocabulary)
        .unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(zeroifnull(F.sum("n_near")).alias("n_near"), best.alias("best"))
        .withColumns({"form": form["best"], "form_n": -form["less"]})
        .drop("best")
    )
    root = coalesce("root", "word").alias("root")
    with_roots = _resolve_roots(forms).join(forms, "left", skewed=False)
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def normalize_spelling(
    docs: DataFrame, groups: DataFrame, pattern: str = WORD_PATTERN
) -> DataFrame:
    """Return all rows, replacing each ``word`` listed in ``groups`` with its ``root``.

    All-caps and initial capitals are preserved for A-Z, and the rest of the text is unchanged.
    Frequency cannot distinguish a typo from a rare word, so pass only the groups to be merged.

    Texts are never truncated. Null and empty texts, duplicate rows and extra columns pass through,
    except ``n_chars``, which is updated to match the text. If a word has multiple roots, the
    minimum is used. Empty input returns no rows.
    """
    roots = (
        groups.where("word != root").groupBy("word").agg(F.min("root").alias("root"))
    )
    matches = posexplode(regexp_extract_all("text", lit(pattern), 0)).alias(
        "place", "run"
    )
    tokens = docs.select(identity(), text_or_empty()).select("doc", matches)
    variants = Lookup(roots, ["word"]).join(
        tokens.withColumn("word", _lowercase_ascii("run"))
    )

    # Texts are split into alternating separator and token segments, so tokens have odd indices.
    start = 2 * col("place") + 1
    edit = struct(
        *alias_columns(start=start, end=start + 1, word=_match_case("run", "root"))
    )
    edits = variants.groupBy("doc").agg(sort_array(collect_set(edit)).alias("spans"))

    def apply_edits(text: Column, spans: Column) -> Column:
        def join_segments(segments: Column) -> Column:
            def concat_gap_and_word(gap: Column, span: Column) -> Column:
                return concat_ws(
                    "", F.slice(segments, gap.start + 1, gap.size), span.word
                )

            return concat_ws(
                "",
                zip_with(span_gaps(spans, size(segments)), spans, concat_gap_and_word),
            )

        separators = split(text, pattern)
        words = regexp_extract_all(text, lit(pattern), 0)
        pairs = zip_with(
            separators, words, lambda separator, word: array(separator, word)
        )
        return let(flatten(pairs), join_segments)

    return rewrite_texts(
        Lookup(edits, ["doc"]).join(to_keyed_rows(docs), "left"), apply_edits
    )


def _lowercase_ascii(word: str) -> Column:
    is_ascii = octet_length(word) == F.length(word)
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(word)).otherwise(translated)


def _match_case(model: str, word: str) -> Column:
    uppercased = translate(word, string.ascii_lowercase, string.ascii_uppercase)
    capitalised = overlay(word, F.left(uppercased, lit(1)), 1)
    return (
        when(col(model).rlike(r"^\P{Ll}+$"), uppercased)
        .when(col(model).rlike(r"^\p{Lu}"), capitalised)
        .otherwise(col(word))
    )


def _find_neighbours(vocabulary: DataFrame) -> DataFrame:
    """Return the neighbour count and ``best`` neighbour for each (word, block) with matches."""
    parallelism = vocabulary.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(vocabulary.count() / SHARD_WORDS), 4 * parallelism)
    width = col("high") - col("low")
    # Include the next character to tell if a deletion at the range's end is the first difference.
    infix = substring(
        "word", col("low") + 1, F.length("word") - col("length") + width + 1
    )
    return (
        _build_candidate_blocks(vocabulary)
        .withColumn("shard", pmod(xxhash64(_blocking_key()), lit(n_shards)))
        .repartition("shard")
        .select(
            "shard",
            "word",
            "n",
            _blocking_key(),
            infix,
            width,
            F.length("word") == col("length"),
        )
        .toDF("shard", "word", "n", "frame", "piece", "width", "is_longer")
        .groupBy("shard")
        .applyInArrow(
            _scan_shard, "word string, n long, n_near long, best string, best_n long"
        )
    )


def _blocking_key() -> Column:
    """Build the blocking key from the longer word's ``length``, the range, prefix and suffix."""
    prefix = F.left("word", "low")
    suffix = F.right("word", col("length") - col("high"))
    return concat_ws(" ", "length", "low", "high", prefix, suffix)


def _build_candidate_blocks(vocabulary: DataFrame) -> DataFrame:
    """Assign each word to its blocks, as both the longer and the shorter word of a pair."""
    length = explode(array(F.length("word"), F.length("word") + 1))
    entries = vocabulary.withColumn("length", length)
    entries = entries.withColumns({"low": lit(0), "high": col("length")})
    low = col("low")
    high = col("high")
    middle = expr("int((low + high) div 2)")
    halves = stack(lit(2), low, middle, middle, high).alias("low", "high")
    assigned = []
    while True:
        entries = entries.select("word", "n", "length", halves).where(low < high)
        entries = entries.withColumn("list", xxhash64(_blocking_key()))
        sizes = entries.where(high - low > 1).groupBy("list").count()
        oversized = sizes.where(col("count") > LIST_WORDS).drop("count")
        oversized = Lookup(oversized, ["list"], lists=count("*"))
        if not oversized.measured["lists"]:
            return reduce(DataFrame.unionByName, assigned, entries).drop("list")
        entries = materialize_as_table(entries)
        assigned.append(oversized.join(entries, "anti"))
        entries = oversized.join(entries, "semi")


def _scan_shard(entries: pa.Table) -> pa.Table:
    """Probe a shard's blocks with their longer words, then add reverse pairs for shorter words."""
    entries = entries.sort_by(
        [("frame", "ascending"), ("piece", "ascending")]
    ).combine_chunks()
    block_keys = entries["frame"]
    is_block_start = np.append(
        True, pc.not_equal(block_keys[1:], block_keys[:-1]).to_numpy()
    )
    is_singleton = is_block_start & np.append(is_block_start[1:], True)
    is_longer = entries["is_longer"].to_numpy()

    blocks = SortedWordLists(entries["piece"].to_pylist(), is_block_start)
    left, right = blocks.near_words(np.flatnonzero(is_longer & ~is_singleton))
    differs_in_range = (
        blocks.common_prefix(left, right) < entries["width"].to_numpy()[left]
    )
    left = left[differs_in_range]
    right = right[differs_in_range]
    is_shorter = ~is_longer[right]
    left, right = np.append(left, right[is_shorter]), np.append(right, left[is_shorter])

    ranked_idx = pc.sort_indices(
        entries, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    order = np.lexsort((np.argsort(ranked_idx)[right], left))
    word_idx, first_idx, n_near = np.unique(
        left[order], return_index=True, return_counts=True
    )
    word_rows = entries.take(word_idx)
    best_rows = entries.take(right[order][first_idx])
    columns = [
        word_rows["word"],
        word_rows["n"],
        n_near,
        best_rows["word"],
        best_rows["n"],
    ]
    return pa.table(columns, names=["word", "n", "n_near", "best", "best_n"])


def _resolve_roots(forms: DataFrame) -> Lookup:
    """Resolve the ``root`` of each word that has a ``form``, using pointer doubling."""
    links = forms.where(isnotnull("form")).select("word", col("form").alias("root"))
    while True:
        next_hops = Lookup(links.toDF("root", "further"), ["root"]).join(links, "left")
        links, metrics = materialize_with_metrics(next_hops, moved=count("further"))
        links = links.select("word", coalesce("further", "root").alias("root"))
        if not metrics["moved"]:
            return Lookup(links, ["word"])
