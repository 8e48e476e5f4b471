"""Detect and remove exact and near-duplicate passages across documents.

1. Convert each distinct text to compact windows under several MinHash functions.
2. Pair each window only with the first document in its MinHash bucket, so the number of collisions
   is linear rather than quadratic in the number of copies of a passage.
3. Interval-join each document's collisions to keep the passages where enough hash functions agree
   on the same position in the same origin document.
4. Verify these candidates by Jaccard similarity.
5. The first document in a bucket may itself be an edited copy, so documents that diverge from it in
   the same words are also compared with whichever of them is least edited at that position.
6. A third document that contains only part of a passage can come first in its buckets and mask the
   true origin. Passages in a bucket of three or more are therefore rehashed with LSH signatures
   that combine several MinHashes. In a small bucket, each window is paired with all earlier members.
   In an oversized bucket, it is paired with the first member and its predecessor, and the bucket is
   split by longer signatures, finally by a whole-passage hash. This bounds the pairs per window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from taktline.llm.batches import (
    Batches,
    HashedWords,
    hash_words,
    slice_batches,
    to_batch,
)
from taktline.llm.collisions import find_collisions, build_window_records
from taktline.llm.compact_windows import (
    build_compact_windows,
    departures,
    find_equal_runs,
    hash_shingles,
    find_similar_runs,
    build_passage_windows,
)
from taktline.llm.documents import WORD_PATTERN, span_gaps, let, rewrite_texts
from taktline.llm.intervals import IntervalLayer, find_overlaps, sweep_intervals
from taktline.llm.numbering import DocumentNumbering
from taktline.operators.lookup import Lookup
from taktline.workspace import (
    materialize,
    materialize_as_table,
    materialize_with_metrics,
    release_shuffles,
    run_concurrently,
)

# Long candidates are verified in chunks of this many passages.
PIECE_PASSAGES = 4096

# Maximum LSH bucket size at which a window is paired with all earlier members.
HOLDERS_AT_ONCE = 8

# Oversized buckets are partitioned into blocks of IDs so that no task sorts an entire bucket.
_BLOCK_BITS = 12

_OFFERS, _SEEKS = 1, 2
_WORD_BYTES = 6
_POSITION_COLUMNS = ("centre", "first", "last")
_SHINGLE_DTYPE = np.dtype("<u4")
_ALIGNMENT_KEYS = ["doc_id", "origin_id", "shift"]
_RUN_FIELDS = dict.fromkeys(["first", "last", "start_word", "end_word"], pa.int32())
_DIVERGENCE_FIELDS = {
    "centre": pa.int32(),
    "signature": pa.int64(),
    "agreement": pa.int32(),
}
_COMPARISON_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "origin_id": pa.int64(),
        "shift": pa.int32(),
        "runs": pa.list_(pa.struct({**_RUN_FIELDS, "similarity": pa.float64()})),
        "departures": pa.list_(pa.struct(_DIVERGENCE_FIELDS)),
        "copies": pa.list_(pa.struct(dict.fromkeys(["first", "last"], pa.int32()))),
    }
)


class LshBanding(NamedTuple):
    """LSH settings: ``votes`` of ``hashes`` bands must match, each with ``parts`` MinHashes."""

    hashes: int
    parts: int | None
    votes: int


# The first two have 99.7% and 97.4% recall at similarity 0.8. The last finds all exact matches.
LSH_BANDINGS = (
    LshBanding(12, 3, votes=2),
    LshBanding(12, 6, votes=1),
    LshBanding(1, None, votes=1),
)


class SimilarityConfig(NamedTuple):
    """Settings for matching passages of ``passage_words`` words by shingle Jaccard similarity.

    The first pass compares a passage with an origin when ``votes`` of ``hashes`` MinHashes match.
    The defaults give 99.3% recall for pairs exactly at the ``similarity`` threshold, and 100% for
    exact duplicates.
    """

    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 5
    votes: int = 2

    @property
    def span(self) -> int:
        """The number of shingles in a passage."""
        return self.passage_words - self.shingle_words + 1


def find_repeated_passages(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    *,
    with_origins: bool = False,
) -> DataFrame:
    """Return every span that duplicates a span of a document with a lower ID.

    A span runs from ``start_word`` to ``end_word`` (exclusive), with corresponding offsets in
    ``origin_id``. Its ``similarity`` is that of its best-matching passage. Spans with different
    origins may overlap. Words are split on ASCII whitespace and compared with A-Z lowercased.
    ``with_origins`` adds the merged origin spans as rows that reference themselves.

    Null texts and texts shorter than a passage produce no spans, and duplicate rows count once.
    Texts with a null ID, and all but one of those sharing an ID, rank last. Texts are searched in
    full regardless of length, and empty input returns no rows.
    """
    numbering = DocumentNumbering(docs)
    spans = _find_repeated_spans(numbering, likeness)
    if with_origins:
        spans = materialize(spans)
        spans = spans.unionByName(_find_first_occurrences(spans))
    return numbering.restore_ids(spans, "doc_id", "origin_id")


def remove_repeated_passages(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove the spans from ``find_repeated_passages``, keeping all rows and first occurrences."""
    span = struct(col("start_word").alias("start"), col("end_word").alias("end"))
    numbering = DocumentNumbering(docs)
    spans_by_doc = _find_repeated_spans(numbering, likeness).groupBy("doc_id")
    span_lookup = Lookup(spans_by_doc.agg(collect_set(span).alias("spans")), ["doc_id"])

    def remove_spans(text: Column, spans: Column) -> Column:
        def join_gaps(words: Column) -> Column:
            gaps = span_gaps(spans, size(words))
            segments = transform(
                gaps, lambda gap: F.slice(words, gap.start + 1, gap.size)
            )
            return concat_ws("", flatten(segments))

        return let(
            regexp_extract_all(text, lit(rf"(?:^\s+)?{WORD_PATTERN}\s*"), 0), join_gaps
        )

    return rewrite_texts(span_lookup.join(numbering.rows(), "left"), remove_spans)


def _find_repeated_spans(
    numbering: DocumentNumbering, likeness: SimilarityConfig
) -> DataFrame:
    """Find duplicate spans. IDs here and in the helpers below are internal document numbers."""
    duplicates = numbering.copies()
    texts = duplicates.join(numbering.texts(), "anti", skewed=False)
    estimated_windows = (
        numbering.text_bytes / _WORD_BYTES * 2 * likeness.hashes / likeness.span
    )
    collisions = find_collisions(
        texts, partial(_iter_text_windows, likeness=likeness), estimated_windows
    )
    release_shuffles(texts.sparkSession)

    cross_doc_pairs = collisions.where(col("doc_id") != col("origin_id"))
    candidates, ambiguous_ranges = run_concurrently(
        texts.sparkSession,
        lambda: materialize_as_table(
            find_overlaps(cross_doc_pairs, _ALIGNMENT_KEYS, likeness.votes)
        ),
        lambda: materialize_as_table(
            find_overlaps(collisions.where("holders > 2"), ["doc_id"])
        ),
    )
    extra_ids = ambiguous_ranges.select("doc_id").union(
        duplicates.table.select("origin_id")
    )
    shingles = _build_shingle_lookup(
        texts, _get_candidate_doc_ids(candidates).union(extra_ids), likeness
    )

    comparisons = _compare(candidates, shingles, likeness)
    variants = _find_variant_pairs(comparisons, likeness)
    comparisons = comparisons.union(_compare(variants, shingles, likeness))
    matches = comparisons.select(*_ALIGNMENT_KEYS, inline("runs"))

    # An exact copy is never needed as an origin, since its source matches equally well.
    exact_copies = comparisons.select("doc_id", inline("copies"))
    layers = IntervalLayer(ambiguous_ranges, "wanted"), IntervalLayer(
        exact_copies, "wanted", -1
    )
    round_matches = _find_missed_matches(
        layers, matches, candidates.union(variants), shingles, likeness
    )
    missed_matches = reduce(DataFrame.unionByName, round_matches, matches.limit(0))
    spans = _merge_matches(
        matches.unionByName(_drop_covered_matches(missed_matches, matches))
    )
    return spans.union(
        _build_exact_duplicate_spans(duplicates.table, shingles, likeness)
    )


def _build_exact_duplicate_spans(
    duplicates: DataFrame, shingles: Lookup, likeness: SimilarityConfig
) -> DataFrame:
    """Return one full-text span per exact duplicate that is at least one passage long."""
    word_count = (
        (length("shingles") / _SHINGLE_DTYPE.itemsize).cast("int")
        + likeness.shingle_words
        - 1
    )
    origins = _filter_shingle_lookup(
        shingles, duplicates.selectExpr("origin_id AS doc_id")
    )
    lengths = origins.table.select("holder", word_count).toDF("origin_id", "words")
    length_lookup = Lookup(
        lengths.where(col("words") >= likeness.passage_words), ["origin_id"]
    )
    bounds = lit(0), "words"
    return length_lookup.join(duplicates).select(
        "doc_id", "origin_id", *bounds, *bounds, lit(1.0)
    )


def _find_first_occurrences(spans: DataFrame) -> DataFrame:
    """Return the merged origins of ``spans`` as rows that reference themselves."""
    origin_spans = spans.select(
        "origin_id", "origin_start_word", col("origin_end_word") - 1
    )
    merged = find_overlaps(
        origin_spans.toDF("doc_id", "first", "last").distinct(), ["doc_id"]
    )
    bounds = ("first", col("last") + 1)
    return merged.select("doc_id", "doc_id", *bounds, *bounds, lit(1.0)).toDF(
        *spans.columns
    )


def _iter_text_windows(
    batches: Batches, likeness: SimilarityConfig
) -> Iterator[np.ndarray]:
    for batch in slice_batches(batches):
        doc_ids = batch["doc_id"].to_numpy()
        shingles = hash_shingles(hash_words(batch["text"]), likeness.shingle_words)
        for min_hash, doc_idx, *positions in build_compact_windows(
            shingles, likeness.span, likeness.hashes
        ):
            yield build_window_records(
                min_hash,
                doc_id=doc_ids[doc_idx],
                **dict(zip(_POSITION_COLUMNS, positions)),
            )


def _get_candidate_doc_ids(candidates: DataFrame) -> DataFrame:
    return candidates.select(explode(array("doc_id", "origin_id")).alias("doc_id"))


def _build_shingle_lookup(
    texts: DataFrame, doc_ids: DataFrame, likeness: SimilarityConfig
) -> Lookup:
    """Build a lookup of packed shingle hashes for only the documents that need verification."""

    def pack_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            shingles = hash_shingles(hash_words(batch["text"]), likeness.shingle_words)
            truncated = shingles._replace(
                hashes=(shingles.hashes >> np.uint64(32)).astype(_SHINGLE_DTYPE)
            )
            packed = [truncated.of(doc_idx).tobytes() for doc_idx in range(len(batch))]
            yield pa.record_batch({"holder": batch["doc_id"], "shingles": packed})

    id_lookup = Lookup(doc_ids.distinct(), ["doc_id"])
    packed = id_lookup.join(texts, "semi").mapInArrow(
        pack_shingles, "holder long, shingles binary"
    )
    return Lookup(packed, ["holder"], grows=True)


def _filter_shingle_lookup(shingles: Lookup, doc_ids: DataFrame) -> Lookup:
    """Filter the lookup to ``doc_ids`` to avoid shuffling the shingles of other documents."""
    lookup_keys = doc_ids.select(col("doc_id").alias("holder")).distinct()
    return shingles.among(Lookup(lookup_keys, ["holder"]))


def _split_ranges(ranges: DataFrame) -> DataFrame:
    chunk_start = explode(sequence("first", "last", lit(PIECE_PASSAGES)))
    chunk_end = least("last", col("first") + PIECE_PASSAGES - 1)
    return ranges.withColumn("first", chunk_start).withColumn("last", chunk_end)


def _slice_shingles(col_name: str, first: Column, count: Column) -> Column:
    return substring(
        col_name, first * _SHINGLE_DTYPE.itemsize + 1, count * _SHINGLE_DTYPE.itemsize
    )


def _compare(
    candidates: DataFrame, shingles: Lookup, likeness: SimilarityConfig
) -> DataFrame:
    """Return similar ``runs``, divergences (``departures``) and exact ``copies`` per candidate chunk."""
    first = col("first")
    last = col("last")
    shift = col("shift")
    clipped = candidates.withColumn("first", greatest(first, -shift)).where(
        first <= last
    )
    span = likeness.span
    count = last - first + span
    shingles = _filter_shingle_lookup(shingles, _get_candidate_doc_ids(candidates))
    pairs = shingles.join(_split_ranges(clipped).withColumn("holder", col("origin_id")))
    pairs = pairs.withColumn(
        "theirs", _slice_shingles("shingles", first + shift, count)
    ).drop("shingles")
    pairs = shingles.join(pairs.withColumn("holder", col("doc_id")), skewed=False)

    def compare_pair(first: int, *packed: bytes) -> tuple[list[tuple], ...]:
        arrays = [np.frombuffer(buf, _SHINGLE_DTYPE) for buf in packed]
        shingle_words = likeness.shingle_words
        if packed[0] == packed[1] and (last := first + len(arrays[0]) - span) >= first:
            return (
                [(first, last, first, last + likeness.passage_words, 1.0)],
                [],
                [(first, last)],
            )
        runs = [
            (
                *(first + offset for offset in offsets),
                first + last_shared + shingle_words,
                similarity,
            )
            for *offsets, last_shared, similarity in find_similar_runs(
                *arrays, span, likeness.similarity
            )
        ]
        divergences = departures(*arrays, span, reach=max(shingle_words - 2, 0))
        copies = [
            (first + start, first + end)
            for start, end in find_equal_runs(*arrays, span)
        ]
        return runs, [(first + offset, *rest) for offset, *rest in divergences], copies

    def compare_batches(batches: Batches) -> Batches:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            yield to_batch(
                [(*row[:3], *compare_pair(*row[3:])) for row in rows],
                _COMPARISON_SCHEMA,
            )

    doc_shingles = _slice_shingles("shingles", first, count).alias("ours")
    shingle_pairs = pairs.select(*_ALIGNMENT_KEYS, "first", doc_shingles, "theirs")
    comparisons = materialize_as_table(
        shingle_pairs.mapInArrow(compare_batches, from_arrow_schema(_COMPARISON_SCHEMA))
    )
    release_shuffles(comparisons.sparkSession)
    return comparisons


def _find_variant_pairs(
    comparisons: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find candidate pairs where several documents diverge from their origin in the same words."""

    def iter_divergence_windows(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            doc_id, centre, signature, agreement = (
                column.to_numpy() for column in batch.columns
            )
            positions = (
                centre,
                np.maximum(centre - likeness.span, 0),
                centre + likeness.shingle_words,
            )
            positions = dict(zip(_POSITION_COLUMNS, positions))
            yield build_window_records(
                signature, doc_id=doc_id, preference=-agreement, **positions
            )

    divergences = comparisons.select("doc_id", inline("departures"))
    shift = col("shift")
    pairs = find_collisions(
        divergences, iter_divergence_windows, divergences.count()
    ).where("doc_id != origin_id")
    # The least edited document may be the later one. If so, swap the pair to make it the duplicate.
    swap_offset = when(col("doc_id") < col("origin_id"), shift).otherwise(0)
    canonical_cols = {
        "doc_id": greatest("doc_id", "origin_id"),
        "origin_id": least("doc_id", "origin_id"),
        "shift": shift - 2 * swap_offset,
        "first": greatest(col("first") + swap_offset, lit(0)),
        "last": col("last") + swap_offset,
    }
    return materialize_as_table(
        find_overlaps(pairs.withColumns(canonical_cols), _ALIGNMENT_KEYS)
    )


def _find_missed_matches(
    layers: Sequence[IntervalLayer],
    matches: DataFrame,
    checked_pairs: DataFrame,
    shingles: Lookup,
    likeness: SimilarityConfig,
) -> Iterator[DataFrame]:
    """Yield additional matches by rehashing passages with a positive ``wanted`` depth in ``layers``.

    Passages outside ``matches`` are queried against all of these, skipping ``checked_pairs``.
    """

    def assign_role(wanted: np.ndarray, matched: np.ndarray) -> np.ndarray:
        return (wanted > 0) * np.where(matched, _OFFERS, _SEEKS)

    for banding in LSH_BANDINGS:
        ranges, metrics = materialize_with_metrics(
            sweep_intervals(
                ["doc_id"], assign_role, *layers, IntervalLayer(matches, "matched")
            ),
            seeking=count_if(col("state") == _SEEKS),
        )
        if not metrics["seeking"]:
            return
        collisions = _rehash_ranges(ranges, shingles, banding, likeness.span)
        oversized = collisions.where(col("holders") > HOLDERS_AT_ONCE)
        votes = collisions.where(
            "seeks AND doc_id != origin_id"
        ), _align_with_predecessors(oversized)
        candidates = materialize_as_table(
            _select_untried_candidates(votes, banding.votes, checked_pairs)
        )
        release_shuffles(ranges.sparkSession)
        if not candidates.isEmpty():
            runs = _compare(candidates, shingles, likeness).select(
                *_ALIGNMENT_KEYS, inline("runs")
            )
            earliest = F.min(struct(*runs.columns)).alias("run")
            yield runs.groupBy("doc_id", "start_word", "end_word").agg(earliest).select(
                "run.*"
            )
            matches = matches.union(runs)
            checked_pairs = checked_pairs.union(candidates)
        # A passage enters the next round if at least a third of its buckets are oversized.
        layers = IntervalLayer(oversized, "wanted", 3), IntervalLayer(
            ranges, "wanted", 1 - banding.hashes
        )


def _rehash_ranges(
    ranges: DataFrame, shingles: Lookup, banding: LshBanding, span: int
) -> DataFrame:
    def iter_windows(batches: Batches) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches):
            doc_id, offset, role = (column.to_numpy() for column in batch.columns[:3])
            packed = batch["text"].to_pylist()
            bounds = np.cumsum([0, *map(len, packed)]) // _SHINGLE_DTYPE.itemsize
            hashes = HashedWords(
                np.frombuffer(b"".join(packed), _SHINGLE_DTYPE).astype(np.uint64),
                bounds,
            )
            if banding.parts:
                windows_per_hash = build_compact_windows(
                    hashes, span, banding.hashes, banding.parts
                )
            else:
                windows_per_hash = [build_passage_windows(hashes, span)]
            for signature, chunk_idx, *positions in windows_per_hash:
                positions = {
                    name: pos + offset[chunk_idx]
                    for name, pos in zip(_POSITION_COLUMNS, positions)
                }
                is_query = role[chunk_idx] == _SEEKS
                yield build_window_records(
                    signature, doc_id=doc_id[chunk_idx], seeks=is_query, **positions
                )

    first = col("first")
    num_passages = col("last") - col("first") + 1
    chunks = _split_ranges(ranges).withColumn("holder", col("doc_id"))
    chunks = _filter_shingle_lookup(shingles, ranges).join(chunks, skewed=False)
    chunk_shingles = _slice_shingles("shingles", first, num_passages + span - 1).alias(
        "text"
    )
    windows_per_passage = 2 * banding.parts / span if banding.parts else 1
    chunks, metrics = materialize_with_metrics(
        chunks.select("doc_id", "first", "state", "last", chunk_shingles),
        windows=banding.hashes * F.sum(1 + num_passages * windows_per_passage),
    )
    release_shuffles(ranges.sparkSession)
    return find_collisions(chunks, iter_windows, metrics["windows"], HOLDERS_AT_ONCE)


def _align_with_predecessors(crowded: DataFrame) -> DataFrame:
    """Align each query window with the previous document that shares its signature."""
    block = shiftright("doc_id", _BLOCK_BITS).alias("block")
    window_spec = Window.partitionBy("signature", "block").orderBy(
        "doc_id", "centre", "first"
    )
    predecessor = when(col("previous.doc_id") < col("doc_id"), col("previous"))
    alignment_cols = {
        "origin_id": col("other.doc_id"),
        "shift": col("other.centre") - col("centre"),
    }
    return (
        crowded.where("doc_id != origin_id")
        .select("*", block)
        .withColumn("previous", lag(struct("doc_id", "centre")).over(window_spec))
        .withColumn("other", F.last(predecessor, True).over(window_spec))
        .where(col("seeks") & isnotnull("other"))
        .withColumns(alignment_cols)
    )


def _select_untried_candidates(
    votes: Sequence[DataFrame], needed: int, checked_pairs: DataFrame
) -> DataFrame:
    layers = *(IntervalLayer(df, "votes") for df in votes), IntervalLayer(
        checked_pairs, "tries"
    )
    candidates = sweep_intervals(
        _ALIGNMENT_KEYS, lambda votes, tries: (votes >= needed) & (tries == 0), *layers
    )
    return candidates.drop("state")


def _drop_covered_matches(matches: DataFrame, known_matches: DataFrame) -> DataFrame:
    """Drop matches whose words are fully covered by ``known_matches``."""
    word_ranges = known_matches.select("doc_id", "start_word", col("end_word") - 1)
    covered = find_overlaps(word_ranges.toDF("doc_id", "first", "last"), ["doc_id"])
    covered = covered.toDF("holder", "low", "high").hint("merge")
    is_covered = (col("low") <= col("start_word")) & (
        col("end_word") - 1 <= col("high")
    )
    return matches.join(covered, (col("doc_id") == col("holder")) & is_covered, "anti")


def _merge_matches(matches: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping matches that share an alignment or an origin span."""
    bound_aggs = {"start_word": F.min, "end_word": F.max}
    matches = matches.withColumns(
        {f"origin_{bound}": col(bound) + col("shift") for bound in bound_aggs}
    )
    span_aggs = (
        bound_aggs
        | {f"origin_{bound}": agg for bound, agg in bound_aggs.items()}
        | {"similarity": F.max}
    )
    matches = matches.repartition("doc_id")
    for merge_key in (col("shift"), struct("origin_start_word", "origin_end_word")):
        keys = ["doc_id", "origin_id", "same"]
        window_spec = Window.partitionBy(keys).orderBy("start_word")
        prev_max_end = F.max("end_word").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        matches = (
            matches.withColumn("same", merge_key)
            .withColumn("follows_gap", col("start_word") > prev_max_end)
            .withColumn("stretch", count_if("follows_gap").over(window_spec))
            .groupBy(*keys, "stretch")
            .agg(*(agg(name).alias(name) for name, agg in span_aggs.items()))
        )
    return matches.drop("same", "stretch")
