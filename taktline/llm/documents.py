"""The document model shared by corpus operators, and helpers to apply their results to rows.

A document is a ``doc_id`` and a ``text``. Null text is treated as empty. Rows with the same id and
text are the same document, even if the id is null. Operators read only the columns they reference,
so there are no restrictions on other column names.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_UTF32_BYTES = 4
_DOC_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
DOC_KEY_FIELD = f"doc {_DOC_KEY_TYPE}"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def identity() -> Column:
    """Return the document key ``doc``. It is a struct, so joins also match null ids.

    Its type must exactly match stored keys, otherwise a join would add a cast and an extra shuffle.
    """
    return struct("doc_id", xxhash64(text_or_empty())).cast(_DOC_KEY_TYPE).alias("doc")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``row`` struct keyed by ``doc`` to avoid column name collisions."""
    return docs.select(identity(), struct("*").alias("row"))


def fetch_rows(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Join ``selected`` to the ``row`` struct of each ``doc``. The texts are shuffled once."""
    deduplicated = to_keyed_rows(docs).dropDuplicates(["doc"])
    return deduplicated.hint("merge").join(selected, "doc")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark does no subexpression elimination in array functions and would recompute it per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def format_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Format spans as comma-separated ``kind:start:end``, ordered by start, then by ``kinds``."""
    kind_order = lit(list(kinds))

    def to_sort_key(span: Column) -> Column:
        rank = array_position(kind_order, span.kind).alias("rank")
        label = concat_ws(":", span.kind, span.start, span.end).alias("label")
        return struct(span.start.alias("start"), rank, span.end.alias("end"), label)

    return concat_ws(",", sort_array(transform(spans, to_sort_key))["label"])


def span_gaps(spans: Column, length: Column) -> Column:
    """Return the ``start`` and ``size`` of gaps around and between ``spans``, up to ``length``.

    Spans are structs with ``start`` and ``end``, and may overlap. Starts and ends are sorted
    separately, and a gap runs from end ``i`` to start ``i + 1``. Adjacent spans have an empty gap.
    """

    def build_gap(end: Column, next_start: Column) -> Column:
        return struct(end, next_start - end).cast("struct<start: int, size: int>")

    ends = array_prepend(sort_array(spans["end"]).cast("array<int>"), 0)
    starts = array_append(sort_array(spans["start"]).cast("array<int>"), length)
    return F.filter(zip_with(ends, starts, build_gap), lambda gap: gap.size >= 0)


def redact(text: Column, spans: Column, marker: str) -> Column:
    """Replace each range of ``text`` covered by ``spans`` (in code points) with ``marker``.

    The text is sliced as fixed-width UTF-32, so finding an offset needs no scan from the start.
    """

    def join_gaps(encoded: Column) -> Column:
        def decode_gap(gap: Column) -> Column:
            chunk = substring(
                encoded, gap.start * _UTF32_BYTES + 1, gap.size * _UTF32_BYTES
            )
            # The decoder strips one leading byte order mark, so add one to preserve the text's own.
            return decode(concat(lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        return array_join(
            transform(span_gaps(spans, F.length(text)), decode_gap), marker
        )

    return let(encode(text, "UTF-32"), join_gaps)


def rewrite_texts(
    df: DataFrame, rewrite: Callable[[Column, Column], Column]
) -> DataFrame:
    """Unpack each ``row`` struct, setting its text to ``rewrite(text, spans)`` if it has ``spans``.

    If an ``n_chars`` column exists, it is updated for the rewritten rows.
    """
    row = col("row")
    has_n_chars = "n_chars" in df.schema["row"].dataType.names

    def with_text(text: Column) -> Column:
        updated = row.withField("text", text)
        return updated.withField("n_chars", F.length(text)) if has_n_chars else updated

    rewritten = let(rewrite(row.text, col("spans")), with_text)
    output_row = when(size("spans") > 0, rewritten).otherwise(row)
    return df.select(output_row.alias("row")).select("row.*")
