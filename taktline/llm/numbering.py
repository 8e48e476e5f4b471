"""Assign each document a 64-bit internal id, for operators that shuffle its key repeatedly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    crc32,
    isnull,
    length,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from taktline.functions.columns import alias_columns
from taktline.llm.documents import identity, to_keyed_rows, text_or_empty
from taktline.operators.lookup import Lookup
from taktline.workspace import materialize, materialize_with_metrics

_FIRST_SURROGATE_ID = 2**62


class DocumentNumbering:
    """Internal ids that distinguish documents even when their source ids are duplicated or null.

    Each source id is reused for its only text, or for the text with the smallest hash. Other texts
    with that id, and texts without an id, get a surrogate id: a 62-bit hash offset to lie above all
    ordinary ids.
    """

    def __init__(self, docs: DataFrame) -> None:
        text = text_or_empty().cast("binary")
        checks = struct(length(text).alias("bytes"), crc32(text)).alias("checks")
        self._keys, metrics = materialize_with_metrics(
            docs.groupBy(identity(), checks).count(),
            repeated=count_if(col("count") > 1),
            text_bytes=zeroifnull(F.sum("checks.bytes")),
        )
        self.text_bytes = metrics["text_bytes"]
        self._has_repeats = metrics["repeated"] > 0
        keys = self._keys.select("doc")
        canonical_keys = (
            keys.groupBy("doc.doc_id")
            .agg(F.min("doc.text_hash").alias("text_hash"))
            .dropna()
        )
        canonical_keys = canonical_keys.select(
            struct("doc_id", "text_hash").alias("doc")
        )
        surrogate_id = shiftrightunsigned(xxhash64("doc"), 2) + _FIRST_SURROGATE_ID
        surrogates = keys.join(canonical_keys.hint("merge"), "doc", "anti").withColumn(
            "number", surrogate_id
        )
        self._docs = docs
        self._stand_ins = Lookup(surrogates, ["doc"])

    def rows(self) -> DataFrame:
        """Return each input row as a ``row`` struct, with its internal id as ``doc_id``."""
        return self._numbered(to_keyed_rows(self._docs))

    def texts(self) -> DataFrame:
        """Return deduplicated documents by internal ``doc_id``, shuffling only duplicate rows."""
        rows = to_keyed_rows(self._docs.select("doc_id", "text"))
        if self._has_repeats:
            duplicate_keys = Lookup(
                self._keys.where("count > 1").select("doc"), ["doc"]
            )
            deduplicated = materialize(
                duplicate_keys.join(rows, "semi").dropDuplicates(["doc"])
            )
            rows = duplicate_keys.join(rows, "anti").union(deduplicated)
        return (
            self._numbered(rows)
            .select("doc_id", "row.text")
            .withColumn("text", text_or_empty())
        )

    def copies(self) -> Lookup:
        """Map each exact duplicate to ``origin_id``, the lowest internal id with the same text."""
        fingerprint = struct("doc.text_hash", "checks").alias("row")
        fingerprints = self._numbered(self._keys.select("doc", fingerprint))
        groups = fingerprints.groupBy("row").agg(
            *alias_columns(origin_id=F.min("doc_id"), members=count("*"))
        )
        groups = Lookup(groups.where("members > 1"), ["row"])
        members = groups.join(fingerprints, rows_per_key="members").select(
            "doc_id", "origin_id"
        )
        return Lookup(members.where("doc_id != origin_id"), ["doc_id"])

    def _numbered(self, rows: DataFrame) -> DataFrame:
        rows = self._stand_ins.join(rows, "left")
        return rows.select(coalesce("number", "doc.doc_id").alias("doc_id"), "row")

    def restore_ids(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the internal ids in the given columns of ``df`` with the source ids."""
        surrogate_lookup = Lookup(self._stand_ins.table, ["number"])
        source_id = when(isnull("doc"), col("number")).otherwise(col("doc.doc_id"))
        for column in columns:
            joined = surrogate_lookup.join(
                df.withColumnRenamed(column, "number"), "left"
            )
            df = joined.withColumn(column, source_id).select(df.columns)
        return df
