"""Queries that run each corpus operator on a full table in a data directory, using its defaults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    struct,
    zeroifnull,
)

from taktline.llm import credentials, pii
from taktline.llm.ctw import score_with_context_tree, score_with_unigrams
from taktline.llm.decontamination import find_leaks
from taktline.llm.documents import identity, format_spans
from taktline.llm.fixity import audit_replicas
from taktline.llm.licenses import scan_licenses
from taktline.llm.mixing import MixConfig, plan_mix
from taktline.llm.negatives import mine_hard_negatives
from taktline.llm.neighbours import build_index, search_index
from taktline.llm.quality import assess_quality
from taktline.llm.simhash import find_near_duplicates
from taktline.llm.spelling import group_spellings, tokenize_words
from taktline.llm.substrings import find_repeated_passages
from taktline.operators.lookup import Lookup
from taktline.workspace import materialize


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (document, benchmark item) match with its evidence, omitting clean documents."""
    leaks = find_leaks(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks.select("doc.doc_id", *leaks.columns[1:])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of a passage duplicated across documents, with its origin.

    The first occurrence is its own origin. Documents with no shared passages are omitted.
    """
    return find_repeated_passages(read_table(spark, data_dir), with_origins=True)


def secret_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate secrets per document, with counts of live ones and widely copied examples.

    Each document is treated as a repository and its source as the owner. The per-kind counts and
    ``base_sha256`` cover the generic patterns; ``spans`` also includes known token formats.
    """
    docs = read_table(spark, data_dir)
    findings = credentials.scan_secrets(docs, repository="doc_id", owner="source")
    findings_by_doc = findings.groupBy("doc").agg(
        collect_list(struct("start", "end", "kind")).alias("found"),
        count_if(col("verdict") == "live").alias("n_live"),
        count_if(col("verdict") == "example").alias("n_examples"),
        F.max("n_owners").alias("most_owners"),
        F.max("n_repositories").alias("most_repositories"),
    )
    scanned = Lookup(findings_by_doc, ["doc"]).join(docs.select(identity()), "left")
    generic_kinds = list(credentials.GENERIC_DETECTORS)
    all_spans = coalesce("found", array())
    generic_spans = F.filter(all_spans, lambda span: span.kind.isin(generic_kinds))
    return scanned.select(
        "doc.doc_id",
        *_summarize_spans(generic_spans, generic_kinds),
        format_spans(all_spans, credentials.DETECTORS).alias("spans"),
        *(zeroifnull(name).alias(name) for name in findings_by_doc.columns[2:]),
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sample in the training mix, with its source's weight and quota.

    Each (source, language) pair is weighted separately, so rare languages are upsampled.
    """
    plan = plan_mix(
        read_table(spark, data_dir), MixConfig(pooled_by=("source", "lang"))
    )
    return plan.select("doc.doc_id", *plan.columns[1:])


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the license for each row of the ``files`` table by repository and path."""
    return scan_licenses(read_table(spark, data_dir, "files"))


def replica_damage(
    spark: SparkSession, data_dir: str, replicas: Sequence[str]
) -> DataFrame:
    """Return the ``warc_index`` records that are corrupt in any of the replica directories."""
    index = read_table(spark, data_dir, "warc_index")
    return audit_replicas(index, {replica_dir: replica_dir for replica_dir in replicas})


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, symbol, stop-word and line counts and quality filter result.

    ``base_failed`` flags texts with fewer than 10 words or more than 20% of their words in repeats.
    """
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < 10) | (100 * n_repeat_words > 20 * n_words)
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assessed = assess_quality(read_table(spark, data_dir))
    return assessed.select(
        *leading_cols,
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        *assessed.drop(*leading_cols, "kept").columns,
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII in each document: email and IP addresses, card numbers and phone numbers.

    The per-kind counts and ``base_sha256`` cover unobfuscated matches; ``spans`` also includes
    obfuscated ones.
    """
    spans = col("spans")
    plain_spans = F.filter(spans, lambda span: ~span.disguised)
    return pii.find_personal_data(read_table(spark, data_dir)).select(
        "doc_id",
        *_summarize_spans(plain_spans, pii.PII_KINDS),
        format_spans(spans, pii.PII_KINDS).alias("spans"),
        (size(spans) - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def code_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with context-tree weighting and a unigram baseline.

    Both models are trained on six sevenths of the documents and score all of them.
    """
    docs = read_table(spark, data_dir)
    is_train = ~_is_held_out(col("doc_id"))
    baseline = materialize(score_with_unigrams(docs, is_train))
    scores = Lookup(
        baseline.join(score_with_context_tree(docs, is_train), "doc"),
        ["doc"],
        grows=True,
    )
    return scores.join(docs.select(identity())).select(
        "doc.doc_id",
        _is_held_out(col("doc.doc_id")).alias("held_out"),
        *scores.table.columns[1:],
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus word with its count and its more frequent spelling at edit distance 1."""
    return group_spellings(tokenize_words(read_table(spark, data_dir)))


def nearest_neighbours(
    spark: SparkSession, data_dir: str, every: int = 20, count: int = 20
) -> DataFrame:
    """Find the ``count`` nearest other embeddings for each id that is a multiple of ``every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % every == 0)
    return search_index(build_index(embeddings), queries, count)


def hard_negatives(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """Mine training triplets for the embeddings whose id is a multiple of ``every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(embeddings, col("vec_id") % every == 0)


def _is_held_out(doc_id: Column) -> Column:
    return (crc32(doc_id.cast("string").cast("binary")) % 7).eqNullSafe(2)


def _summarize_spans(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Build a span count column for each kind, plus a checksum over all spans."""

    def count_spans(kind: str) -> Column:
        return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")

    checksum = sha2(format_spans(spans, kinds), 256).alias("base_sha256")
    return [*(count_spans(kind).alias(f"n_{kind}") for kind in kinds), checksum]
