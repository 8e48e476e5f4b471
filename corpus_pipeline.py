"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Null text
is treated as empty and text is never truncated. Other nulls and extra columns pass through
unchanged, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taktline.llm.credentials import redact_secrets
from taktline.llm.decontamination import drop_contaminated
from taktline.llm.mixing import mix_documents
from taktline.llm.quality import drop_low_quality
from taktline.llm.queries import read_table
from taktline.llm.simhash import drop_near_duplicates
from taktline.workspace import resolve_output_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash group. Also drops exact duplicate rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact likely live credentials, except examples common to many sources. Drops no rows."""
    return redact_secrets(docs, repository="doc_id", owner="source")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, one row per sample. ``position`` is the read order."""
    return mix_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", hide_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix.

    Each stage writes Parquet to a new directory named after it, which the next stage reads. These
    are created under ``output_dir``, by default a new directory in the session's checkpoint
    directory.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
