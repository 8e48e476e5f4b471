"""End-to-end tests for the corpus pipeline. The only credential used is synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from taktline.llm import queries
from taktline.llm.licenses import scan_licenses
from taktline.operators import lookup
from taktline.workspace import run_concurrently
from tests.helpers import rows_of, table
from tests.llm.corpora import documents, edge_case_documents, random_text


def licenses_by_source(spark, data_dir):
    location_cols = {"repository": col("source"), "path": col("lang")}
    return scan_licenses(queries.read_table(spark, data_dir).withColumns(location_cols))


JOBS = [
    corpus_pipeline.run,
    queries.repeated_passages,
    queries.code_lengths,
    licenses_by_source,
    queries.benchmark_leaks,
    queries.secret_ownership,
    queries.temperature_mix,
    queries.quality_rules,
    queries.simhash_groups,
    queries.personal_data,
]
SECRET = hashlib.sha1(b"made up").hexdigest()
BENCHMARK_ITEM = random_text(random.Random(0), 30)


def write_inputs(spark, input_dir, texts):
    documents(spark, texts).write.parquet(str(input_dir / "documents.parquet"))
    benchmark = table(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string")
    benchmark.write.parquet(str(input_dir / "benchmark.parquet"))
    return str(input_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean = [(n, random_text(rng, 400), "web" if n > 4 else None) for n in range(40)]
    texts = [
        *clean,
        clean[7],
        (50, " | ".join(clean[8][1].split())),
        (51, clean[9][1].replace(" ", "\n", 3)),
        (52, f"{random_text(rng, 100)} {BENCHMARK_ITEM} {random_text(rng, 100)}"),
        (53, f"{random_text(rng, 400)} token={SECRET}", None),
        *edge_case_documents(60),
    ]
    input_dir = write_inputs(spark, tmp_path, texts)
    output_dir = tmp_path / "stages"
    mixed_rows = corpus_pipeline.run(spark, input_dir, str(output_dir)).collect()

    stage_dfs = [
        spark.read.parquet(str(output_dir / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == queries.read_table(spark, input_dir).dtypes for df in stage_dfs
    )
    retained_ids = [sorted(row.doc_id for row in df.collect()) for df in stage_dfs]
    extra_ids_by_stage = ([7, 51, 52, 53], [52, 53], [53], [53])
    assert retained_ids == [
        sorted([*range(40), *extra_ids]) for extra_ids in extra_ids_by_stage
    ]
    redacted = [row.text for row in mixed_rows if row.doc_id == 53]
    assert len(redacted) > 1 and all(
        text.endswith("token=[SECRET]") for text in redacted
    )
    assert sum(row.source == "web" for row in mixed_rows) < 35


# IDs of the edge-case rows that each stage retains. Document 63 appears twice in the input.
RETAINED_EDGE_CASE_IDS = {
    "quality_rules": [],
    "simhash_near_dedup": [60, 63, 64, 65, None],
    "benchmark_decontamination": [60, 61, 62, 63, 63, 64, 65, None],
    "secret_scans": [60, 61, 62, 63, 63, 64, 65, None],
    "source_mixing": [63, 64, 65, None],
}


@pytest.mark.parametrize("name", RETAINED_EDGE_CASE_IDS)
def test_each_stage_handles_edge_cases_and_retains_unlisted_languages(
    spark, tmp_path, name
):
    # Synthetic Cyrillic text that contains no stop words from any configured language.
    cyrillic = str.maketrans("abdefghiklmnoprstuzüñ", "абдефгхиклмнопрстузюн")
    texts = [
        (1, random_text(random.Random(3), 200).translate(cyrillic)),
        *edge_case_documents(60),
    ]
    input_dir = write_inputs(spark, tmp_path, texts)
    docs = queries.read_table(spark, input_dir)
    actual = dict(corpus_pipeline.STAGES)[name](spark, docs, input_dir).select(
        docs.columns
    )
    assert rows_of(actual.select("doc_id")) == rows_of(
        (n,) for n in (1, *RETAINED_EDGE_CASE_IDS[name])
    )
    assert set(rows_of(actual)) <= set(rows_of(docs))


def test_stop_word_rule_skips_languages_without_stop_word_list(spark):
    text = " ".join(
        f"word{first}{second}" for first in "abcdefgh" for second in "abcdefgh"
    )
    rows = [(n, text, lang) for n, lang in enumerate(("fi", "en", "DE-at", None))]
    docs = table(spark, rows, "doc_id bigint, text string, lang string")
    assert [
        row.lang for row in corpus_pipeline.STAGES[0][1](spark, docs, "").collect()
    ] == ["fi"]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_corpus_returns_empty_result(spark, tmp_path, job):
    assert job(spark, write_inputs(spark, tmp_path, [])).collect() == []


def test_shuffle_and_salted_joins_match_broadcast_results(spark, tmp_path, monkeypatch):
    rng = random.Random(2)
    suffixes = [
        "",
        BENCHMARK_ITEM,
        "\nReleased under the MIT License.",
        f"token={SECRET}",
        f"key {SECRET}0",
    ]
    texts = [
        (n, f"{random_text(rng, 60)} {suffixes[n % 5]}", "aaab"[n % 4])
        for n in range(60)
    ]
    texts += [
        (n, texts[3][1], None) for n in (None, *range(60, 90))
    ] + edge_case_documents(90)
    input_dir = write_inputs(spark, tmp_path, texts)

    def run_jobs():
        jobs = (corpus_pipeline.run, licenses_by_source, queries.secret_ownership)
        return run_concurrently(
            spark, *(lambda job=job: rows_of(job(spark, input_dir)) for job in jobs)
        )

    expected = run_jobs()
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 5)
    assert run_jobs() == expected and all(expected)
