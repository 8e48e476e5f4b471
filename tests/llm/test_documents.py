import random

from pyspark.sql.functions import col

from taktline.llm.documents import redact

TEXT_SPANS_SCHEMA = "text string, spans array<struct<start: long, end: long>>"


def reference_redact(text, spans):
    segments, position = [], 0
    for start, end in sorted(spans):
        if start >= position:
            segments.append(text[position:start])
        position = max(position, end)
    return "#".join([*segments, text[position:]])


def redact_with_spark(spark, cases):
    redacted = redact(col("text"), col("spans"), "#")
    return [
        text
        for (text,) in spark.createDataFrame(cases, TEXT_SPANS_SCHEMA)
        .select(redacted)
        .collect()
    ]


def test_redact_matches_reference_for_nested_adjacent_and_duplicate_spans(spark):
    rng, cases = random.Random(1), [("", [])]
    for i in range(400):
        text = "".join(rng.choices("ab \0é😀\ufeff\ufffe", k=12))
        cases.append(
            (text, [tuple(sorted(rng.sample(range(13), 2))) for _ in range(i % 5)])
        )
    assert redact_with_spark(spark, cases) == [
        reference_redact(*case) for case in cases
    ]


def test_redacts_all_spans_in_long_text(spark):
    spans = [(20 * line + 2, 20 * line + 19) for line in range(30_000)]
    assert redact_with_spark(spark, [(f"é {'x' * 17}\n" * 30_000, spans)]) == [
        "é #\n" * 30_000
    ]
