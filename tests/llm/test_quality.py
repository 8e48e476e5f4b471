import random
from collections import Counter

from pyspark.sql.functions import col

from taktline.llm.quality import QualityRule, assess_quality, drop_low_quality
from taktline.llm.queries import quality_rules, read_table
from tests.helpers import rows_of
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    random_text,
    split_words,
    words,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_counts(doc_id, text):
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return doc_id, *counts


def test_counts_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "a", "b", "É#", "<", " ", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(120)))) for n in range(200)
    ]
    texts += [(200 + n, " ".join(rng.choices("ab", k=n))) for n in range(40)]
    texts += [(300, random_text(rng, 20_000) * 2), *edge_case_documents(400)]
    actual = assess_quality(documents(spark, texts)).select(COUNT_COLUMNS)
    assert rows_of(actual) == rows_of(reference_counts(*row) for row in texts)


def test_low_quality_documents_fail_expected_rule(spark):
    rng = random.Random(2)
    failing_texts = {
        "too_short": "only four words here",
        "repeated_words": f"{random_text(rng, 30)} " * 2,
        "stutter": " ".join(f"{word} {word}" for word in words(rng, 20)),
        "word_length": " ".join(word * 9 for word in words(rng, 20)),
        "symbols": " | ".join(words(rng, 20)),
        "shouting": random_text(rng, 40).upper(),
        "few_letters": " ".join(str(1000 + n) for n in range(20)),
        "few_stop_words": " ".join(f"{word}x" for word in words(rng, 60)),
        "duplicate_lines": "".join(
            f"{random_text(rng, 9)}\nmore\n next\n" for _ in range(9)
        ),
        "bullet_lines": "".join(f"- {random_text(rng, 9)}\n" for _ in range(9)),
        "cut_off_lines": "".join(f"{random_text(rng, 9)}...\n" for _ in range(9)),
    }
    docs = documents(spark, enumerate([*failing_texts.values(), random_text(rng, 200)]))
    actual = assess_quality(docs).orderBy("doc_id").collect()
    assert [row.failed_rules for row in actual] == [*failing_texts, ""]
    assert (
        drop_low_quality(docs).collect()
        == docs.where(col("doc_id") == len(failing_texts)).collect()
    )


def test_rule_bounds_are_inclusive(spark):
    rules = [
        QualityRule("symbols", "symbol_ratio", most=0.25),
        QualityRule("long", "n_words", 4, 5, from_words=2),
    ]
    docs = documents(
        spark, enumerate(["a b c #", "a b # #", "a", "a b", "a b c d e f"])
    )
    actual = assess_quality(docs, rules).orderBy("doc_id").collect()
    assert [row.failed_rules for row in actual] == ["", "symbols", "", "long", "long"]


def test_quality_results_match_labels_without_shuffle_or_python_udfs(
    spark, data, capsys
):
    quality_df = quality_rules(spark, data["medium"])
    quality_df.explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan and "Python" not in plan and plan.count("FileScan") == 1
    )

    labelled = quality_df.join(
        read_table(spark, data["medium"], "labels"), "doc_id"
    ).toPandas()
    base_passed = labelled[~labelled.base_failed]
    assert (base_passed.kept == (base_passed.quality == 1)).mean() > 0.99
    assert not labelled[labelled.base_failed].kept.any()
