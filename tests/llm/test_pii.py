"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from taktline.llm.pii import find_personal_data, redact_personal_data
from taktline.llm.queries import personal_data
from tests.helpers import rows_of
from tests.llm.corpora import documents, edge_case_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OBFUSCATED_PII = [
    ("email", "jo.doe [at] example [dot] org"),
    ("email", "Jo DOT doe AT mail dot example DOT org"),
    ("email", "jo(at)example.org"),
    ("email", "j\u043e\u200b@\u0435xample\uff0eorg"),
    ("email", "&#74;o&#x40;example&period;or&#103;"),
    ("email", "jo%40example%2Eorg"),
    ("email", "jo_at_example_dot_org"),
    ("email", "jo-at-mail-dot-example-dot-org"),
    ("phone", "plus one two oh two triple five oh one double four"),
    ("ip", "192 dot 0 dot two dot one seven"),
    ("ip", "192[.]0[.]2[.]17"),
    ("card", "four one one one 1111 １１１１ eins uno un one"),
    ("phone", "plus one (two zero two) five five five-0143"),
    ("phone", "\uff0b١ 202 555 0143"),
]
NON_PII_TEXTS = [
    "we meet at example.org",
    "one of two dots at five",
    "İstanbul at noon. Dot ﬁnds it",
    "look at polka-dot-dresses",
    "created_at_noon.csv",
    "oh, a double room, 40%40 &#0; &#1; &#xd800; &#9999999;",
]


def is_valid_match(kind, matched_text):
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_digest(doc_id, text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid_match(kind, match[0])
    )
    counts = [sum(span[1] == rank for span in spans) for rank in range(len(PATTERNS))]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest(),
    )


def test_unobfuscated_spans_match_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = "a@b.c _ @ . . - + 1 25 0256 1.2.3.4 4111111111111111 +1(202)5550143 é 😀".split()
    texts = [
        (n, "".join(rng.choices([*fragments, " ", " ", " "], k=25))) for n in range(500)
    ]
    texts += [row for row in edge_case_documents(500) if len(row[1] or "") < 100]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = personal_data(spark, str(tmp_path)).collect()
    assert rows_of(row[:6] for row in actual) == rows_of(
        reference_digest(*row) for row in texts
    )
    assert all(sum(row[column] for row in actual) for column in range(1, 5))


def test_obfuscated_spans_have_exact_source_offsets(spark):
    texts = [
        f"İ ﬃ 😀 three\u00ad: {pii_text}; two ½" for _, pii_text in OBFUSCATED_PII
    ] + NON_PII_TEXTS
    actual = (
        find_personal_data(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    spans = [
        [(span.kind, text[span.start : span.end], span.disguised) for span in row.spans]
        for text, row in zip(texts, actual)
    ]
    assert spans == [[(*case, True)] for case in OBFUSCATED_PII] + [[]] * len(
        NON_PII_TEXTS
    )


@pytest.mark.parametrize("unit", ["a", "1", "1.", "one ", " at a", "-at-a", "a@"])
def test_detects_pii_after_long_repetitive_prefix(spark, unit):
    text = f"{unit * 100_000}, jo@example.org"
    last_span = find_personal_data(documents(spark, [(1, text)])).first().spans[-1]
    assert text[last_span.start : last_span.end] == "jo@example.org"


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    texts = [
        (1, "é 192.0.2.1@example.org, jo [at] example.org!"),
        (2, None),
        (3, "clean"),
    ]
    docs = documents(spark, texts)
    redacted, *unchanged = redact_personal_data(docs, "#").orderBy("doc_id").collect()
    assert (redacted.text, redacted.n_chars, redacted.spans) == ("é #, #!", 7, "extra")
    assert unchanged == docs.orderBy("doc_id").collect()[1:]
