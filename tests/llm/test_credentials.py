"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
import string

from taktline.llm.credentials import redact_secrets, scan_secrets
from taktline.llm.queries import secret_ownership
from tests.helpers import rows_of
from tests.llm.corpora import documents, edge_case_documents

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def random_value(seed, length=24):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def reference_digest(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span[2] for span in spans)
    counts = [
        sum(span[1] == pattern_index for span in spans)
        for pattern_index in range(len(PATTERNS))
    ]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_spans_match_reference_regex_search(spark, tmp_path):
    rng = random.Random(1)
    fragments = "token= Secret: API_KEY' to\u212aen= = \" AKIA 123456 0123456789abcdef é 😀".split()
    texts = [
        (n, "".join(rng.choices([*fragments, " ", "\n"], k=40))) for n in range(400)
    ]
    texts += [texts[0], (400, f"é {'ab' * 16} " * 3_000), *edge_case_documents(500)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = secret_ownership(spark, str(tmp_path)).collect()
    assert rows_of(row[:6] for row in actual) == rows_of(
        reference_digest(*row) for row in texts
    )
    assert all(sum(row[column] for row in actual) for column in range(1, 4))


def test_ownership_separates_examples_from_live_credentials(spark):
    example_secret = f"token = '{random_value(1)}'"
    live_secret = f"password: {random_value(2)}"
    texts = [
        (n, example_secret, owner)
        for n, owner in enumerate(["a", "b", "c", "d", None, None])
    ]
    texts += [(n, live_secret, "a") for n in (10, 10, 11, 12, 13, 14, 15)]
    texts += [(20, "secret=your_secret_here", "b"), (21, "passwd=aaaabbbbaaaa", "b")]
    findings = scan_secrets(documents(spark, texts), "doc_id", "source")
    assert rows_of(
        findings.groupBy("verdict", "n_owners", "n_repositories").count()
    ) == [
        ("example", 5, 6, 6),
        ("live", 1, 6, 6),
        ("placeholder", 1, 1, 2),
    ]


def test_redacts_only_live_secrets_in_all_formats(spark):
    value = random_value(3, 40)
    digest = hashlib.sha1(b"made up").hexdigest()
    cases = {
        f'é token = "{digest}" and {digest}.': 'é token = "#" and #.',
        f"use ghp_{value} now": "use # now",
        f"eyJ{value}.eyJ{value}.{value}!": "#!",
        f"-----BEGIN PRIVATE KEY-----\n{value}\n-----END": "-----BEGIN PRIVATE KEY-----#-----END",
        rf"-----BEGIN PRIVATE KEY-----\n{value}\n{value}\n--": "-----BEGIN PRIVATE KEY-----#--",
        f"aws_secret_access_key = {value}": "aws_secret_access_key = #",
        f'"SecretKey": "{value}" sort_key={value}': f'"SecretKey": "#" sort_key={value}',
        f"Authorization: Bearer {value}": "Authorization: Bearer #",
        "the Bearer of the access key: nobody": "the Bearer of the access key: nobody",
        f"db://jo:{value}@example.org/": "db://jo:#@example.org/",
        "password = changeme123": "password = changeme123",
        None: None,
    }
    docs = documents(spark, enumerate(cases))
    redacted = redact_secrets(docs, "doc_id", "source", marker="#")
    assert redacted.dtypes == docs.dtypes
    assert [
        (row.text, row.n_chars) for row in redacted.orderBy("doc_id").collect()
    ] == [(text, text and len(text)) for text in cases.values()]
