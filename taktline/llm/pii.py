"""Detect and redact personally identifiable information (PII), including obfuscated forms.

Each text is scanned as written, and again after a chain of transducers has normalised it. Spans in
the normalised text are mapped back through the chain, so all offsets refer to the source text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import from_arrow_type

from taktline.llm.documents import redact, rewrite_texts, text_or_empty
from taktline.llm.transducers import DEOBFUSCATORS, Transducer, fold_case

REDACTION_MARKER = "[PRIVATE]"

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.utf8(),
            "disguised": pa.bool_(),
        }
    )
)


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(found: str) -> bool:
    digits = _extract_digits(found)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(found: str) -> bool:
    return 10 <= len(_extract_digits(found)) <= 15


class Detector(NamedTuple):
    """A ``pattern`` that captures PII in group 1, and a ``cue`` substring every such match has."""

    cue: str
    pattern: re.Pattern[str]
    is_valid: Callable[[str], bool] = bool


# The second alternative consumes runs that do not start a match, which keeps the search linear.
_EMAIL_PATTERN = (
    r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
)
DETECTORS = {
    "email": Detector("@", re.compile(_EMAIL_PATTERN)),
    "ip": Detector(
        ".", re.compile(r"(?=[0-9])(?:([0-9]+(?:\.[0-9]+){3})|[0-9]+)"), _is_ip_address
    ),
    "card": Detector("", re.compile(r"([0-9](?:[ -]?[0-9])+)"), _is_card_number),
    "phone": Detector("+", re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"), _is_phone_number),
}
PII_KINDS = tuple(DETECTORS)


def find_personal_data(
    docs: DataFrame, deobfuscators: Sequence[Transducer] = DEOBFUSCATORS
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of PII detected in its text.

    Spans are structs of ``start``, ``end``, ``kind`` and ``disguised``. Offsets are in code points
    and the end is exclusive. Matches of each kind are leftmost and non-overlapping, and a match
    that fails validation is dropped without a retry. A span is ``disguised`` if it is detected only
    in the normalised text; it may overlap plain spans. Null and empty texts have no spans, and
    duplicate rows each get a result. Texts are never truncated, and empty input returns no rows.
    """
    return docs.select("doc_id", _spans_column(deobfuscators))


def redact_personal_data(
    docs: DataFrame,
    marker: str = REDACTION_MARKER,
    deobfuscators: Sequence[Transducer] = DEOBFUSCATORS,
) -> DataFrame:
    """Return all rows, replacing the spans detected by ``find_personal_data`` with ``marker``."""
    rows = docs.select(struct("*").alias("row"), _spans_column(deobfuscators))
    return rewrite_texts(rows, partial(redact, marker=marker))


def _spans_column(deobfuscators: Sequence[Transducer]) -> Column:
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_find_spans(text.as_py(), deobfuscators) for text in texts], _SPANS_TYPE
        )

    return arrow_udf(detect_spans, from_arrow_type(_SPANS_TYPE))(text_or_empty()).alias(
        "spans"
    )


def _find_spans(
    text: str, deobfuscators: Sequence[Transducer]
) -> list[tuple[int, int, str, bool]]:
    obfuscated_by_span = dict.fromkeys(_run_detectors(text), False)
    text, rewrites = fold_case(text), []
    for transducer in deobfuscators:
        rewrites.append(transducer.apply(text))
        text = rewrites[-1].text
    if any(rewrite.edits for rewrite in rewrites):
        for start, end, kind in _run_detectors(text):
            for rewrite in reversed(rewrites):
                start, end = rewrite.source_span(start, end)
            obfuscated_by_span.setdefault((start, end, kind), True)
    return sorted(
        (*span, is_obfuscated) for span, is_obfuscated in obfuscated_by_span.items()
    )


def _run_detectors(text: str) -> Iterator[tuple[int, int, str]]:
    for kind, (cue, pattern, is_valid) in DETECTORS.items():
        if cue in text:
            for match in pattern.finditer(text):
                if match[1] and is_valid(match[1]):
                    yield *match.span(), kind
