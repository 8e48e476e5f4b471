"""Transducers that deobfuscate text and map output offsets back to the input."""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import unquote

# Cyrillic letters, Greek letters and punctuation that resemble ASCII in upper or lower case.
HOMOGLYPH_MAP = {
    **dict(zip("авекмнорстухіјѕԁһ", "abekmhopctyxijsdh")),
    **dict(zip("αβεζηικμνορτυχ", "abezhikmnoptyx")),
    **dict(zip("‐‑‒–—−。·", "------..")),
}

# The names of the digits 0 to 9, by language.
DIGIT_NAMES = {
    "en": "zero one two three four five six seven eight nine",
    "de": "null eins zwei drei vier fünf sechs sieben acht neun",
    "es": "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "fr": "zéro un deux trois quatre cinq six sept huit neuf",
}

# Repeat count for the digit that follows each of these words.
MULTIPLES = {"double": 2, "triple": 3}


class Edit(NamedTuple):
    """An output span and the input span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


class RewriteResult(NamedTuple):
    """A transducer's output, with its edits in order."""

    text: str
    edits: list[Edit]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of ``text`` back to its span in the input."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, position: int) -> tuple[int, int]:
        if index := bisect_right(self.edits, position, key=lambda edit: edit.start):
            edit = self.edits[index - 1]
            if position < edit.end:
                return edit.source_start, edit.source_end
            position += edit.source_end - edit.end
        return position, position + 1


class Transducer(NamedTuple):
    """A rewrite rule that replaces each match of ``accepts`` with the result of ``emits``."""

    accepts: re.Pattern[str]
    emits: Callable[[re.Match[str]], str]

    def apply(self, text: str) -> RewriteResult:
        """Rewrite ``text`` in one pass from left to right."""
        edits: list[Edit] = []

        def replace_and_record(match: re.Match[str]) -> str:
            replacement = self.emits(match)
            if replacement != match[0]:
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return RewriteResult(self.accepts.sub(replace_and_record, text), edits)


def fold_case(text: str) -> str:
    """Lowercase ``text``, preserving offsets. Only the dotted I would expand to two characters."""
    return text.replace("İ", "I").lower()


def _normalize_character(match: re.Match[str]) -> str:
    character = match[0]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalized = HOMOGLYPH_MAP.get(character) or unicodedata.normalize(
        "NFKC", character
    )
    return normalized.lower() if normalized.isascii() else character


def _decode_spelled_digits(match: re.Match[str]) -> str:
    return _DIGITS_BY_NAME[match["digit"]] * MULTIPLES.get(match["multiple"], 1)


def _build_bracketed_pattern(alternatives: str) -> str:
    return rf" ?[\[({{<] ?(?:{alternatives}) ?[\])}}>] ?"


_DIGITS_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES.values()
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
_DIGIT_PATTERN = "|".join(_DIGITS_BY_NAME)
_MULTIPLE_PATTERN = "|".join(MULTIPLES)
_DOT_PATTERN = (
    _build_bracketed_pattern(r"dot|punkt|punto|point|\.") + "| (?:dot|punkt|punto) "
)
_AT_PATTERN = (
    _build_bracketed_pattern("at|arroba|arobase|@") + "| (?:@|arroba|arobase) "
)
# A bare "at" is a common word, so treat it as "@" only before an obfuscated domain.
_BARE_AT_PATTERN = rf" at (?=[a-z0-9.-]+(?:{_DOT_PATTERN}))|_at_(?=[a-z0-9.-]+_dot_)|-at-(?=[a-z0-9.]+-dot-)"

# Decode HTML character references and percent-encoded "@", "+" and ".".
ESCAPES = Transducer(
    re.compile(
        r"&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|commat|period|plus|nbsp);|%(?:40|2b|2e)"
    ),
    lambda match: fold_case(html.unescape(unquote(match[0]))),
)

# Skip accented Latin letters, which are normal spelling rather than obfuscation.
HOMOGLYPHS = Transducer(re.compile(r"[^\x00-\x7f\xc0-\xff]"), _normalize_character)

# Drop the separators between consecutive spelled-out digits so they form a single number.
SPELLED_DIGITS = Transducer(
    re.compile(
        rf"\b(?:(?P<multiple>{_MULTIPLE_PATTERN})[ -])?(?P<digit>{_DIGIT_PATTERN})\b"
        rf"(?:[ -](?=(?:(?:{_MULTIPLE_PATTERN})[ -])?(?:{_DIGIT_PATTERN})\b))?"
    ),
    _decode_spelled_digits,
)

SPELLED_SIGNS = Transducer(
    re.compile(
        rf"(?=[ \[({{<p_-])(?:({_DOT_PATTERN}|_dot_|-dot-)|({_AT_PATTERN}|{_BARE_AT_PATTERN})|(\bplus (?=[0-9])))"
    ),
    lambda match: ".@+"[match.lastindex - 1],
)

# Input to this chain must already be lowercased with ``fold_case``.
DEOBFUSCATORS = (ESCAPES, HOMOGLYPHS, SPELLED_DIGITS, SPELLED_SIGNS)
