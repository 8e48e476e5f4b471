"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import accumulate, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.helpers import table

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

_SYLLABLES = "ba ke li mo nu pa re si to vü za ñe gi do fu".split()
_WORDS = [
    *"the of and to a in is that it for".split(),
    *(
        "".join(syllables)
        for length in (2, 3, 4)
        for syllables in product(_SYLLABLES, repeat=length)
    ),
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(_WORDS) + 1)))

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "doc row spans kind count rank verdict fingerprint unit weight epoch first file".split()


def words(rng: random.Random, count: int) -> list[str]:
    return rng.choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=count)


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(words(rng, word_count))


def replace_random_words(rng: random.Random, text: str, fraction: float) -> str:
    """Replace the given fraction of the words in ``text`` with random words."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), round(fraction * len(tokens))):
        tokens[index] = rng.choice(_WORDS)
    return " ".join(tokens)


def split_words(text: str | None, *, lower: bool = False) -> list[str]:
    """Reference tokenizer: split on ASCII whitespace, optionally lowercasing A-Z."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def documents(
    spark, texts: Iterable[tuple], *, add_conflicting_columns: bool = True
) -> DataFrame:
    """Build a documents table from ``(doc_id, text[, source])`` rows, in up to three partitions."""
    rows = [
        (doc_id, text, None, source[0] if source else "web", text and len(text) or None)
        for doc_id, text, *source in texts
    ]
    docs = table(spark, rows, COLUMNS).coalesce(3)
    return (
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
        if add_conflicting_columns
        else docs
    )


def edge_case_documents(first_id: int) -> list[tuple]:
    """Return rows every operator must handle: null, empty or blank text, a duplicate, a null ID."""
    texts = [None, "", " \t\n", "one", "a\u00a0b \U0001f600\x0bÉ\x85c", "x" * 50_000]
    rows = list(enumerate(texts, start=first_id))
    return [*rows, rows[3], (None, "a text without any id")]
