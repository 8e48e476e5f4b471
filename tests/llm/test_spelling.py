import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taktline.llm import spelling
from taktline.llm.edit_scan import SortedWordLists
from taktline.llm.spelling import (
    WORD_PATTERN,
    group_spellings,
    tokenize_words,
    normalize_spelling,
)
from tests.helpers import rows_of, table
from tests.llm.corpora import documents, edge_case_documents


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def build_expected_rows(counts, neighbors):
    """Build the expected ``group_spellings`` rows from each word's count and neighbors."""
    best = {
        word: min(neighbors[word], key=lambda n: (-counts[n], n), default=None)
        for word in counts
    }
    forms = {
        word: form
        for word, form in best.items()
        if counts.get(form, 0) >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return rows_of(
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    )


def brute_force_groups(counts):
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    neighbors = {
        word: [other for other in counts if edit_distance(word, other) == 1]
        for word in counts
    }
    return build_expected_rows(counts, neighbors)


def make_words_df(spark, counts):
    return table(spark, [(word,) for word in Counter(counts).elements()], "word string")


@settings(deadline=None)
@given(
    st.lists(
        st.sets(st.text("ab\0\U0001f600", max_size=5), min_size=1),
        min_size=1,
        max_size=3,
    )
)
def test_scan_matches_brute_force_edit_distance(blocks):
    entries = [
        (block_id, word)
        for block_id, words in enumerate(blocks)
        for word in sorted(words)
    ]
    block_ids, words = zip(*entries)
    scan = SortedWordLists(words, np.diff(block_ids, prepend=-1) != 0)
    assert sorted(zip(*scan.near_words(np.arange(len(words))))) == [
        (i, j)
        for i, j in product(range(len(words)), repeat=2)
        if block_ids[i] == block_ids[j] and edit_distance(words[i], words[j]) == 1
    ]


def test_scan_prunes_prefixes_that_cannot_match(monkeypatch):
    words = sorted(["apple", "apply", *(f"zz{n}" for n in range(5000))])
    calls = []
    next_row = SortedWordLists._next_row
    monkeypatch.setattr(
        SortedWordLists, "_next_row", lambda *args: calls.append(1) or next_row(*args)
    )
    _, neighbors = SortedWordLists(words, np.arange(len(words)) == 0).near_words(
        np.array([0])
    )
    # Six edit-matrix rows for the query word, two after the shared "appl", and two for "zz".
    assert neighbors.tolist() == [1] and len(calls) == 10


@pytest.mark.parametrize("list_words", [4096, 4])
def test_spelling_groups_match_brute_force(spark, monkeypatch, list_words):
    monkeypatch.setattr(spelling, "LIST_WORDS", list_words)
    rng = random.Random(1)
    words = (
        "".join(rng.choices("abé", (4, 4, 1), k=rng.randint(4, 8))) for _ in range(450)
    )
    counts = {word: rng.choice((2, 3, 3, 5, 6, 12, 12, 24, 50, 100)) for word in words}
    expected = brute_force_groups(counts)
    assert rows_of(group_spellings(make_words_df(spark, counts))) == expected
    assert any(form and form != root for _, form, root, *_ in expected)


def test_words_with_common_prefix_are_split_into_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(spelling, "LIST_WORDS", 50)
    words = [
        ("stem" * 5 + "".join(suffix), 3) for suffix in product("abcdef", repeat=4)
    ]
    blocks_df = spelling._build_candidate_blocks(
        table(spark, words, "word string, n long")
    )
    sizes_df = blocks_df.groupBy(spelling._blocking_key()).count()
    assert sizes_df.agg({"count": "max"}).first()[0] <= 50


def test_long_correction_chain_resolves_to_single_root(spark):
    counts = {"b" * step + "a" * (9 - step): 3 * 2**step for step in range(10)}
    groups_df = group_spellings(make_words_df(spark, counts))
    assert rows_of(groups_df) == brute_force_groups(counts)
    assert {row.root for row in groups_df.collect()} == {"b" * 9}


def test_grouping_handles_edge_case_documents(spark):
    long = "y" * 3000
    texts = [
        "HOUSE,house-House 7house house\nhouse",
        "hoÜse hoÜse",
        f"{long} {long}z " * 3,
    ]
    docs = documents(
        spark, [*enumerate(texts), (1, texts[1]), *edge_case_documents(10)]
    )
    assert rows_of(group_spellings(tokenize_words(docs))) == [
        ("house", None, "house", 6, 1, None),
        ("hoÜse", None, "hoÜse", 4, 1, None),
        (long, None, long, 3, 1, None),
        (f"{long}z", None, f"{long}z", 3, 1, None),
    ]
    assert group_spellings(tokenize_words(docs.limit(0))).isEmpty()
    assert group_spellings(
        table(spark, [(None, 1)] * 3, "word string, n int")
    ).isEmpty()


def test_normalization_preserves_case_and_separators(spark):
    # The misspellings are synthetic.
    texts = [
        (1, "conveyor " * 12),
        (2, "Convyor,CONVYOR\n\U0001f600convyor2 convyors; convyor"),
    ]
    docs = documents(spark, texts)
    expected_text = "Conveyor,CONVEYOR\n\U0001f600conveyor2 convyors; conveyor"
    normalized_df = normalize_spelling(docs, group_spellings(tokenize_words(docs)))
    assert rows_of(normalized_df) == rows_of(
        documents(spark, [texts[0], (2, expected_text)])
    )


def test_normalization_matches_regex_substitution_on_edge_case_and_long_texts(spark):
    rng = random.Random(4)
    roots = {"one": "once", "añe": "añejo", "any": "an", "text": "one"}
    tokens = [*roots, "other", " ", ", ", "\n", "7", "\U0001f600"]
    texts = [(n, "".join(rng.choices(tokens, k=n))) for n in (*range(1, 40), 200_000)]
    texts += [(1, "any one"), *edge_case_documents(100)]
    noop_rows = [
        ("one", "ones"),
        ("one", "once"),
        ("other", "other"),
        ("other", None),
        (None, "one"),
    ]
    groups_df = table(spark, [*roots.items(), *noop_rows], "word string, root string")

    def normalize(text):
        return text and re.sub(
            WORD_PATTERN, lambda match: roots.get(match[0], match[0]), text
        )

    docs = documents(spark, texts)
    expected_df = documents(spark, [(n, normalize(text)) for n, text in texts])
    assert rows_of(normalize_spelling(docs, groups_df)) == rows_of(expected_df)
    assert rows_of(normalize_spelling(docs, groups_df.limit(0))) == rows_of(docs)
    assert normalize_spelling(docs.limit(0), groups_df).isEmpty()
