import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view

from taktline.llm import collisions, substrings
from taktline.llm.batches import HashedWords, hash_words, mix64
from taktline.llm.collisions import build_window_records
from taktline.llm.compact_windows import build_compact_windows, find_similar_runs
from taktline.llm.intervals import find_overlaps
from taktline.llm.substrings import find_repeated_passages, remove_repeated_passages
from tests.helpers import rows_of, table
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    random_text,
    replace_random_words,
    split_words,
    words,
)

LONG_WORDS = st.text("abÄ\0", max_size=3).map(lambda suffix: "x" * 47 + suffix)
TEXTS = st.lists(st.text("aAbé\0 \n", max_size=20) | LONG_WORDS, max_size=8).map(
    " ".join
)


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_hashes_match_if_and_only_if_words_are_equal(texts):
    hashed = hash_words(pa.array(texts))
    pairs = {
        pair
        for index, text in enumerate(texts)
        for pair in zip(
            split_words(text, lower=True), hashed.of(index).tolist(), strict=True
        )
    }
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


def test_compact_windows_match_cartesian_tree_nodes_of_at_least_span_width():
    shingles = np.random.default_rng(1).integers(0, 2**64, 400, np.uint64)
    span = 12
    values = mix64(shingles ^ mix64(np.ones(1, np.uint64)))

    def iter_nodes(low, high):
        if high - low >= span:
            root = low + int(values[low:high].argmin())
            yield from iter_nodes(low, root)
            yield root, max(low, root - span + 1), min(root, high - span)
            yield from iter_nodes(root + 1, high)

    (windows,) = build_compact_windows(
        HashedWords(shingles, np.array([0, 400])), span, hashes=1
    )
    assert list(zip(windows.centre, windows.first, windows.last)) == list(
        iter_nodes(0, 400)
    )


def test_collisions_match_naive_grouping_with_skewed_signatures(spark, monkeypatch):
    monkeypatch.setattr(collisions, "CHUNK_WINDOWS", 100)
    rng = random.Random(1)
    signatures = [
        *[-1] * 40,
        *(rng.choice((0, rng.randrange(150))) for _ in range(600)),
    ]
    rows = [(signature, rng.randrange(90), n) for n, signature in enumerate(signatures)]
    buckets, expected = defaultdict(list), []
    for signature, *window in sorted(rows):
        buckets[signature].append(window)
    for bucket in buckets.values():
        for doc_id, centre in bucket:
            earlier = [window for window in bucket if window[0] < doc_id and centre % 2]
            origins = bucket[:1] if len(bucket) > 3 else earlier
            expected += [
                (doc_id, origin, pos - centre, len(bucket)) for origin, pos in origins
            ]

    def generate_windows(batches):
        for batch in batches:
            signature, doc_id, centre = (column.to_numpy() for column in batch.columns)
            records = build_window_records(
                signature, doc_id=doc_id, centre=centre, seeks=centre % 2
            )
            yield from np.array_split(records, 9)

    windows_df = table(spark, rows, "signature long, doc_id long, centre int").coalesce(
        2
    )
    result_df = collisions.find_collisions(
        windows_df, generate_windows, len(rows), few=3
    )
    assert rows_of(
        result_df.select("doc_id", "origin_id", "shift", "holders")
    ) == rows_of(expected)


def test_overlaps_match_per_position_counts(spark):
    rng = random.Random(1)
    starts = (
        (rng.choice((0, 0, rng.randrange(9))), rng.randrange(9000))
        for _ in range(25_000)
    )
    rows = [(doc_id, first, first + rng.randrange(4)) for doc_id, first in starts]
    depths = Counter(
        (doc_id, i) for doc_id, first, last in rows for i in range(first, last + 1)
    )
    intervals_df = table(spark, rows, "doc_id long, first int, last int")
    overlaps = find_overlaps(intervals_df, ["doc_id"], 2).collect()
    positions = covered((doc_id, first, last + 1) for doc_id, first, last in overlaps)
    assert positions == {position for position, depth in depths.items() if depth >= 2}
    assert not any((doc_id, last + 1) in positions for doc_id, _, last in overlaps)


def passages(texts):
    """Yield the document ID, start offset, words and shingle hashes of each 50-word window."""
    for doc_id, text in texts:
        tokens = split_words(text, lower=True)
        for start in range(len(tokens) - 49):
            window = tuple(tokens[start : start + 50])
            yield doc_id, start, window, {hash(window[i : i + 5]) for i in range(46)}


def covered(spans):
    return {
        (doc_id, position)
        for doc_id, start, end in spans
        for position in range(start, end)
    }


def test_repeated_spans_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substrings, "PIECE_PASSAGES", 40)
    rng = random.Random(2)
    shared = [random_text(rng, size) for size in (30, 50, 60, 120, 150)]
    texts = [
        (
            n,
            f"{random_text(rng, n)} {replace_random_words(rng, shared[n % 5], n % 3 / 100)} {random_text(rng, 25 - n)}",
        )
        for n in range(25)
    ]
    windows = list(passages(texts))
    exact_matches, near_matches = [], []
    for doc_id, start, tokens, shingles in windows:
        earlier = [
            other
            for other in windows
            if other[0] < doc_id and not shingles.isdisjoint(other[3])
        ]
        if any(other[2] == tokens for other in earlier):
            exact_matches.append((doc_id, start, start + 50))
        if any(
            len(shingles & other[3]) >= 0.8 * len(shingles | other[3])
            for other in earlier
        ):
            near_matches.append((doc_id, start, start + 50))

    null_id_span = (None, 0, len(split_words(texts[4][1])))
    exact_matches, near_matches = [*exact_matches, null_id_span], [
        *near_matches,
        null_id_span,
    ]
    docs = documents(
        spark, [*texts, texts[9], (None, texts[4][1]), *edge_case_documents(100)]
    )
    actual = covered(
        find_repeated_passages(docs)
        .select("doc_id", "start_word", "end_word")
        .collect()
    )
    assert covered(exact_matches) < actual <= covered(near_matches)
    interior = covered(
        (doc_id, start + 5, end - 5) for doc_id, start, end in near_matches
    )
    assert len(actual & interior) >= 0.99 * len(interior)


def test_earlier_partial_match_does_not_mask_duplicate(spark):
    rng, texts = random.Random(3), []
    for _ in range(30):
        passage = words(rng, 50)
        for variant in (passage[:43], passage, passage):
            delimiter = f"own{len(texts)}"
            texts.append(
                " ".join(
                    [*words(rng, 60), delimiter, *variant, delimiter, *words(rng, 60)]
                )
            )
    actual = find_repeated_passages(documents(spark, enumerate(texts))).collect()
    assert sorted(actual) == [
        (n + 2, n + 1, 61, 111, 61, 111, 1.0) for n in range(0, 90, 3)
    ]


def test_near_duplicates_after_partial_copies_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substrings, "HOLDERS_AT_ONCE", 2)
    rng, texts, expected = random.Random(6), [], set()
    for _ in range(60):
        # Synthetic near-duplicates: one with a changed word, and one similar only to that copy.
        passage = words(rng, 50)
        edited = [*passage[:25], "changed", *passage[26:]]
        for variant in (
            passage[7:],
            passage[:43],
            passage,
            edited,
            [*edited[:9], "x", *edited[10:]],
        ):
            padding = [f"own{len(texts)}x{n}" for n in range(rng.randrange(12))]
            texts.append((len(texts), " ".join([*padding, *variant, *padding[::-1]])))
        windows = list(passages(texts[-5:]))
        expected |= {
            (doc_id, origin_id)
            for doc_id, _, _, left in windows
            for origin_id, _, _, right in windows
            if origin_id < doc_id and len(left & right) >= 0.8 * len(left | right)
        }
    actual = find_repeated_passages(documents(spark, texts)).select(
        "doc_id", "origin_id"
    )
    actual = set(rows_of(actual))
    assert actual <= expected and len(actual) == len(expected) == 120


@given(*[st.lists(st.integers(0, 7), min_size=6, max_size=20).map(np.uint32)] * 2)
def test_similar_runs_match_brute_force_jaccard(left, right):
    span, threshold = 6, 0.6
    starts = range(min(len(left), len(right)) - span + 1)
    shingle_sets = [(set(left[i : i + span]), set(right[i : i + span])) for i in starts]
    runs = find_similar_runs(left, right, span, threshold)
    assert [i for run in runs for i in range(run.first, run.last + 1)] == [
        i
        for i, (a, b) in enumerate(shingle_sets)
        if len(a & b) / len(a | b) >= threshold
    ]


def test_passages_that_share_no_shingle_are_not_similar():
    left = np.arange(20, dtype=np.uint32)
    disjoint, shifted = left + 100, np.roll(left, 10)
    for right in (disjoint, shifted):
        assert list(find_similar_runs(left, right, span=6, least=0.6)) == []


def test_templated_documents_have_few_candidates_and_high_recall(spark, monkeypatch):
    compare, pair_counts = substrings._compare, []
    monkeypatch.setattr(
        substrings,
        "_compare",
        lambda *args: pair_counts.append(args[0].count()) or compare(*args),
    )

    def measure_candidates_per_form(count):
        # Synthetic forms in which every third word takes one of three values. Every tenth form
        # copies an earlier one with one value changed; the other forms could mask its origin.
        rng, forms = random.Random(count), []
        for doc_id in range(count):
            form = [
                f"w{i}v{rng.randrange(3) if i % 3 == 0 else ''}" for i in range(100)
            ]
            if doc_id % 10 == 9:
                form = [*(origin := rng.choice(forms))[:48], "other", *origin[49:]]
            forms.append(form)
        pair_counts.clear()
        actual = find_repeated_passages(
            documents(spark, enumerate(map(" ".join, forms)))
        )
        actual = {row.doc_id for row in actual.collect()}

        shingles = np.array(
            [[hash(tuple(f[i : i + 5])) for i in range(96)] for f in forms]
        )
        matches = sliding_window_view(shingles[:, None] == shingles, 46, axis=2)
        expected = {
            n for n in range(1, count) if matches[n, :n].sum(axis=2).max() >= 41
        }
        assert actual <= expected and len(actual) >= 0.95 * len(expected)
        return sum(pair_counts) / count

    # All forms share shingles, so pairing every collision would give hundreds of candidates each.
    assert measure_candidates_per_form(800) < 25


def test_distinguishes_documents_with_duplicate_or_null_ids(spark):
    rng = random.Random(5)
    passage, null_id_passage, *unique_texts = (random_text(rng, 60) for _ in range(6))
    cases = [
        (1, passage, passage),
        (2, f"one {passage}", "one "),
        (2, f"one two {passage}", "one two "),
        *((2, text, text) for text in unique_texts),
        (None, f"{null_id_passage} three", "three"),
        (9, null_id_passage, null_id_passage),
    ]
    docs = documents(spark, (case[:2] for case in cases))
    assert rows_of(find_repeated_passages(docs, with_origins=True)) == [
        (1, 1, 0, 60, 0, 60, 1.0),
        (2, 1, 1, 61, 0, 60, 1.0),
        (2, 1, 2, 62, 0, 60, 1.0),
        (9, 9, 0, 60, 0, 60, 1.0),
        (None, 9, 0, 60, 0, 60, 1.0),
    ]
    cleaned_df = remove_repeated_passages(docs).select("doc_id", "text")
    assert rows_of(cleaned_df) == rows_of(
        (doc_id, expected) for doc_id, _, expected in cases
    )


def test_removal_keeps_the_first_occurrence_and_all_other_words(spark):
    rng = random.Random(4)
    passage = random_text(rng, 70)
    long_text = random_text(rng, 20_000)
    cases = [
        (f"first {passage} kept", f"first {passage} kept"),
        (f" Ünique\nstart\t{passage.replace('a', 'A')}\nend ", " Ünique\nstart\tend "),
        (long_text, long_text),
        (long_text, ""),
        ("echo " * 80, "echo " * 80),
        ("echo " * 80, ""),
        (None, None),
    ]
    docs = documents(spark, enumerate(text for text, _ in cases))
    cleaned_df = remove_repeated_passages(docs)
    assert cleaned_df.dtypes == docs.dtypes
    assert [row.text for row in cleaned_df.orderBy("doc_id").collect()] == [
        expected for _, expected in cases
    ]
