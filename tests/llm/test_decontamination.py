import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from taktline.llm import decontamination, latent
from taktline.llm.decontamination import (
    LeakCriteria,
    drop_contaminated,
    find_leaks,
    lcs_length,
)
from taktline.llm.documents import identity
from taktline.llm.latent import (
    Passages,
    Vocabulary,
    count_passage_frequencies,
    randomised_svd,
    hash_terms,
)
from taktline.llm.queries import benchmark_leaks, read_table
from tests.helpers import rows_of, table
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    random_text,
    replace_random_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 3), max_size=80)
)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        diagonal = lengths[i, j] + (left[i] == right[j])
        lengths[i + 1, j + 1] = max(diagonal, lengths[i, j + 1], lengths[i + 1, j])
    assert lcs_length(left, right) == lengths[-1, -1]


def test_distributed_svd_matches_dense_svd(spark):
    rng = random.Random(1)
    topics = [[f"t{topic}w{word}" for word in range(12)] for topic in range(4)]
    texts = [
        " ".join(rng.choices(topics[min(n % 7, 3)], k=rng.randrange(90)))
        for n in range(80)
    ]
    queries = Passages.cut(hash_terms(pa.array(texts[:5])))
    docs = documents(spark, enumerate(texts)).repartition(20)
    vocabulary = Vocabulary.fit(
        count_passage_frequencies(docs), queries, common_terms=100
    )
    vectors, values = randomised_svd(
        docs, queries, vocabulary, rank=4, power_iterations=1
    )

    def to_dense_matrix(passages):
        rows = vocabulary.weigh(passages).times(
            np.eye(len(vocabulary.slots), dtype=np.float32)
        )
        assert np.allclose(np.linalg.norm(rows, axis=1), 1)
        return rows / np.sqrt(len(rows))

    matrix = np.vstack(
        [
            to_dense_matrix(Passages.cut(hash_terms(pa.array(texts)))),
            to_dense_matrix(queries),
        ]
    )
    _, expected_values, expected_vectors = np.linalg.svd(matrix)
    assert np.allclose(values, expected_values[:4], rtol=1e-3)
    assert np.allclose(
        np.linalg.norm(expected_vectors[:4] @ vectors, axis=0), 1, atol=1e-3
    )


def test_detects_copies_and_paraphrases_without_false_positives(spark):
    rng = random.Random(2)
    items = [random_text(rng, rng.randrange(15, 90)) for _ in range(150)]

    def pad_with_random_text(passage):
        return f"{random_text(rng, rng.randrange(200))} {passage} {random_text(rng, rng.randrange(200))}"

    copies = [
        pad_with_random_text(item.upper().replace(" ", ",\n", 3)) for item in items
    ]
    paraphrases = [
        pad_with_random_text(replace_random_words(rng, item, 0.25)) for item in items
    ]
    reordered = [
        pad_with_random_text(" ".join(sorted(item.split())))
        for item in items
        if item.count(" ") > 40
    ]
    clean = [*reordered, *(random_text(rng, 500) for _ in range(200))]
    docs = documents(spark, enumerate([*copies, *paraphrases, *clean]))
    leaks = find_leaks(docs, table(spark, list(enumerate(items)), ITEMS_SCHEMA))
    actual = set(rows_of(leaks.select("doc.doc_id", "item_id")))

    assert {(n, n) for n in range(150)} <= actual <= {(n, n % 150) for n in range(300)}
    assert len(actual) - 150 >= 0.95 * 150


def test_retrieval_reaches_90_percent_recall_against_brute_force(spark):
    rng = random.Random(6)
    items = [random_text(rng, rng.randrange(30, 90)) for _ in range(40)]
    injected = [
        replace_random_words(rng, item, fraction)
        for item in items
        for fraction in (0.2, 0.35)
    ]
    injected += [
        " ".join(item.split()[5 : 5 + rng.randrange(13, 26)]) for item in items
    ]
    texts = (
        f"{random_text(rng, rng.randrange(60))} {passage} {random_text(rng, 40)}"
        for passage in injected
    )
    docs = documents(spark, enumerate(texts))
    benchmark = table(spark, [*enumerate(items)], ITEMS_SCHEMA)

    def find_leak_pairs(criteria):
        return set(
            rows_of(
                find_leaks(docs, benchmark, criteria).select("doc.doc_id", "item_id")
            )
        )

    actual = find_leak_pairs(LeakCriteria())
    expected = find_leak_pairs(LeakCriteria(cosine=-np.inf, term_cosine=0))
    assert len(expected) > 100 and actual <= expected
    assert len(actual) >= 0.9 * len(expected)


def common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for left_word in left:
        prev_row = list(lengths)
        for j, right_word in enumerate(right):
            lengths[j + 1] = max(
                prev_row[j] + (left_word == right_word), prev_row[j + 1], lengths[j]
            )
    return lengths[-1]


def contains_fuzzy_match(text, item):
    """Return whether a window 1.5x the item's length contains at least 60% of its words in order."""
    windows = (text[start : start + len(item) * 3 // 2] for start in range(len(text)))
    meets_threshold = (
        common_subsequence(item, window) >= 0.6 * len(item)
        for window in (text, *windows)
    )
    return next(meets_threshold) and any(meets_threshold)


@pytest.mark.parametrize("count", [4_000, 20_000])
def test_large_benchmark_needs_no_extra_passes_and_yields_few_candidates(
    spark, monkeypatch, count
):
    rng = random.Random(count)
    passes = []
    retrievers = []
    items = [random_text(rng, rng.randrange(15, 60)) for _ in range(count)]
    paraphrases = (replace_random_words(rng, item, 0.25) for item in items[:60])
    contaminated = [
        f"{random_text(rng, 30)} {paraphrase} {random_text(rng, 30)}"
        for paraphrase in paraphrases
    ]
    clean = [random_text(rng, 400) for _ in range(40)]
    original_sum = latent._sum_over_passages
    original_fit = decontamination._Retriever.fit
    monkeypatch.setattr(
        latent,
        "_sum_over_passages",
        lambda *args: passes.append(1) or original_sum(*args),
    )
    monkeypatch.setattr(
        decontamination._Retriever,
        "fit",
        lambda *args: retrievers.append(original_fit(*args)) or None,
    )
    docs = documents(spark, enumerate(contaminated + clean))
    benchmark = [*enumerate(items)]
    find_leaks(
        docs, table(spark, benchmark, ITEMS_SCHEMA), LeakCriteria(quote_words=99)
    )
    (retriever,) = retrievers
    assert len(passes) == 2 and len(
        retriever.candidates(hash_terms(pa.array(clean)))
    ) < len(clean)

    # Brute-force all item/text pairs. Prefilter on word overlap, an upper bound on LCS length.
    texts = [(text.split(), set(text.split())) for text in contaminated]
    expected = {
        (doc_id, item_id)
        for item_id, item in enumerate(map(str.split, items))
        for doc_id, (text, vocabulary) in enumerate(texts)
        if sum(map(vocabulary.__contains__, item)) >= 0.6 * len(item)
        and contains_fuzzy_match(text, item)
    }
    batches = docs.select(identity(), "text").toArrow().to_batches()
    leaks = pa.Table.from_batches(retriever.search(batches)).to_pylist()
    actual = {(leak["doc"]["doc_id"], leak["item_id"]) for leak in leaks}
    assert actual <= expected and len(actual) >= 0.9 * len(expected)


def test_short_item_requires_verbatim_match_and_rare_words(spark):
    rng = random.Random(8)
    rare = "Who painted Guernica? Pablo Picasso"
    common = "it is in the a"
    texts = [
        rare,
        f"{random_text(rng, 90)} {rare.upper()} {random_text(rng, 90)}",
        "Pablo Picasso painted it",
    ]
    texts += [f"{random_text(rng, 300)} {common}" for _ in range(10)]
    benchmark = table(spark, [(1, rare), (2, common)], ITEMS_SCHEMA)
    for corpus in (texts, texts[:1]):
        leaks = find_leaks(documents(spark, enumerate(corpus)), benchmark)
        assert (
            rows_of(leaks.select("doc.doc_id", "item_id"))
            == [(0, 1), (1, 1)][: len(corpus)]
        )


def test_flags_reordered_question_only_when_answer_is_present(spark):
    rng = random.Random(3)
    parts = [random_text(rng, LeakCriteria().quote_words - 1) for _ in range(3)]
    items = [(7, " ".join(parts), "Forty-two!")]
    reordered = " ".join(reversed(parts))
    texts = [
        f"{reordered} it is forty two",
        f"{reordered} who knows",
        *(random_text(rng, 300) for _ in range(20)),
    ]
    benchmark = table(spark, items, f"{ITEMS_SCHEMA}, answer string")
    (leak,) = find_leaks(documents(spark, enumerate(texts)), benchmark).collect()
    assert (leak.doc.doc_id, leak.item_id, leak.has_answer) == (
        0,
        7,
        True,
    ) and leak.lcs_share < 0.6


def test_flags_excerpt_of_long_item(spark):
    rng = random.Random(5)
    item = random_text(rng, 400)
    excerpts = [" ".join(item.split()[100 : 100 + size]) for size in (40, 9, *[0] * 20)]
    docs = documents(
        spark, enumerate(f"{random_text(rng, 200)} {excerpt}" for excerpt in excerpts)
    )
    (leak,) = find_leaks(docs, table(spark, [(1, item)], ITEMS_SCHEMA)).collect()
    assert (leak.doc.doc_id, leak.has_quote) == (0, True) and leak.lcs_share < 0.3


def test_flags_all_excerpts_of_13_to_16_words_and_ignores_shorter_ones(spark):
    rng = random.Random(7)
    items = [random_text(rng, rng.randrange(60, 200)) for _ in range(100)]
    texts = []
    for n in range(500):
        item_words = items[n // 5].split()
        size = 12 + n % 5
        start = rng.randrange(len(item_words) - size + 1)
        prefix, suffix = (random_text(rng, rng.randrange(80)) for _ in range(2))
        texts.append(
            " ".join(
                [prefix, "quote", *item_words[start : start + size], "unquote", suffix]
            )
        )
    halves = [" ".join(items[0].split()[start : start + 8]) for start in (0, 8)]
    docs = documents(spark, enumerate([*texts, *halves]))
    leaks = find_leaks(docs, table(spark, [*enumerate(items)], ITEMS_SCHEMA))
    actual = set(rows_of(leaks.select("doc.doc_id", "item_id", "has_quote")))
    assert actual <= {(n, n // 5, True) for n in range(500) if n % 5}
    assert len(actual) == 400


def test_handles_edge_case_rows_with_multi_block_benchmark(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 500)
    rng = random.Random(4)
    items = [random_text(rng, 30) for _ in range(4)]
    item_rows = [
        *enumerate(items[:3]),
        (0, items[0]),
        (None, items[3]),
        (5, None),
        (6, "one"),
    ]
    contaminated = [
        (1, items[0]),
        (1, items[0]),
        (None, items[1]),
        (2, f"{random_text(rng, 30_000)} {items[3]}"),
    ]
    clean = [(1, random_text(rng, 80)), *edge_case_documents(10)]
    actual = drop_contaminated(
        documents(spark, contaminated + clean), table(spark, item_rows, ITEMS_SCHEMA)
    )
    assert rows_of(actual) == rows_of(documents(spark, clean))


def test_empty_benchmark_returns_no_leaks(spark):
    assert find_leaks(
        documents(spark, edge_case_documents(0)), table(spark, [], ITEMS_SCHEMA)
    ).isEmpty()


def test_benchmark_leaks_query_finds_all_substring_matches(spark, data):
    docs, items = (
        read_table(spark, data["medium"], name).collect()
        for name in ("documents", "benchmark")
    )
    exact_matches = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    leaks = benchmark_leaks(spark, data["medium"]).collect()
    assert exact_matches and exact_matches <= {
        (leak.doc_id, leak.item_id) for leak in leaks
    }
    assert min(leak.lcs_share for leak in leaks) > 0.8
