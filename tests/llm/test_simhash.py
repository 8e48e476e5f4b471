import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from taktline.llm import simhash
from taktline.llm.bktree import BKForest
from taktline.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from taktline.operators import lookup
from tests.helpers import rows_of, table
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    random_text,
    replace_random_words,
    split_words,
)

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    tokens = split_words(text, lower=True)
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return sum(1 << bit for bit in majority_bits)


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_near_pairs(fingerprints, radius=3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= radius
    ]


def make_clustered_fingerprints(seed):
    """Generate signed fingerprints that form a dense cluster, chains and isolated points."""
    rng = random.Random(seed)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    fingerprints = [flip_random_bits(centre, rng.randrange(6)) for _ in range(150)]
    for _ in range(150):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice((3, 3, 3, 4, 30)))
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_bk_forest_radius_search_matches_brute_force(radius):
    fingerprints = make_clustered_fingerprints(1)
    forest = BKForest.from_bytes(
        BKForest.build(fingerprints % 3, fingerprints).to_bytes()
    )
    actual = [
        pair
        for level in forest.search(fingerprints % 3, fingerprints, radius)
        for pair in zip(*level)
    ]
    expected = [
        (a, b)
        for a, b in find_near_pairs(fingerprints.tolist(), radius)
        if a % 3 == b % 3
    ]
    assert sorted(pair for pair in actual if pair[0] < pair[1]) == expected


def test_split_trees_and_shuffled_shards_preserve_connected_components(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 2_000)
    monkeypatch.setattr(simhash, "SHARD_SIZE", 100)
    fingerprints = make_clustered_fingerprints(2).tolist()
    df = table(spark, [(value,) for value in fingerprints], "fingerprint bigint")
    edges = link_fingerprints(df, tree_size=30).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_near_pairs(fingerprints)
    )


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(3)
    originals = [random_text(rng, 600) for _ in range(6)]
    variants = [
        replace_random_words(rng, rng.choice(originals), rng.choice((0, 0.002, 0.01)))
        for _ in range(50)
    ]
    texts = [
        *enumerate([*variants, "Two WORDS", "two\nwords", "a b c d"]),
        *edge_case_documents(100),
    ]
    texts.append((None, variants[0]))
    fingerprints = [reference_fingerprint(text) for _, text in texts]
    components = connected_components(fingerprints, find_near_pairs(set(fingerprints)))

    def get_min_doc_id(value):
        ids = (
            doc_id
            for (doc_id, _), other in zip(texts, fingerprints)
            if other in components[value]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    docs = documents(spark, texts)
    actual = [
        (doc_id, value & ALL_BITS, group_id)
        for doc_id, value, group_id in find_near_duplicates(docs).collect()
    ]
    expected = [
        (row[0], value, get_min_doc_id(value))
        for row, value in zip(texts, fingerprints)
    ]
    assert rows_of(actual) == rows_of(expected)
    assert any(len(members) > 2 for members in components.values())

    deduplicated = drop_near_duplicates(docs).collect()
    assert set(deduplicated) <= set(docs.collect()) and len(deduplicated) == len(
        set(components.values())
    )
    assert {row.doc_id for row in deduplicated} == set(
        map(get_min_doc_id, fingerprints)
    )
