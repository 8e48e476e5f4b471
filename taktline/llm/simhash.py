"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and sharded BK-trees.

Fingerprints are deduplicated first. Two fingerprints within Hamming distance ``r`` match on at
least one of any ``r + 1`` disjoint bit blocks, so there is one tree per value of each block and a
fingerprint probes only the trees it belongs to. Oversized trees are split recursively on their
remaining bits (Manku et al., 2007), which bounds tree size without losing any matches.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from taktline.llm.batches import Batches, as_bytes, slice_batches
from taktline.llm.bktree import BKForest
from taktline.llm.documents import DOC_KEY_FIELD, fetch_rows, identity, text_or_empty
from taktline.operators.components import connected_components
from taktline.operators.lookup import Lookup
from taktline.workspace import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Performance tuning only: these sizes do not affect the result.
TREE_SIZE = 2048
SHARD_SIZE = 4096
_PROBE_BATCH_SIZE = 512


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each component is
    labelled with its minimum id, which is null only if all its ids are null. Null texts and texts
    without words get fingerprint zero and are matched like any other. Duplicate rows each produce
    an output row. Texts are never truncated, and empty input returns no rows.
    """
    members = _group(_compute_fingerprints(docs, shingle_words), max_distance)
    return members.select(
        "doc.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per ``find_near_duplicates`` component, by minimum id."""
    members = _group(_compute_fingerprints(docs, shingle_words), max_distance)
    representatives = members.select(col("keeper").alias("doc")).distinct()
    return fetch_rows(docs, representatives).select("row.*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: a bit is set if over half of the shingle hashes set it."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            hashes = [
                fingerprint(text, shingle_words) for text in as_bytes(batch["text"])
            ]
            yield pa.record_batch(
                {"doc": batch["doc"], "fingerprint": pa.array(hashes, pa.int64())}
            )

    texts = docs.select(identity(), text_or_empty())
    return materialize(
        texts.mapInArrow(fingerprint_batches, f"{DOC_KEY_FIELD}, fingerprint long")
    )


def _group(members: DataFrame, max_distance: int) -> DataFrame:
    """Add the component's representative, ``keeper``, to each (``doc``, ``fingerprint``) row."""
    rank = struct(isnull("doc.doc_id").alias("is_unnamed"), "doc")
    aggs = (F.min("rank").alias("rank"), count("*").alias("size"))
    fingerprints = materialize(
        members.withColumn("rank", rank).groupBy("fingerprint").agg(*aggs)
    )
    roots = connected_components(link_fingerprints(fingerprints, max_distance))
    roots = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    linked = materialize(fingerprints.join(roots, "fingerprint"))

    # Most fingerprints have no edges and form singleton components.
    components = Lookup(linked.groupBy("root").agg(*aggs), ["root"], grows=True)
    min_ranks = components.join(
        linked.select("root", "fingerprint"), rows_per_key="size"
    )
    min_ranks = min_ranks.select("fingerprint", col("rank").alias("best"))
    representative = coalesce("best", "rank").doc.alias("keeper")
    representatives = fingerprints.join(min_ranks, "fingerprint", "left").select(
        "fingerprint", "size", representative
    )
    return Lookup(representatives, ["fingerprint"], grows=True).join(
        members, rows_per_key="size"
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return edges that connect distinct fingerprints as all pairs within ``max_distance`` would.

    Trees are packed into shards, which are broadcast to the probes if their measured size allows.
    Otherwise each shard is shuffled to its own probes. A shard emits at most one edge per
    fingerprint, regardless of how many pairs it finds.
    """
    assignments = _assign_to_trees(fingerprints, max_distance + 1, tree_size)
    assignments, metrics = materialize_with_metrics(assignments, rows=count("*"))
    shard = pmod("tree", lit(metrics["rows"] // SHARD_SIZE + 1)).alias("shard")
    probes = assignments.groupBy(shard).agg(collect_list(struct("*")).alias("members"))

    def build_forests(batches: Batches) -> Batches:
        for batch in batches:
            serialized = [
                BKForest.build(*_unpack_struct_fields(members)).to_bytes()
                for members in batch["members"]
            ]
            yield pa.record_batch(
                {"shard": batch["shard"], "forest": pa.array(serialized, pa.binary())}
            )

    def search_forests(batches: Batches) -> Batches:
        for batch in batches:
            for serialized, members in zip(batch["forest"], batch["members"]):
                forest = BKForest.from_bytes(serialized.as_py())
                yield _find_spanning_links(
                    forest, *_unpack_struct_fields(members), max_distance
                )

    forests = Lookup(
        probes.mapInArrow(build_forests, "shard long, forest binary"), ["shard"]
    )
    return forests.join(probes, skewed=False).mapInArrow(
        search_forests, "one long, other long"
    )


def _unpack_struct_fields(members: pa.ListScalar) -> list[np.ndarray]:
    return [field.to_numpy() for field in members.values.flatten()]


def _assign_to_trees(
    fingerprints: DataFrame, n_blocks: int, tree_size: int
) -> DataFrame:
    """Return one row for each ``fingerprint`` and each ``tree`` it belongs to."""
    if not 1 <= n_blocks <= 64:
        raise ValueError("the distance must be between 0 and 63 bits")
    pending = fingerprints.select(
        lit(0).cast("long").alias("tree"),
        col("fingerprint").alias("free"),
        "fingerprint",
    )
    assigned, free_bits = [], 64
    while block_bits := min(free_bits // n_blocks, 32):
        subtrees = [
            _build_subtree(block * block_bits, block_bits) for block in range(n_blocks)
        ]
        exploded = pending.select(inline(array(*subtrees)), "fingerprint")
        sizes = exploded.groupBy("tree").count()
        oversized_ids = sizes.where(col("count") > tree_size).select("tree")
        oversized = Lookup(oversized_ids, ["tree"], trees=count("*"))
        if not oversized.measured["trees"]:
            pending = exploded
            break
        assigned.append(oversized.join(exploded, "anti"))
        pending = materialize(oversized.join(exploded, "semi"))
        free_bits = free_bits - block_bits
    return reduce(DataFrame.unionByName, [*assigned, pending]).select(
        "tree", "fingerprint"
    )


def _build_subtree(low: int, n_bits: int) -> Column:
    """Build a struct of the subtree id for one block of ``free`` bits and the remaining bits."""
    shifted = shiftrightunsigned("free", low)
    tree_id = xxhash64("tree", lit(low), shifted.bitwiseAND(2**n_bits - 1))
    high_bits = shiftleft(shiftrightunsigned(shifted, n_bits), low)
    remaining_bits = high_bits.bitwiseOR(col("free").bitwiseAND(2**low - 1))
    return struct(tree_id.alias("tree"), remaining_bits.alias("free"))


def _find_spanning_links(
    forest: BKForest, trees: np.ndarray, probes: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Link each fingerprint to the smallest one in its connected component within the shard."""
    nodes = np.unique(probes)
    parent = np.arange(len(nodes))
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        batch = slice(start, start + _PROBE_BATCH_SIZE)
        for probe, match in forest.search(trees[batch], probes[batch], radius):
            _union_components(
                parent, np.searchsorted(nodes, probe), np.searchsorted(nodes, match)
            )
    is_child = nodes[parent] != nodes
    return pa.record_batch({"one": nodes[is_child], "other": nodes[parent[is_child]]})


def _union_components(parent: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    while (is_disjoint := parent[one] != parent[other]).any():
        one = parent[one[is_disjoint]]
        other = parent[other[is_disjoint]]
        np.minimum.at(parent, np.maximum(one, other), np.minimum(one, other))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]
