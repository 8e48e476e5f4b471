"""Audit the replicas of an archive with Merkle trees.

A leaf is the hash of one record's byte range. An inner node hashes up to ``FAN_OUT`` adjacent
ranges, recursively up to one root per file; file roots are grouped by file name hash up to one
root per replica. ``is_sound`` is true for a leaf that matches the index, and for a node whose leaves
all do. Replicas with matching, valid roots are intact. Otherwise only the children of mismatched
or invalid nodes are compared, level by level, down to the corrupt records.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise, starmap

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_and,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lead,
    lit,
    pmod,
    row_number,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from taktline.llm.batches import Batches, to_batch
from taktline.llm.warc import to_arrow_uri
from taktline.workspace import materialize_as_table, materialize_with_metrics

FAN_OUT = 16
RECORDS_PER_RUN = 1024

_READ_BYTES = 2**22
# Domain separation: distinct hash prefixes keep leaves and inner nodes from being confused.
_LEAF_MARK, _NODE_MARK = b"\x00", b"\x01"
_LEAF_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["replica", "file"], pa.utf8()),
        **dict.fromkeys(
            ["rank", "offset", "expected_bytes", "found_bytes"], pa.int64()
        ),
        "digest": pa.binary(),
        "is_sound": pa.bool_(),
    }
)


def audit_replicas(
    index: DataFrame, replicas: Mapping[str, str], fan_out: int = FAN_OUT
) -> DataFrame:
    """Return one row per inconsistent record, keyed by ``replica``, ``file`` and ``offset``.

    ``index`` lists each record's ``file``, ``offset``, ``length`` and, if known, binary ``digest``.
    ``replicas`` maps names to directories. A copy that does not match the index is ``corrupt``, even
    if other copies agree with it. The rest are checked by majority vote: a copy that differs from
    a strict majority is also ``corrupt``, and all are ``disputed`` if there is no such majority.
    ``fault`` is ``missing`` (no file), ``truncated``, ``extended`` or otherwise ``altered``.

    Bytes between records belong to the preceding record, and records of any size are read in
    chunks. Index rows are deduplicated, and those with a null file, offset or length are ignored.
    Intact replicas or an empty index return no rows.
    """
    return find_corrupt_records(build_merkle_trees(index, replicas, fan_out))


def build_merkle_trees(
    index: DataFrame, replicas: Mapping[str, str], fan_out: int = FAN_OUT
) -> list[DataFrame]:
    """Build the replicas' Merkle trees as one DataFrame per level, from leaves to roots.

    Each has ``replica``, ``node``, ``digest``, ``is_sound`` and, below the roots, ``parent``.
    """
    range_cols = ["file", "offset", "length"]
    digest = (
        col("digest")
        if ("digest", "binary") in index.dtypes
        else lit(None).cast("binary")
    )
    records = (
        index.select(*range_cols, digest.alias("digest"))
        .dropna(subset=range_cols)
        .groupBy(range_cols[:2])
    )
    records = records.agg(*(F.max(name).alias(name) for name in ("length", "digest")))
    records = materialize_as_table(records)
    n_files, max_records = (
        records.groupBy("file").count().agg(count("*"), F.max("count")).first()
    )

    by_rank = _node_key(col("node.file"), expr(f"node.rank div {fan_out}"))
    upper_height = max(_tree_height(n_files, fan_out) - 1, 0)
    by_name = _node_key(
        lit(""), pmod(xxhash64("node.file"), lit(fan_out**upper_height))
    )
    levels = []
    nodes = _hash_records(records, replicas)
    for parent in (
        [by_rank] * _tree_height(max_records or 0, fan_out)
        + [by_name]
        + [by_rank] * upper_height
    ):
        levels.append(materialize_as_table(nodes.withColumn("parent", parent)))
        child_digests = sort_array(collect_list(struct("node", "digest")))["digest"]
        hash_input = aggregate(
            child_digests, lit(_NODE_MARK), lambda acc, x: concat(acc, x)
        )
        siblings = levels[-1].groupBy("replica", col("parent").alias("node"))
        is_sound = bool_and("is_sound").alias("is_sound")
        nodes = siblings.agg(unhex(sha2(hash_input, 256)).alias("digest"), is_sound)
    return [*levels, nodes]


def find_corrupt_records(levels: Sequence[DataFrame]) -> DataFrame:
    """Traverse ``build_merkle_trees`` output top-down. See ``audit_replicas`` for the result."""
    frontier = levels[-1]
    for level in reversed(levels[:-1]):
        differs = ((F.min("digest") != F.max("digest")) | ~bool_and("is_sound")).alias(
            "differs"
        )
        parents = (
            frontier.groupBy(col("node").alias("parent")).agg(differs).where("differs")
        )
        parents, metrics = materialize_with_metrics(parents, nodes=count("*"))
        if not metrics["nodes"]:
            frontier = levels[0].limit(0)
            break
        frontier = level.join(parents, "parent", "semi")

    by_record = Window.partitionBy("node")
    by_digest = Window.partitionBy("node", "digest")
    n_valid = count_if("is_sound")
    votes = frontier.withColumns(
        {"voters": n_valid.over(by_record), "votes": n_valid.over(by_digest)}
    )
    is_resolved = ~col("is_sound") | (
        2 * F.max("votes").over(by_record) > col("voters")
    )
    classified = votes.withColumn(
        "verdict", when(is_resolved, "corrupt").otherwise("disputed")
    )
    actual = col("found_bytes")
    expected = col("expected_bytes")
    fault = when(actual.isNull(), "missing").when(actual < expected, "truncated")
    fault = fault.when(actual > expected, "extended").otherwise("altered")
    inconsistent = classified.where(2 * col("votes") <= col("voters"))
    return inconsistent.select(
        "replica", "file", "offset", "verdict", fault.alias("fault")
    )


def _node_key(file: Column, rank: Column) -> Column:
    return struct(file.alias("file"), rank.cast("long").alias("rank"))


def _tree_height(n_leaves: int, fan_out: int) -> int:
    height = 0
    while fan_out**height < n_leaves:
        height += 1
    return height


def _hash_records(records: DataFrame, replicas: Mapping[str, str]) -> DataFrame:
    """Compute leaf hashes. Tasks read runs of adjacent records to hash large files in parallel."""
    uris = {
        name: to_arrow_uri(records.sparkSession, path)
        for name, path in replicas.items()
    }
    file_window = Window.partitionBy("file").orderBy("offset")
    ranges = records.withColumns(
        {
            "rank": row_number().over(file_window) - 1,
            "next": lead("offset").over(file_window),
        }
    )
    runs = ranges.groupBy("file", expr(f"rank div {RECORDS_PER_RUN}").alias("run"))
    run_ranges = sort_array(
        collect_list(struct("rank", "offset", "length", "next", "digest"))
    )
    runs, metrics = materialize_with_metrics(
        runs.agg(run_ranges.alias("ranges")), runs=count("*")
    )

    def hash_runs(batches: Batches) -> Batches:
        for run in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            leaves = [
                (replica, run["file"], *leaf)
                for replica, uri in uris.items()
                for leaf in _hash_ranges(uri, run["file"], run["ranges"])
            ]
            yield to_batch(leaves, _LEAF_SCHEMA)

    # Repartition explicitly: each small row triggers heavy I/O, which Spark cannot infer from size.
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    repartitioned = runs.repartition(
        max(parallelism, metrics["runs"] // 16), "file", "run"
    )
    leaves = repartitioned.mapInArrow(hash_runs, from_arrow_schema(_LEAF_SCHEMA))
    return leaves.withColumn("node", _node_key(col("file"), col("rank"))).drop("rank")


def _hash_ranges(uri: str, name: str, ranges: Sequence[dict]) -> Iterator[tuple]:
    """Hash each range, extending the file's first and last ranges so every byte is covered."""
    fs, root = FileSystem.from_uri(uri)
    exists = fs.get_file_info(f"{root}/{name}").is_file
    with (
        fs.open_input_file(f"{root}/{name}") if exists else pa.BufferReader(b"")
    ) as file:
        size = file.size()

        def hash_range(start: int, end: int) -> bytes:
            digest, end = hashlib.sha256(), min(end, size)
            for position in range(start, end, _READ_BYTES):
                digest.update(file.read_at(min(_READ_BYTES, end - position), position))
            return digest.digest()

        for rank, offset, length, next_offset, expected_digest in map(
            dict.values, ranges
        ):
            start, end = offset if rank else 0, min(next_offset or size, size)
            before, record_digest, after = starmap(
                hash_range, pairwise((start, offset, offset + length, end))
            )
            leaf = hashlib.sha256(
                _LEAF_MARK + offset.to_bytes(8, "big") + before + record_digest + after
            )
            expected_bytes = (next_offset or offset + length) - start
            found_bytes = max(end - start, 0) if exists else None
            is_sound = found_bytes == expected_bytes and expected_digest in (
                None,
                record_digest,
            )
            yield rank, offset, expected_bytes, found_bytes, leaf.digest(), is_sound
