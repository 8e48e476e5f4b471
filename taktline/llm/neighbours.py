"""Approximate nearest neighbour search by inner product, using one pruned graph per shard.

The index is a regular table with one row per node, so it can be persisted and reused. Every query
block searches every shard, and Spark merges the per-shard top-k results. See ``vectors`` for which
rows are excluded. Zero vectors are also excluded here, as they score the same against every vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exists, struct, zeroifnull

from taktline.llm.batches import expand_ranges
from taktline.llm.pruned_graph import NO_NODE, Graph, GraphConfig, build_graph
from taktline.llm.vectors import (
    PartitionedVectors,
    top_k_by_score,
    partition_vectors,
    to_padded_matrices,
    map_partition_pairs,
    select_valid_vectors,
)
from taktline.workspace import materialize_as_table

INDEX_COLUMNS = """shard long, node int, vec_ids array<long>, vector array<double>,
    edges array<int>, is_entry boolean"""

SHARD_ROWS = 16_384
QUERIES_PER_BLOCK = 4096

# Queries in a batch share one visited matrix, which takes one byte per (query, node) pair.
_QUERY_BATCH_SIZE = 128


def build_index(
    embeddings: DataFrame,
    config: GraphConfig = GraphConfig(),
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Build the index. Duplicate vectors in a shard share one node that lists their ``vec_ids``."""

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        vectors, node_idx, counts = np.unique(
            *to_padded_matrices(rows), axis=0, return_inverse=True, return_counts=True
        )
        graph = build_graph(vectors, config)
        nodes = np.arange(len(vectors), dtype=np.int32)
        ids = rows["vec_id"].to_numpy()[np.argsort(node_idx, kind="stable")]
        return pa.table(
            {
                "shard": rows["shard"][: len(nodes)],
                "node": nodes,
                "vec_ids": pa.ListArray.from_arrays(np.cumsum([0, *counts]), ids),
                "vector": _to_list_array(vectors),
                "edges": _to_list_array(graph.edges),
                "is_entry": np.isin(nodes, graph.entries),
            }
        )

    shards = partition_vectors(
        _filter_searchable_vectors(embeddings), shard_rows
    ).rows.withColumnRenamed("part", "shard")
    return materialize_as_table(
        shards.groupBy("shard").applyInArrow(build_shard, INDEX_COLUMNS)
    )


def extend_index(
    index: DataFrame,
    embeddings: DataFrame,
    config: GraphConfig = GraphConfig(),
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return the index with new ids added. Ids already in the index keep their existing vectors.

    New rows go into new shards. If the last shard is less than half full it is merged with them, so
    frequent small appends do not create many small shards. No other shard is rebuilt.
    """
    indexed = _get_indexed_embeddings(index)
    last_shard = (
        indexed.groupBy("shard").count().agg(F.max(struct("shard", "count"))).first()[0]
    )
    first_new_shard = (
        last_shard["shard"] + (2 * last_shard["count"] >= shard_rows)
        if last_shard
        else 0
    )
    incoming = _filter_searchable_vectors(embeddings).toDF("vec_id", "embedding")
    new_rows = incoming.join(indexed.select("vec_id").hint("merge"), "vec_id", "anti")
    shard = col("shard")
    new_shards = build_index(
        new_rows.union(indexed.where(shard >= first_new_shard).drop("shard")),
        config,
        shard_rows,
    )
    return index.where(shard < first_new_shard).unionByName(
        new_shards.withColumn("shard", shard + first_new_shard)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = 160,
    *,
    include_self: bool = False,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours by inner product for each ``query_id``.

    Results are numbered by ``rank``, with ties going to the smaller ``vec_id``. The ``score`` is
    exact in double precision. A row with the query's id is skipped unless ``include_self`` is set.
    A larger ``beam_width`` improves recall. An empty index or query set returns no rows.
    """

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        query_vectors, vectors = to_padded_matrices(block, shard)
        edges = (
            shard["edges"].combine_chunks().flatten().to_numpy().reshape(len(shard), -1)
        )
        graph = Graph(vectors, edges, np.flatnonzero(shard["is_entry"].to_numpy()))
        ids_by_node = shard["vec_ids"].combine_chunks()
        query_ids = block["vec_id"].to_numpy()
        offsets = ids_by_node.offsets.to_numpy()
        ids = ids_by_node.values.to_numpy()
        # Duplicate vectors tie on score, so only a node's smallest ids can reach the top k.
        sizes = np.minimum(np.diff(offsets), k + 1)

        def search_batch(batch: slice) -> pa.Table:
            neighbours = graph.search(query_vectors[batch], max(beam_width, k + 1))
            query_idx, beam_idx = np.nonzero(neighbours != NO_NODE)
            nodes = neighbours[query_idx, beam_idx]
            scores = _inner_products(query_vectors[batch], query_idx, vectors, nodes)
            hit_idx, member_idx = expand_ranges(offsets[nodes], sizes[nodes])
            hits = (
                query_ids[batch][query_idx[hit_idx]],
                ids[member_idx],
                scores[hit_idx],
            )
            return _select_top_hits(
                *(column[include_self | (hits[0] != hits[1])] for column in hits), k
            )

        batch_starts = range(0, len(block), _QUERY_BATCH_SIZE)
        return pa.concat_tables(
            search_batch(slice(start, start + _QUERY_BATCH_SIZE))
            for start in batch_starts
        )

    num_shards = index.agg(zeroifnull(F.max("shard")) + 1).first()[0]
    shard_hits = map_partition_pairs(
        partition_vectors(_filter_searchable_vectors(queries), QUERIES_PER_BLOCK),
        PartitionedVectors(index.withColumnRenamed("shard", "part"), num_shards),
        search_shard,
        "query_id long, vec_id long, score double",
    )
    return top_k_by_score(shard_hits, ["query_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int = 20, beam_width: int = 160
) -> DataFrame:
    """Compute recall@k for each ``query_id`` at the given ``beam_width``.

    The ground truth comes from a brute-force search, so tune the beam width on a small query set.
    A row that ties with the last true neighbour counts as a true neighbour. ``recall`` is
    ``n_found / n_true``. A query with no other row in the index is omitted from the result.
    """

    def brute_force_search(block: pa.Table, part: pa.Table) -> pa.Table:
        query_vectors, vectors = to_padded_matrices(block, part)
        query_ids = block["vec_id"].to_numpy()
        ids = part["vec_id"].to_numpy()
        num_candidates = min(k + 1, len(part))

        def search_batch(batch: slice) -> pa.Table:
            top_idx = np.argpartition(
                query_vectors[batch] @ vectors.T, -num_candidates
            )[:, -num_candidates:]
            query_idx = np.repeat(np.arange(len(top_idx)), num_candidates)
            vector_idx = top_idx.ravel()
            scores = _inner_products(
                query_vectors[batch], query_idx, vectors, vector_idx
            )
            hits = query_ids[batch][query_idx], ids[vector_idx], scores
            return _select_top_hits(*(column[hits[0] != hits[1]] for column in hits), k)

        batch_starts = range(0, len(block), _QUERY_BATCH_SIZE)
        return pa.concat_tables(
            search_batch(slice(start, start + _QUERY_BATCH_SIZE))
            for start in batch_starts
        )

    scored = map_partition_pairs(
        partition_vectors(_filter_searchable_vectors(queries), QUERIES_PER_BLOCK),
        partition_vectors(
            _get_indexed_embeddings(index).selectExpr("vec_id", "embedding AS vector"),
            SHARD_ROWS,
        ),
        brute_force_search,
        "query_id long, vec_id long, score double",
    )
    ground_truth = top_k_by_score(scored, ["query_id"], k).groupBy("query_id")
    ground_truth = ground_truth.agg(
        count("*").alias("n_true"), F.min("score").alias("least")
    )
    retrieved = search_index(index, queries, k, beam_width).hint("merge")
    return (
        ground_truth.join(retrieved, "query_id", "left")
        .groupBy("query_id", "n_true")
        .agg(count_if(col("score") >= col("least")).alias("n_found"))
        .withColumn("recall", col("n_found") / col("n_true"))
    )


def _get_indexed_embeddings(index: DataFrame) -> DataFrame:
    """Return the ``shard``, ``vec_id`` and ``embedding`` of every indexed row."""
    return index.selectExpr(
        "shard", "explode(vec_ids) AS vec_id", "vector AS embedding"
    )


def _filter_searchable_vectors(embeddings: DataFrame) -> DataFrame:
    return select_valid_vectors(embeddings).where(
        exists("vector", lambda component: component != 0)
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _inner_products(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Compute inner products, summing in component order so equal vectors tie across shards."""
    scores = np.zeros(len(vector_idx))
    for query_component, vector_component in zip(queries.T, vectors.T):
        scores += query_component[query_idx] * vector_component[vector_idx]
    return scores


def _select_top_hits(
    query_id: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int
) -> pa.Table:
    order = np.lexsort((vec_id, -score, query_id))
    rank = np.arange(len(order)) - np.searchsorted(query_id[order], query_id[order])
    hits = pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})
    return hits.take(order[rank < k])
