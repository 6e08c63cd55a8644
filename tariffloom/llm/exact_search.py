"""Exact top-k inner-product search by three-phase uniform threshold (Cao and Wang, 2004).

A score is the sum of ``m`` partial scores, one per slice of the dimensions, so each block of
rows has ``m`` score lists per query.

1. Take the top ``k`` entries of each list and merge their total scores across blocks. The k-th
   highest total is a safe cutoff because ``k`` rows are known to reach it.
2. Send the cutoffs to all blocks. A row that meets its cutoff scores at least ``cutoff / m`` in
   some list, so entries below that uniform threshold can be pruned.
3. Look up the candidates' remaining partial scores and rank them by exact total.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom.llm.frames import broadcast_if_small, partition_count, hash_partition
from tariffloom.llm.vectors import (
    VALUES_PER_BLOCK,
    top_k_indices,
    block_count,
    search_block_pairs,
    to_matrix,
    build_neighbour_table,
    merge_top_k,
    clean_vectors,
)
from tariffloom.session import materialize

_SCORES_PER_BATCH = 2**19
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score long"


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    scale: float = 64,
    num_lists: int = 2,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components are quantized to ``floor(scale * x)`` and scored by integer inner product. Ties go
    to the smaller ``vec_id``. A query's own ID is excluded from its results. If there are fewer
    than ``k`` candidates, all are returned.

    Rows with a null ID, or a vector that is null or contains a null, NaN or infinity, are dropped.
    Rows are deduplicated by ID, keeping the smallest vector. Shorter vectors are zero-padded.
    Empty inputs return no rows, and extra columns are ignored. A score that overflows 64 bits
    raises an error instead of producing an incorrect result.
    """
    if min(k, num_lists) < 1:
        raise ValueError("A search needs at least one result and one score list.")
    queries, corpus = (materialize(_quantize(df, scale)) for df in (queries, vectors))
    query_blocks, corpus_blocks = (
        block_count(df, values_per_block) for df in (queries, corpus)
    )
    corpus = corpus.withColumn("block", hash_partition("vec_id", corpus_blocks))

    def find_initial_top_k(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        results = []
        for query, ids, partial_scores in _score_lists(
            query_block, corpus_block, num_lists
        ):
            limit = min(k, len(ids))
            candidates = np.unique(np.argpartition(partial_scores, -limit)[:, -limit:])
            results.append(
                _select_top_k(
                    query, ids[candidates], partial_scores[:, candidates].sum(axis=0), k
                )
            )
        return build_neighbour_table(results, np.int64)

    def find_final_top_k(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        results = []
        for query, ids, partial_scores in _score_lists(
            query_block, corpus_block, num_lists
        ):
            threshold = -(-query["cutoff"] // num_lists)
            candidates = np.flatnonzero((partial_scores >= threshold).any(axis=0))
            totals = partial_scores[:, candidates].sum(axis=0)
            meets_cutoff = totals >= query["cutoff"]
            results.append(
                _select_top_k(
                    query, ids[candidates[meets_cutoff]], totals[meets_cutoff], k
                )
            )
        return build_neighbour_table(results, np.int64)

    initial_top_k = merge_top_k(
        search_block_pairs(
            queries,
            query_blocks,
            corpus,
            corpus_blocks,
            find_initial_top_k,
            _NEIGHBOUR_SCHEMA,
        ),
        k,
    )
    cutoffs = materialize(
        initial_top_k.groupBy("query_id").agg(F.min("score")).toDF("vec_id", "cutoff")
    )
    queries_with_cutoffs = queries.join(broadcast_if_small(cutoffs), "vec_id")
    return merge_top_k(
        search_block_pairs(
            queries_with_cutoffs,
            query_blocks,
            corpus,
            corpus_blocks,
            find_final_top_k,
            _NEIGHBOUR_SCHEMA,
        ),
        k,
    )


def _quantize(vectors: DataFrame, scale: float) -> DataFrame:
    quantized = F.transform("embedding", lambda x: F.floor(x * float(scale)))
    return clean_vectors(vectors).withColumn("embedding", quantized)


def _select_top_k(query: dict, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple:
    top_indices = top_k_indices(ids, scores, k)
    return query["vec_id"], ids[top_indices], scores[top_indices]


def _score_lists(
    query_block: pa.Table, corpus_block: pa.Table, num_lists: int
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield each query that has candidates, with their IDs and partial scores (a row per list)."""
    ids = corpus_block["vec_id"].to_numpy()
    vectors = to_matrix(corpus_block["embedding"])
    vector_slices = np.array_split(vectors, num_lists, axis=1)
    for batch in query_block.to_batches(
        partition_count(_SCORES_PER_BATCH, max(len(ids), 1))
    ):
        query_slices = np.array_split(
            to_matrix(batch["embedding"], vectors.shape[1]), num_lists, axis=1
        )
        products = [
            _inner_products(*pair, num_lists)
            for pair in zip(query_slices, vector_slices, strict=True)
        ]
        queries = batch.drop_columns("embedding").to_pylist()
        for query, partial_scores in zip(
            queries, np.stack(products, axis=1), strict=True
        ):
            not_self = ids != query["vec_id"]
            if not_self.any():
                yield query, ids[not_self], (
                    partial_scores if not_self.all() else partial_scores[:, not_self]
                )


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, num_lists: int
) -> np.ndarray:
    """Compute exact integer inner products, using faster float64 arithmetic when lossless."""
    left = queries.astype(np.float64)
    right = vectors.astype(np.float64).T
    estimate = left @ right
    if np.linalg.norm(left) * np.linalg.norm(right) < 2.0**52:
        return estimate.astype(np.int64)
    if np.abs(estimate).max() * num_lists >= 2.0**63:
        raise OverflowError("A score does not fit in 64 bits. Choose a smaller scale.")
    return queries @ vectors.T
