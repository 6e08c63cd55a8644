"""Approximate inner-product search with forests of random-projection trees.

Rows are hash-partitioned by id into evenly sized shards, regardless of vector distribution, and
one forest is built per shard. Each query searches every forest, and Spark merges the candidates
after exact reranking.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom.llm.arrays import from_bytes, to_bytes
from tariffloom.llm.frames import hash_partition
from tariffloom.llm.projection_forest import Forest, build_forest
from tariffloom.llm.vectors import (
    VALUES_PER_BLOCK,
    block_count,
    search_block_pairs,
    to_matrix,
    build_neighbour_table,
    merge_top_k,
    clean_vectors,
)
from tariffloom.session import materialize


def build_index(
    vectors: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    trees: int = 32,
    leaf_size: int = 64,
    values_per_shard: int = VALUES_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Build a persistable vector index with one (``block``, ``forest``) row per shard.

    Each shard tunes how many leaves to search to reach the target ``recall`` at ``k``, using brute
    force as ground truth. Clustered vectors need few leaves; unstructured vectors need many.

    Rows are dropped if the id is null or the vector is null, zero or contains null, NaN or
    infinity. Duplicate ids keep the smallest vector. Shorter vectors are zero-padded.
    Empty input produces an empty index, and extra columns are ignored.
    """
    if min(k, trees, leaf_size) < 1 or not 0 < recall <= 1:
        raise ValueError(
            "An index needs neighbours, trees, leaves and a recall of at most 1."
        )
    valid_df = materialize(clean_vectors(vectors, allow_zero=False))
    num_shards = block_count(valid_df, values_per_shard)

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        rng = np.random.default_rng([seed, shard["block"][0].as_py()])
        ids = shard["vec_id"].to_numpy()
        matrix = to_matrix(shard["embedding"])
        forest = build_forest(ids, matrix, trees, leaf_size, rng).tuned(k, recall, rng)
        return pa.table({"block": shard["block"][:1], "forest": [to_bytes(forest)]})

    shard_groups = valid_df.withColumn(
        "block", hash_partition("vec_id", num_shards)
    ).groupBy("block")
    return materialize(
        shard_groups.applyInArrow(build_shard_index, "block int, forest binary")
    )


def search_index(
    queries: DataFrame,
    index: DataFrame,
    k: int = 20,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product of the original vectors, with ties broken by
    the smaller ``vec_id``. Self-matches are excluded; if fewer than ``k`` rows remain, all are
    returned. Queries are cleaned as in :func:`build_index`. Empty inputs produce an empty result.
    """
    queries = materialize(clean_vectors(queries, allow_zero=False))
    num_query_blocks = block_count(queries, values_per_block)
    num_shards = (index.agg(F.max("block")).first()[0] or 0) + 1

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        neighbours = []
        for serialized_forest in shard["forest"]:
            forest = from_bytes(Forest, serialized_forest.as_py())
            matrix = to_matrix(query_block["embedding"], forest.vectors.shape[1])
            for query_id, query in zip(
                query_block["vec_id"].to_pylist(), matrix, strict=True
            ):
                neighbours.append((query_id, *forest.nearest(query_id, query, k)))
        return build_neighbour_table(neighbours, np.float64)

    schema = "query_id long, vec_id long, score double"
    return merge_top_k(
        search_block_pairs(
            queries, num_query_blocks, index, num_shards, search_shard, schema
        ),
        k,
    )
