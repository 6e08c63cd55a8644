"""Shared vector search utilities: input cleaning, blockwise search and top-k ranking."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffloom.llm.arrays import flatten_list_column
from tariffloom.llm.frames import partition_count, hash_partition

# Target number of vector components a task holds in memory per query block and per corpus block.
VALUES_PER_BLOCK = 2**22

# Small tables are still split into up to this many blocks for parallelism.
_SMALL_TABLE_BLOCKS = 8


def clean_vectors(vectors: DataFrame, allow_zero: bool = True) -> DataFrame:
    """Cast ``embedding`` to doubles and deduplicate by ``vec_id``, keeping the minimum embedding.

    Rows with a null id, a null vector, or a null, NaN or infinite component are dropped.
    """
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    df = df.dropna().filter(F.forall("embedding", lambda x: F.abs(x) < float("inf")))
    if not allow_zero:
        df = df.filter(F.exists("embedding", lambda x: x != 0))
    return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def block_count(vectors: DataFrame, values_per_block: int) -> int:
    """Return the number of blocks to partition checkpointed vectors into."""
    values = vectors.agg(F.sum(F.greatest(F.size("embedding"), F.lit(1)))).first()[0]
    small_blocks = partition_count(
        values, max(values_per_block // _SMALL_TABLE_BLOCKS, 1)
    )
    return max(
        partition_count(values, values_per_block),
        min(small_blocks, _SMALL_TABLE_BLOCKS),
    )


def to_matrix(column: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width`` columns."""
    values, offsets = flatten_list_column(column)
    lengths = np.diff(offsets)
    matrix = np.zeros(
        (len(lengths), max(lengths.max(initial=0), width or 0)), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def search_block_pairs(
    queries: DataFrame,
    num_query_blocks: int,
    corpus: DataFrame,
    num_corpus_blocks: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``search`` to every pair of a query block and a ``block`` of ``corpus``.

    Both sides are shuffled, so neither has to be small enough to broadcast.
    """
    query_df = queries.withColumn(
        "query_block", hash_partition("vec_id", num_query_blocks)
    )
    query_df = query_df.withColumn("block", _explode_block_ids(num_corpus_blocks))
    corpus_df = corpus.withColumn("query_block", _explode_block_ids(num_query_blocks))
    keys = ["query_block", "block"]
    return (
        query_df.groupBy(*keys)
        .cogroup(corpus_df.groupBy(*keys))
        .applyInArrow(search, schema)
    )


def top_k_indices(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores, highest first, breaking ties by smaller id."""
    indices = np.arange(len(scores))
    if len(scores) > k:
        indices = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return indices[np.lexsort((ids[indices], -scores[indices]))[:k]]


def merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Merge per-block ``matches`` into the overall top ``k`` for each query."""
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.select(
        "query_id", F.row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


def build_neighbour_table(
    matches: list[tuple[int, np.ndarray, np.ndarray]], score_dtype: type
) -> pa.Table:
    """Flatten (query id, neighbour ids, scores) tuples into a table with one row per neighbour."""
    query_ids, ids, scores = zip(*matches, strict=True) if matches else ((), (), ())
    return pa.table(
        {
            "query_id": np.repeat(
                np.array(query_ids, np.int64), [len(vec_ids) for vec_ids in ids]
            ),
            "vec_id": np.concatenate([np.empty(0, np.int64), *ids]),
            "score": np.concatenate([np.empty(0, score_dtype), *scores]),
        }
    )


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
