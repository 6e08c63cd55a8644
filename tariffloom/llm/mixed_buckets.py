"""Exact Jaccard verification of MinHash buckets that still span multiple groups.

These buckets come from boilerplate shared by unrelated documents, and from near-duplicates that
match each other but not their bucket's pivot. They can cover a third of the corpus, so their
pairs are never enumerated. Bucket sizes are not capped either:

1. Only shingles that also occur in another group can contribute to a new edge. Documents with too
   few of them are pruned, which removes nearly all documents that only share boilerplate.
2. The remaining candidates are clustered by shared buckets (the ``circle`` column) and compared
   blockwise within each cluster, one task per block pair. A large group is not compared with
   itself again.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom.llm.arrays import (
    to_list_array,
    flatten_list_column,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tariffloom.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
    with_component_root,
)
from tariffloom.llm.frames import partition_count, hash_partition
from tariffloom.llm.hash_counts import (
    assign_buckets,
    group_by_bucket,
    aggregate_buckets,
    group_by_hash,
)
from tariffloom.llm.minhash import MinHash
from tariffloom.session import materialize

# Approximate limits on the number of shingles and documents in a block.
SHINGLES_PER_BLOCK = 200_000
_DOCUMENTS_PER_BLOCK = 1_000
_SHINGLES_PER_PRODUCT = 2_048

_TILE_KEYS = ("circle", "low", "high")
_CANDIDATE_SCHEMA = "node long, group long, size long, shingles array<long>"


def find_cross_component_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    components: DataFrame,
    minhash: MinHash,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return edges connecting ``components`` that have a near-duplicate pair in a shared bucket."""
    # Two-member buckets were already fully verified by the pivot comparison.
    large_bucket_members = members.filter(F.col("bucket_size") > 2).select(
        "bucket", "node", "size"
    )
    mixed = _filter_mixed_buckets(
        with_component_root(large_bucket_members, components, "group")
    )
    if mixed.isEmpty():
        return components.limit(0)

    unresolved = mixed.groupBy("node", "group", "size").agg(
        F.min("least_size").alias("least_size")
    )
    candidates = _find_candidates(
        materialize(unresolved), shingle_sets, minhash, shingles_per_block
    )
    mixed = _filter_mixed_buckets(
        mixed.select("bucket", "node").join(candidates.drop("shingles"), "node")
    )
    if mixed.isEmpty():
        return components.limit(0)

    clusters = connected_components(mixed.select("node", "first_node"))
    remaining = candidates.join(mixed.select("node").distinct(), "node")
    tiles = _tiles(
        materialize(with_component_root(remaining, clusters, "circle")),
        shingles_per_block,
    )
    # Repartition explicitly: partitioning by "circle" already satisfies the groupBy, which would
    # leave each cluster in a single task.
    by_tile = tiles.repartition(*_TILE_KEYS).groupBy(*_TILE_KEYS)
    return materialize(
        by_tile.applyInArrow(lambda tile: _compare_blocks(tile, minhash), EDGE_SCHEMA)
    )


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-group buckets, adding each bucket's minimum node id and set size."""
    members = materialize(members)
    buckets = members.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("mixed"),
        F.min("node").alias("first_node"),
        F.min("size").alias("least_size"),
    )
    return materialize(
        members.join(materialize(buckets.filter("mixed").drop("mixed")), "bucket")
    )


def _find_candidates(
    nodes: DataFrame, shingle_sets: DataFrame, minhash: MinHash, shingles_per_block: int
) -> DataFrame:
    """Return nodes with enough cross-group shingles to match, keeping only those shingles."""
    num_blocks = partition_count(
        nodes.agg(F.sum("size")).first()[0], shingles_per_block
    )
    partitioned = materialize(
        nodes.join(shingle_sets, "node").withColumn(
            "block", hash_partition("node", num_blocks)
        )
    )
    shingle_groups = partitioned.groupBy("block").applyInArrow(
        lambda block: _collect_shingle_groups(block, num_blocks),
        "bucket int, hash array<long>, owner array<long>, sender array<long>",
    )
    shared = aggregate_buckets(
        shingle_groups, lambda stats, _: stats.shared()[stats.of_entry], "sender"
    )
    shared = shared.select(F.col("sender").cast("int").alias("block"), "hash")
    keep_shared = partial(_keep_shared_shingles, minhash=minhash)
    cogrouped = partitioned.groupBy("block").cogroup(shared.groupBy("block"))
    return materialize(
        cogrouped.applyInArrow(
            lambda block, hashes: keep_shared(block, hashes), _CANDIDATE_SCHEMA
        )
    )


def _collect_shingle_groups(block: pa.Table, buckets: int) -> pa.Table:
    """Return a block's distinct shingles, each with up to two of the groups that contain it."""
    shingles, offsets = flatten_list_column(block["shingles"])
    stats = group_by_hash(
        shingles, block["group"].to_numpy()[offsets_to_row_indices(offsets)]
    )
    hashes = np.concatenate([stats.hashes, stats.hashes[stats.shared()]])
    group_ids = np.concatenate([stats.lowest, stats.highest[stats.shared()]])
    block_ids = np.full(len(hashes), block["block"][0].as_py())
    entries = group_by_bucket(
        assign_buckets(hashes, buckets), hash=hashes, owner=group_ids, sender=block_ids
    )
    return pa.Table.from_batches([entries])


def _keep_shared_shingles(
    block: pa.Table, shared: pa.Table, minhash: MinHash
) -> pa.Table:
    shingles, offsets = flatten_list_column(block["shingles"])
    is_shared = np.isin(shingles, shared["hash"].to_numpy())
    offsets = lengths_to_offsets(is_shared)[offsets]
    # Upper bound on similarity: the best possible match contains every shared shingle and is no
    # smaller than the smallest set in the node's buckets.
    overlap = np.diff(offsets)
    best_match_size = np.maximum(overlap, block["least_size"].to_numpy())
    is_candidate = minhash.is_near(overlap, block["size"].to_numpy(), best_match_size)
    nodes = block.select(["node", "group", "size"])
    reduced = nodes.append_column(
        "shingles", to_list_array(shingles[is_shared], offsets)
    )
    return reduced.filter(is_candidate)


def _tiles(candidates: DataFrame, shingles_per_block: int) -> DataFrame:
    """Replicate each candidate to every block pair (``low``, ``high``) it is compared in.

    If a cluster's largest group exceeds one block, it is assigned dedicated trailing blocks, which
    are paired only with the other groups' blocks.
    """
    weight = F.greatest(
        F.size("shingles") / shingles_per_block, F.lit(1 / _DOCUMENTS_PER_BLOCK)
    )
    groups = candidates.groupBy("circle", "group").agg(F.sum(weight).alias("weight"))
    main_weight = F.when(F.max("weight") > 1, F.max("weight")).otherwise(0)
    clusters = groups.groupBy("circle").agg(
        F.when(main_weight > 0, F.max_by("group", "weight")).alias("main"),
        F.ceil(main_weight).alias("main_blocks"),
        F.greatest(F.ceil(F.sum("weight") - main_weight), F.lit(1)).alias(
            "other_blocks"
        ),
    )
    in_main = F.col("group") == F.col("main")
    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    block = F.when(
        in_main, other_blocks + hash_partition("node", main_blocks)
    ).otherwise(hash_partition("node", other_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_main, other_blocks).otherwise(other_blocks + main_blocks) - 1,
    )
    return (
        candidates.join(materialize(clusters), "circle")
        .withColumn("block", block)
        .withColumn("partner", F.explode(paired_blocks))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(*_TILE_KEYS, "block", "group", "size", "shingles")
    )


def _compare_blocks(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return a minimal edge set connecting the groups with near-duplicates in this block pair."""
    left = tile.filter(pc.equal(tile["block"], tile["low"]))
    right = tile.filter(pc.equal(tile["block"], tile["high"]))
    overlap = _intersection_sizes(left["shingles"], right["shingles"])
    is_match = minhash.is_near(
        overlap, left["size"].to_numpy()[:, None], right["size"].to_numpy()
    )
    left_groups = left["group"].to_numpy()
    right_groups = right["group"].to_numpy()
    rows, columns = np.nonzero(is_match & (left_groups[:, None] != right_groups))
    return build_star_edges(left_groups[rows], right_groups[columns])


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets using matrix products."""
    sides = [flatten_list_column(left), flatten_list_column(right)]
    common = np.intersect1d(sides[0][0], sides[1][0])
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _SHINGLES_PER_PRODUCT):
        columns = common[start : start + _SHINGLES_PER_PRODUCT]
        left_matrix, right_matrix = (
            _incidence_matrix(*side, columns) for side in sides
        )
        overlap += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlap


def _incidence_matrix(
    shingles: np.ndarray, offsets: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Build a binary set-by-shingle matrix. The shingles in ``columns`` must be ascending."""
    entries = np.flatnonzero((shingles >= columns[0]) & (shingles <= columns[-1]))
    col_indices = np.searchsorted(columns, shingles[entries])
    is_present = columns[col_indices] == shingles[entries]
    matrix = np.zeros((len(offsets) - 1, len(columns)), np.float32)
    matrix[
        np.searchsorted(offsets, entries[is_present], "right") - 1,
        col_indices[is_present],
    ] = 1
    return matrix
