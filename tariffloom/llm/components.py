"""Distributed connected components for graphs that may not fit on a single machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom.llm.arrays import batch_by_weight
from tariffloom.llm.frames import partition_count, hash_partition
from tariffloom.session import materialize

EDGES_PER_TASK = 1_000_000
EDGE_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns of node IDs. Each iteration splits the edges into partitions of about
    ``edges_per_task``, contracts each partition into star graphs, and applies pointer jumping.
    Star edges are hash-partitioned by leaf, so large components are spread across all partitions.
    """

    def contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batch_by_weight(batches, len, edges_per_task):
            yield from _contract_edges(pa.Table.from_batches(batch_group)).to_batches()

    while True:
        # Contract before the shuffle to avoid partition skew from high-degree nodes.
        edges = materialize(
            edges.toDF("node", "root").mapInArrow(contract_batches, EDGE_SCHEMA)
        )
        num_partitions = partition_count(edges.count(), edges_per_task)
        grouped = edges.withColumn(
            "part", hash_partition("node", num_partitions)
        ).groupBy("part")
        edges = materialize(grouped.applyInArrow(_contract_edges, EDGE_SCHEMA))
        if num_partitions == 1:
            return edges
        roots = materialize(
            edges.groupBy("node").agg(
                F.min("root").alias("low"), F.max("root").alias("high")
            )
        )
        next_roots = roots.select(
            F.col("node").alias("root"), F.col("low").alias("onward")
        )
        pointer_jumps = edges.join(next_roots, "root", "left")
        if roots.filter("low < high").isEmpty() and pointer_jumps.dropna().isEmpty():
            return roots.select("node", F.col("low").alias("root"))
        edges = pointer_jumps.select("node", F.coalesce("onward", "root"))


def with_component_root(
    df: DataFrame, components: DataFrame, output_col: str
) -> DataFrame:
    """Add the component root of each row's ``node`` as ``output_col``."""
    joined = df.join(components, "node", "left")
    return joined.withColumn(output_col, F.coalesce("root", "node")).drop("root")


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return one edge from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        left, right = root[left], root[right]
    is_leaf = root != np.arange(len(nodes))
    return pa.table({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})


def _contract_edges(edges: pa.Table) -> pa.Table:
    return build_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())
