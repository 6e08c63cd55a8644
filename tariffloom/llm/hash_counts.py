"""Distributed detection of hashes shared by multiple owners.

A corpus has roughly one window hash per word. One Spark row per hash would take twice the space
and several times the CPU, so hashes are packed into arrays, with one row per batch and bucket.
Spark shuffles those rows by bucket and aggregates each bucket independently.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tariffloom.llm.arrays import (
    to_list_array,
    flatten_list_column,
    offsets_to_row_indices,
    run_offsets,
)


@dataclass(frozen=True)
class HashGroups:
    """The minimum and maximum owner of each distinct hash, and the group index of each entry."""

    hashes: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    of_entry: np.ndarray

    def shared(self) -> np.ndarray:
        """Return a boolean mask of the distinct hashes that have multiple owners."""
        return self.lowest != self.highest


def group_by_hash(hashes: np.ndarray, owners: np.ndarray) -> HashGroups:
    """Group entries by their hash."""
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    offsets = run_offsets(hashes)
    group_indices = np.empty(len(order), np.int32)
    group_indices[order] = offsets_to_row_indices(offsets)
    starts = offsets[:-1]
    min_owner = np.minimum.reduceat(owners, starts)
    max_owner = np.maximum.reduceat(owners, starts)
    return HashGroups(hashes[starts], min_owner, max_owner, group_indices)


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return each hash's bucket ID in the smallest dtype, which NumPy sorts fastest."""
    return (hashes.view(np.uint64) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )


def group_by_bucket(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Group entries into one row per bucket, with the bucket ID and an array for each column."""
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    arrays = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int32), **arrays}
    )


def aggregate_buckets(
    entries: DataFrame,
    select_fn: Callable[[HashGroups, np.ndarray], np.ndarray],
    id_col: str,
) -> DataFrame:
    """Group each bucket's entries by hash and return those selected by ``select_fn``.

    ``entries`` contains :func:`group_by_bucket` rows with ``hash`` and ``owner`` columns.
    ``select_fn`` receives the hash groups and the owners. The result has one row per selected
    entry, with its ``id_col`` and ``hash`` columns.
    """

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        columns = {
            name: flatten_list_column(bucket[name])[0]
            for name in {"hash", "owner", id_col}
        }
        selected = select_fn(
            group_by_hash(columns["hash"], columns["owner"]), columns["owner"]
        )
        return pa.table({name: columns[name][selected] for name in (id_col, "hash")})

    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = entries.repartitionById(num_partitions, "bucket").groupBy("bucket")
    return buckets.applyInArrow(aggregate_bucket, f"{id_col} long, hash long")
