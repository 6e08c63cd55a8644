"""Helpers to start and await streaming queries and apply exactly-once table updates."""

import math
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tariffloom.plans.maintenance import compact_if_due
from tariffloom.session import materialize, create_empty_df
from tariffloom.sources.state import Table, TableSet

# Callback that takes the current tables and a micro-batch and returns the rows to write per table.
Changes = Callable[[TableSet, DataFrame], Mapping[Table, DataFrame]]

# Deduplication state outgrows the heap. RocksDB keeps it on disk and checkpoints incrementally.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: float | None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` seconds, or uses ``availableNow`` if None."""
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval} seconds")
    with _state_store_defaults(spark):
        return writer.start(checkpointLocation=checkpoint)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    with _query_start_lock:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def await_all(
    *queries: StreamingQuery,
    every: float = math.inf,
    meanwhile: Callable[[], None] = lambda: None,
) -> None:
    """Wait for all queries to terminate, calling ``meanwhile`` at intervals of ``every`` seconds.

    If one query fails, the others are stopped and its error is raised.
    """
    active_queries, last_callback_time = queries, time.monotonic()
    try:
        while active_queries := [
            query for query in active_queries if not query.awaitTermination(1)
        ]:
            if time.monotonic() - last_callback_time >= every:
                meanwhile()
                last_callback_time = time.monotonic()
    finally:
        for query in queries:
            query.stop()


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: float | None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. A restart may replay a batch.

    The batch is rebound to the caller's session, because adaptive query execution is disabled in
    a stateful query's own session.
    """
    spark = stream.sparkSession
    empty_df = create_empty_df(spark, stream.schema)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: process_batch(empty_df.union(batch), batch_id)
    )
    return start(spark, writer.outputMode(output_mode), checkpoint, interval)


def maintain_tables(
    stream: DataFrame,
    target: str,
    compute_changes: Changes,
    interval: float | None,
    preprocess: Callable[[TableSet, DataFrame], DataFrame] = lambda _, batch: batch,
) -> StreamingQuery:
    """Commit each micro-batch's changes to the tables under ``target`` exactly once.

    The batch ID is committed with the changes, so a replayed batch is not committed twice. It is
    still materialized, because that is what persists the streaming state. The checkpoint is also
    stored under ``target``, so that it is retained or lost together with the tables.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        tables = TableSet(stream.sparkSession, target)
        rows = materialize(preprocess(tables, batch))
        if batch_id > tables.marks.get("batch", -1) and not rows.isEmpty():
            tables.commit(compute_changes(tables, rows), {"batch": batch_id})
            compact_if_due(tables)

    return for_each_batch(stream, process_batch, f"{target}/_checkpoint", interval)
