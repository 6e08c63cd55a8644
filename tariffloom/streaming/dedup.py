"""Streaming deduplication of redelivered messages and replayed events."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tariffloom.functions.instants import to_micros
from tariffloom.operators.deliveries import (
    extract_deduplicated_events,
    build_dedup_candidates,
)
from tariffloom.operators.messages import (
    ARRIVAL_ORDER,
    decode_events,
    get_readable_events,
)
from tariffloom.schemas import (
    ENVELOPE_SCHEMA,
    HISTORY,
    INT,
    LONG,
    POSITION_SCHEMA,
    build_schema,
)
from tariffloom.session import materialize
from tariffloom.sources.state import Table, TableSet
from tariffloom.sources.tables import build_key_range_filter
from tariffloom.streaming.runner import Changes, maintain_tables, start

DISTINCT_EVENTS = Table(
    "distinct_events", build_schema(ENVELOPE_SCHEMA, POSITION_SCHEMA)
)

# The topic offsets a job has processed, stored as one bitmap row per 64 consecutive offsets.
PROCESSED_OFFSETS = Table(
    "taken_positions", build_schema(stretch=LONG, msg_partition=INT, bits=LONG)
)

# For bare envelopes, ``seq`` only identifies the day, so ``event_time`` breaks ties.
STREAM_ORDER = ("seq", "event_time")

# Number of salt buckets used to partially deduplicate an ID before the final deduplication.
_NUM_BUCKETS = 64
_BITMAP_KEY = ["stretch", "msg_partition"]


def filter_new_messages(tables: TableSet, batch: DataFrame) -> DataFrame:
    """Return the batch's distinct messages whose offsets are not in ``PROCESSED_OFFSETS``.

    Only the batch's offset range is read, and no streaming state is kept.
    """
    if PROCESSED_OFFSETS not in tables.batches:
        return batch.distinct()
    with_bits = materialize(batch.distinct()).withColumns(_offset_bitmap_columns())
    stored_bitmaps = tables.read(PROCESSED_OFFSETS).filter(
        build_key_range_filter(with_bits, _BITMAP_KEY)
    )
    merged_bitmaps = stored_bitmaps.groupBy(*_BITMAP_KEY).agg(
        F.bit_or("bits").alias("bits")
    )
    is_new = F.coalesce(F.col("bits").bitwiseAND(F.col("bit")), F.lit(0)) == 0
    return (
        with_bits.join(merged_bitmaps, _BITMAP_KEY, "left")
        .filter(is_new)
        .select(*batch.columns)
    )


def build_offset_bitmaps(messages: DataFrame) -> DataFrame:
    """Build the ``PROCESSED_OFFSETS`` rows to commit along with the changes from ``messages``."""
    with_bits = messages.withColumns(_offset_bitmap_columns())
    return with_bits.groupBy(*_BITMAP_KEY).agg(F.bit_or("bit").alias("bits"))


def _offset_bitmap_columns() -> dict[str, Column]:
    bitmask = F.expr("shiftleft(1L, int(msg_offset & 63))")
    return {"stretch": F.shiftright("msg_offset", 6), "bit": bitmask}


def deduplicate_claims(
    candidates: DataFrame, metadata: DataFrame | None = None, *metadata_aggs: Column
) -> DataFrame:
    """Emit each ID's earliest ``event`` once from a ``build_dedup_candidates`` stream.

    Requires update output mode. ``dropDuplicates`` would keep an arbitrary duplicate within a batch
    and has no map-side aggregation. Instead, the state holds each ID's earliest candidate, without
    expiry, and its first-seen and last-seen batch times. An ID is new only while those are equal.
    ``metadata`` is a stream of additional per-ID attributes. Its rows are not candidates; their
    values are kept in state by the ``metadata_aggs`` aggregates.
    """
    combined = (
        candidates
        if metadata is None
        else candidates.unionByName(metadata, allowMissingColumns=True)
    )
    is_candidate = F.col("arrival").isNotNull()
    earliest_event = F.min(F.when(is_candidate, F.struct("arrival", "event")))["event"]
    is_new = F.min(F.when(is_candidate, F.col("batch_time"))) == F.max("batch_time")
    return (
        combined.withColumn("batch_time", F.current_timestamp())
        .groupBy("event_id")
        .agg(earliest_event.alias("event"), is_new.alias("is_new"), *metadata_aggs)
        .filter("is_new")
    )


def maintain_from_first_deliveries(
    deliveries: DataFrame,
    target: str,
    compute_changes: Changes,
    interval: float | None,
    columns: Sequence[Column | str] = (),
    where: Column | None = None,
    order_by: Sequence[str] = STREAM_ORDER,
) -> StreamingQuery:
    """Run ``maintain_tables``, passing only each event ID's first delivery to ``compute_changes``.

    The state holds ``columns`` for deliveries that match ``where``, and only the ID for the rest.
    """
    deduplicated = deduplicate_claims(
        build_dedup_candidates(deliveries, columns, where, order_by)
    )
    events = extract_deduplicated_events(
        deduplicated, deliveries.select(*columns or ["*"]).columns
    )
    return maintain_tables(events, target, compute_changes, interval)


def stream_dedup(
    messages: DataFrame, target: str, interval: float | None = None
) -> StreamingQuery:
    """Append each event ID's first readable message to ``DISTINCT_EVENTS``, however late it is."""
    return maintain_from_first_deliveries(
        get_readable_events(decode_events(messages)),
        target,
        lambda _, events: {DISTINCT_EVENTS: events},
        interval,
        order_by=ARRIVAL_ORDER,
    )


def stream_dedup_within_watermark(
    history: DataFrame,
    target: str,
    watermark_delay: timedelta = timedelta(hours=24),
    interval: float | None = None,
) -> StreamingQuery:
    """Append ``stream_history`` rows to Parquet, dropping duplicates within ``watermark_delay``.

    IDs expire after the delay, so state size depends on throughput rather than the stream's age.
    The watermark uses arrival time, not the producer's timestamp, so late events are not dropped.
    Spark's operator has no map-side aggregation, so a salted first pass reduces skew from hot IDs.
    """
    # The initial watermark is the epoch, which would drop rows timestamped by an unset clock.
    arrival_time = F.greatest("seen_at", F.timestamp_seconds(F.lit(1)))
    deduplicated = (
        history.withColumns(
            {"seen_at": arrival_time, "lane": F.spark_partition_id() % _NUM_BUCKETS}
        )
        .withWatermark("seen_at", f"{to_micros(watermark_delay)} microseconds")
        .dropDuplicatesWithinWatermark(["event_id", "lane"])
        .dropDuplicatesWithinWatermark(["event_id"])
        .select(*HISTORY.names)
    )
    writer = deduplicated.writeStream.format("parquet").option("path", target)
    return start(history.sparkSession, writer, f"{target}/_checkpoint", interval)
