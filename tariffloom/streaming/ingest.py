"""Streaming validation and publishing of incoming requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tariffloom.operators.messages import TOPIC_PARTITIONS
from tariffloom.operators.validation import (
    ERROR_FIELDS,
    compute_hourly_ingest_quality,
    validate_events,
)
from tariffloom.plans.ingest import ingest_requests
from tariffloom.schemas import TIMESTAMP, LONG, build_schema
from tariffloom.sources.state import Table
from tariffloom.sources.topic import Topic
from tariffloom.streaming.runner import for_each_batch, maintain_tables

INGEST_QUALITY = Table(
    "ingest_quality",
    build_schema(
        hour_start=TIMESTAMP,
        requests=LONG,
        accepted=LONG,
        rejected=LONG,
        **{f"bad_{name}": LONG for name in ERROR_FIELDS},
    ),
    key=("hour_start",),
)


def publish_requests(
    requests: DataFrame,
    topic: Topic,
    quarantine: str,
    checkpoint: str,
    num_partitions: int = TOPIC_PARTITIONS,
    interval: float | None = None,
) -> StreamingQuery:
    """Publish valid requests as normalised messages and quarantine invalid ones."""

    def publish_batch(batch: DataFrame, _: int) -> None:
        ingest_requests(batch, topic, quarantine, num_partitions)

    return for_each_batch(requests, publish_batch, checkpoint, interval)


def monitor_ingest_quality(
    requests: DataFrame, target: str, interval: float | None = None
) -> StreamingQuery:
    """Maintain ``INGEST_QUALITY``. State is one row per hour, so late data is never dropped."""
    hourly_quality = compute_hourly_ingest_quality(validate_events(requests))
    return maintain_tables(
        hourly_quality, target, lambda _, updates: {INGEST_QUALITY: updates}, interval
    )
