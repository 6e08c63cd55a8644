"""Ingest events into the topic and decode the messages read from it."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom.functions.instants import run_timestamp
from tariffloom.operators.customers import (
    build_customer_dimension,
    find_invalid_sheet_rows,
)
from tariffloom.operators.envelopes import (
    get_unmatched_activity,
    build_envelopes,
    with_customer_snapshot,
)
from tariffloom.operators.messages import (
    TOPIC_PARTITIONS,
    decode_events,
    serialize_envelope,
    build_keyed_messages,
    get_unreadable_messages,
    clear_readable_raw_values,
)
from tariffloom.operators.validation import (
    build_accepted_messages,
    get_rejected_requests,
    validate_events,
)
from tariffloom.session import cached, materialize
from tariffloom.sources.tables import append_absent, read_parquet, write_snapshot
from tariffloom.sources.topic import Topic


def load_customers(sheet: DataFrame, target: str, quarantine_path: str) -> DataFrame:
    """Overwrite the customer dimension and the quarantined sheet rows; return the dimension."""
    write_snapshot(find_invalid_sheet_rows(sheet), quarantine_path)
    return write_snapshot(build_customer_dimension(sheet), target)


def write_activity_envelopes(
    activity: DataFrame,
    sheet: DataFrame,
    target: str,
    unmatched_path: str,
    now: str | datetime | None = None,
) -> DataFrame:
    """Write activity envelopes to ``target`` as JSON Lines and read them back.

    Activity with no valid customer row in the sheet is written to ``unmatched_path`` instead.
    """
    with cached(
        with_customer_snapshot(activity, build_customer_dimension(sheet))
    ) as enriched:
        envelopes = build_envelopes(enriched, run_timestamp(now))
        envelopes.select(serialize_envelope("activity_id")).write.mode(
            "overwrite"
        ).text(target)
        write_snapshot(get_unmatched_activity(enriched), unmatched_path)
    return activity.sparkSession.read.json(target, envelopes.schema)


def partition_requests_by_validity(requests: DataFrame, target: str) -> DataFrame:
    """Write the requests with their validation ``errors`` in one pass and read them back.

    Valid requests go to the ``accepted=true`` partition of ``target``, others to ``accepted=false``.
    """
    validated = validate_events(requests).drop("event")
    validated.write.mode("overwrite").partitionBy("accepted").parquet(target)
    return read_parquet(requests.sparkSession, target, validated.schema)


def ingest_requests(
    requests: DataFrame,
    topic: Topic,
    quarantine_path: str,
    num_partitions: int = TOPIC_PARTITIONS,
) -> None:
    """Idempotently publish valid requests as normalised messages and quarantine the rest."""
    rejected_body = F.when(~F.col("accepted"), F.col("body"))
    with cached(
        validate_events(requests).withColumn("body", rejected_body)
    ) as validated:
        append_absent(get_rejected_requests(validated), quarantine_path, ["request_id"])
        topic.publish(
            build_accepted_messages(validated, num_partitions), origin="requests"
        )


def decode_topic(messages: DataFrame, quarantine_path: str) -> DataFrame:
    """Deduplicate and decode messages, overwriting ``quarantine_path`` with the unreadable ones."""
    decoded = materialize(clear_readable_raw_values(decode_events(messages.distinct())))
    write_snapshot(get_unreadable_messages(decoded), quarantine_path)
    return decoded.drop("msg_key", "msg_value")


def replay_archive(
    history: DataFrame, topic: Topic, num_partitions: int = TOPIC_PARTITIONS
) -> None:
    """Republish every archived delivery, preserving the original order per customer."""

    def encode(deliveries: DataFrame) -> DataFrame:
        return build_keyed_messages(
            deliveries, serialize_envelope(), "msg_offset", num_partitions
        )

    topic.publish(
        history.withColumn("msg_offset", F.col("seq")), origin="archive", encode=encode
    )
